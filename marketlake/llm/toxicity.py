"""Toxicity by multiple-instance learning: labels say which documents are toxic, the
model learns which of their sentences are.

A sentence's score is a logistic function of its words' weights. A document is toxic
if any sentence is, so its score is the noisy-or 1 - (1 - s1)(1 - s2)... of the
sentence scores, and the weights are fitted to document labels through that formula.
The same sentence scores then point at the offending passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import PUNCTUATION, hash_spans, split_words, text_slices

#: Labelled documents that the model is fitted on at most; the fit runs in one task.
MAX_TRAINING_DOCUMENTS = 8_000
#: A document with this score or more is predicted toxic.
THRESHOLD = 0.7
#: Words longer than this also count by their first letters, so inflected forms share a weight.
STEM_BYTES = 5

SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    """Weights of word and stem hashes (sorted), and the score that every sentence starts from."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences of some texts: the text of each, its byte span in the joined texts, and
    for every feature occurrence its hash and sentence."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    sentence: np.ndarray


def split_sentences(texts: list[bytes]) -> Sentences:
    """Sentences end at . ! ? or a line break; those without a word are left out."""
    words = split_words([t.lower() for t in texts], PUNCTUATION)
    if not len(words.starts):
        return Sentences(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    breaks = np.cumsum(SENTENCE_END[words.data])[words.starts]
    new = np.concatenate([[True], (breaks[1:] != breaks[:-1]) | (words.text[1:] != words.text[:-1])])
    of_word, begins = np.cumsum(new) - 1, np.flatnonzero(new)
    ends = words.ends[np.concatenate([begins[1:], [len(new)]]) - 1]
    long = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = ~hash_spans(words.data, words.starts[long], words.starts[long] + STEM_BYTES)
    features, sentence = np.concatenate([words.hashes, stems]), np.concatenate([of_word, of_word[long]])
    return Sentences(words.text[begins], words.starts[begins], ends, features, sentence)


def _sentence_scores(found: Sentences, model: Model) -> np.ndarray:
    total = np.zeros(len(found.text))
    if len(model.features):
        at = np.minimum(np.searchsorted(model.features, found.features), len(model.features) - 1)
        known = np.flatnonzero(model.features[at] == found.features)
        total = np.bincount(found.sentence[known], model.weights[at[known]], len(found.text))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))


def _noisy_or(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(scores, 1 - 1e-12)), n))


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 1000, rate: float = 0.1, decay: float = 1e-5) -> Model:
    """Fit sentence weights to document labels (0 or 1) by gradient descent.

    Only features whose share of toxic documents differs clearly from the average get
    a weight; rare words of single documents would otherwise be learned by heart.
    """
    parts, n_sentences, n_texts = [], 0, 0
    for start in range(0, len(texts), 500):
        part = split_sentences(texts[start : start + 500])
        parts.append((part.text + n_texts, part.features, part.sentence + n_sentences))
        n_sentences, n_texts = n_sentences + len(part.text), start + 500
    text, features, sentence = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.uint64)] * 3
    toxic = np.asarray(toxic, float)
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -30.0 if share == 0 else 30.0)
    names, number = np.unique(features, return_inverse=True)
    once = np.unique(number.astype(np.int64) * len(texts) + text[sentence])
    seen, seen_toxic = (np.bincount(once // len(texts), w, len(names)) for w in (None, toxic[once % len(texts)]))
    surprise = (seen_toxic - seen * share) / np.sqrt(seen * share * (1 - share))
    surprise[(seen < 3) | (surprise < 5)] = 0
    chosen = np.flatnonzero(surprise)
    rank = np.full(len(names), -1)
    rank[chosen] = np.arange(len(chosen))
    used = np.flatnonzero(rank[number] >= 0)
    feature, sentence = rank[number[used]], sentence[used]

    values = np.append(np.zeros(len(chosen)), -6.0)  # the bias comes last
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        total = np.bincount(sentence, values[feature], len(text)) + values[-1]
        score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        any_toxic = np.clip(_noisy_or(score, text, len(texts)), 1e-9, 1)
        slope = (score * (1 - toxic / any_toxic)[text]) / len(texts)
        slopes = np.append(np.bincount(feature, slope[sentence], len(chosen)) + decay * values[:-1], slope.sum())
        speed, size = 0.9 * speed + 0.1 * slopes, 0.99 * size + 0.01 * slopes**2
        values = values - rate * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Model(names[chosen], values[:-1], float(values[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Fit the model on labelled documents: ``labels`` (doc_id, toxic) picks rows of
    ``docs`` (doc_id, text). Beyond ``limit`` labels a fixed pseudo-random choice is used.
    Rows with a NULL label or key are left out; without both kinds of label every
    document gets the one label there is (or 0)."""
    sample = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            toxic += batch.column("toxic").to_pylist()
        model = fit(texts, np.array(toxic))
        yield pa.RecordBatch.from_pydict({
            "features": pa.array([model.features.astype("<u8").tobytes()]),
            "weights": pa.array([model.weights.astype("<f8").tobytes()]),
            "bias": pa.array([model.bias]),
        })

    found = rows.repartition(1).mapInArrow(run, "features binary, weights binary, bias double").collect()
    if not found:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    return Model(np.frombuffer(found[0][0], "<u8"), np.frombuffer(found[0][1], "<f8"), found[0][2])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``score`` from 0 to 1, ``n_sentences``, and
    ``offending``, the sentences with a score of 0.5 or more. Texts that are NULL or hold
    no word have no sentence and score 0."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = split_sentences(texts)
            scores = _sentence_scores(found, model)
            bad: list[list[str]] = [[] for _ in texts]
            joined = b" ".join(texts)
            for i in np.flatnonzero(scores >= 0.5):
                bad[found.text[i]].append(joined[found.starts[i] : found.ends[i]].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "score": pa.array(_noisy_or(scores, found.text, len(texts))),
                "n_sentences": pa.array(np.bincount(found.text, minlength=len(texts))),
                "offending": pa.array(bad, pa.list_(pa.string())),
            })

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, n_sentences long, offending array<string>")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = split_sentences(texts)
            yield part.filter(pa.array(_noisy_or(_sentence_scores(found, model), found.text, len(texts)) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: Column, parts: int) -> Column:
    """True for the share of keys that training must not see: crc32 of the key as text
    leaves 1 when divided by ``parts``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == 1, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document in ``folder``, learned from its labels except those held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 3)))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 3).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_sentences",
        "offending",
    )
