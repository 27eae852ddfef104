"""Choose the documents of a large corpus that read most like a small target collection.

Words and runs of words are counted in hashed buckets, over the corpus and over the
target. A document's weight is the mean log ratio of its buckets; adding a fixed random
number to each weight and keeping the highest sums draws documents without replacement,
likelier ones more often.

Texts are cut with Arrow's own functions, a slice at a time, and only distinct words are
ever handled one by one.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.words import text_slices
from marketlake.sources.tables import materialize

#: Longest run of words that is a feature, and buckets that features are counted in.
MAX_RUN, BUCKETS = 1, 10_000
#: Words that a document needs to be drawn, and the share of those documents that is drawn.
MIN_WORDS, DRAW_PERCENT = 20, 10
SEED = 2024

#: Everything in ASCII but digits and small letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: list[bytes], max_run: int = MAX_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of words and of features, and the buckets of all features,
    text by text. Features are runs of 1 to ``max_run`` words, joined by a space."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pa.array(texts, pa.binary()).cast(pa.string())), SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    found = pc.not_equal(words, "")  # a text that begins or ends with separators gives empty words
    coded, owner = words.filter(found).dictionary_encode(), owner[found.to_numpy(zero_copy_only=False)]
    spelt, ids = [w.encode() for w in coded.dictionary.to_pylist()], coded.indices.to_numpy().astype(np.int64)
    runs, spelling, n_words = ids, spelt, len(spelt)
    owners, out = [], []
    for length in range(1, max_run + 1):
        if length > 1:  # a run and the word behind it, numbered anew
            same = owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :]
            pairs, runs = np.unique(runs[: len(same)] * n_words + ids[length - 1 :], return_inverse=True)
            spelling = [spelling[p // n_words] + b" " + spelt[p % n_words] for p in pairs.tolist()]
        else:
            same = np.ones(len(owner), bool)
        crc = np.fromiter((zlib.crc32(s) % buckets for s in spelling), np.int32, len(spelling))
        owners.append(owner[: len(same)][same])
        out.append(crc.take(runs[same]))
    owners, out = np.concatenate(owners), np.concatenate(out)
    if max_run > 1:
        out = out[np.argsort(owners, kind="stable")]
    return np.bincount(owner, minlength=len(texts)), np.bincount(owners, minlength=len(texts)), out


def bucket_counts(docs: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. A task sends one row for each
    bucket at most, and so does the driver receive them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for _, texts in text_slices(batches):
            counts += np.bincount(feature_buckets(texts, max_run, buckets)[2], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[row[0]] = row[1]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of a bucket's share in the target and in the corpus,
    each count raised by one, rounded down."""
    s_all, t_all, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))) for s, t in pairs], np.int64)


def chance(key: object, seed: int = SEED) -> int:
    """A thousand times a random number that is always the same for a key, rounded down.
    Its distribution (Gumbel's) makes the highest sums a draw in proportion to weights."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, max_run: int = MAX_RUN, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` doc_id, n_words, n_features, weight (the mean gain of its
    features, rounded down; 0 without any) and score, the weight plus its random number."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            n_words, n_features, found = feature_buckets(texts, max_run, len(gains))
            ends = np.concatenate([[0], np.cumsum(n_features)])
            sums = np.add.reduceat(np.append(gains.take(found), 0), ends[:-1])  # an empty segment gives its neighbour's first gain
            weights = np.where(n_features > 0, sums // np.maximum(n_features, 1), 0)
            ids = part.column("doc_id")
            scores = weights + np.fromiter((chance(i, seed) for i in ids.to_pylist()), np.int64, len(ids))
            columns = [ids, *map(pa.array, (n_words, n_features, weights, scores))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_words long, n_features long, weight long, score long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAW_PERCENT, min_words: int = MIN_WORDS,
    max_run: int = MAX_RUN, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more so that they read
    like ``target`` (text).

    Returns every row of ``docs`` (doc_id, text) with n_features, weight, score and ``rank``,
    1 for the highest score; rows that aren't drawn have none. Ties go to the smaller doc_id.
    NULL texts have no words. Rows without a doc_id share one random number; repeated rows
    are ranked one after the other. Letter case of A-Z doesn't count.

    Scores are whole numbers within a range that the number of documents hardly widens, so
    a count for each score gives the last score drawn and the first rank of every score.
    """
    gains = bucket_gains(bucket_counts(docs, max_run, buckets), bucket_counts(target, max_run, buckets))
    scored = materialize(weigh_documents(docs, gains, max_run, seed), "weights")
    eligible = F.col("n_words") >= min_words
    by_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    wanted = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    starts = by_score.select("score", above.alias("above"), wanted.alias("wanted")).where("above < wanted")
    inside = Window.partitionBy("score", "eligible").orderBy(F.col("doc_id").asc_nulls_last())
    ranked = scored.withColumn("eligible", eligible).join(F.broadcast(starts), "score", "left")
    drawn = ranked.where("eligible AND above IS NOT NULL").withColumn("rank", F.col("above") + F.row_number().over(inside))
    names = ["doc_id", "n_features", "weight", "score"]
    rest = ranked.where("NOT eligible OR above IS NULL").select(*names, F.lit(None).cast("long").alias("rank"))
    return drawn.select(*names, F.when(F.col("rank") <= F.col("wanted"), F.col("rank")).alias("rank")).union(rest)


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the documents in ``folder`` that read most like its benchmark texts."""
    return resample(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
