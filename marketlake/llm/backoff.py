"""How likely a text is under a Katz backoff model of word sequences.

A word that followed the words before it in training gets the count of that sequence,
discounted by the Good-Turing rule. What the discounts free for a context is shared out
over all other words in proportion to how likely they are after a context one word
shorter, and so on down to single words; the share is weighted so that the probabilities
of all words after a context add up to 1. Words never seen in training are one further
word, whose probability is what the discounts on single words free.

The corpus is cut into segments of some megabytes. Each segment lists its distinct words
and sequences; the lists meet in tables partitioned by a hash, where counts are added over all
segments, and every segment gets the totals of its own list back in the order it asked.
So a common word costs one entry per segment, not one per use, and no task needs the
whole vocabulary. A text that the model learned from never backs off, so shares are worked
out only for contexts that held-out texts have.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.toxicity import held_out
from marketlake.llm.words import hash_spans, mix, split_words, text_slices
from marketlake.sources.tables import materialize, new_output_folder

#: Words in the longest sequences that count.
ORDER = 3
#: Text in a segment, and entries in one part of a table, about.
SEGMENT_BYTES = 4 << 20
PART_KEYS = 1 << 18
#: Keys of sequences have this many bits more than it takes to number the corpus's tokens, so
#: about one sequence in 2 ** SPARE_BITS shares its key, and so its count, with another.
SPARE_BITS = 20
#: Counts up to this one are discounted by the Good-Turing rule.
DISCOUNTED = 5
#: Taken from larger counts, so that every context leaves something for unseen words.
LEAST_DISCOUNT = 0.01
#: The least that is left for unseen words where sequences that share a key add up to more than 1.
LEAST_LEFT = 1e-15

#: The mark that ends each text; it is also the context of a text's first word.
END = hash_spans(np.array([0], np.uint8), np.array([0]), np.array([1]))[0]


def pack(values: np.ndarray) -> bytes:
    """An array compressed with all first bytes before all second ones and so on: small
    numbers then have long runs of zeros."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype="<u8")


class Discounts(NamedTuple):
    """Share of a count that is kept, for counts from 0 to DISCOUNTED."""

    kept: np.ndarray

    @classmethod
    def good_turing(cls, tally: list[int]) -> Discounts:
        """From how many entries have count 1, 2, ... DISCOUNTED + 1. Where these numbers
        are too few or uneven for the rule, half a count is taken."""
        n, k, kept = [0, *tally], DISCOUNTED, [0.0]
        common = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        for r in range(1, k + 1):
            rule = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0.0
            kept.append(rule if 0 < rule < 1 else 1 - 0.5 / r)
        return cls(np.array(kept))

    def apply(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= DISCOUNTED, counts * self.kept[np.minimum(counts, DISCOUNTED)], counts - LEAST_DISCOUNT)

    def freed(self, tally: list[int], distinct: int) -> float:
        """Counts taken from all entries together."""
        low = sum(n * r * (1 - self.kept[r]) for r, n in enumerate(tally[:DISCOUNTED], 1))
        return low + LEAST_DISCOUNT * (distinct - sum(tally[:DISCOUNTED]))


class Words(NamedTuple):
    """What the model knows of single words."""

    total: int
    distinct: int
    discounts: Discounts
    unseen: float

    @classmethod
    def learn(cls, total: int, distinct: int, tally: list[int]) -> Words:
        discounts = Discounts.good_turing(tally)
        unseen = discounts.freed(tally, distinct) / total if total else 1.0
        return cls(total, distinct, discounts, unseen)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounts.apply(counts) / max(self.total, 1), self.unseen)


class Grams(NamedTuple):
    """Distinct sequences of n words in a segment: their sorted keys and a token that each
    ends at; for every token the sequence that ends there (-1: none) and, among those of
    n - 1 words, its context."""

    keys: np.ndarray
    token: np.ndarray
    of_token: np.ndarray
    context: np.ndarray


class Segment:
    """A row of the segment table as arrays. Tokens index ``words``."""

    def __init__(self, row: dict) -> None:
        self.number, self.keys, self.held_out = row["segment"], row["keys"], np.array(row["held_out"], bool)
        self.words, self.tokens = unpack_keys(row["words"]), unpack(row["tokens"], "<u4")
        self.lengths = np.array(row["lengths"], np.int64)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.training = ~self.held_out[self.text]

    def grams(self, order: int, bits: int = 64) -> list[Grams]:
        """Sequences of one word, of two, and so on up to ``order``. The mark before a
        text counts as a word; sequences don't reach beyond it. Keys of more than one word
        have their first ``bits`` bits, the others are 0 and cost nothing once packed."""
        start = np.cumsum(self.lengths) - self.lengths
        place = np.arange(len(self.tokens)) - start[self.text]
        before = np.roll(self.tokens, 1)
        before[start] = np.searchsorted(self.words, END)
        found = [Grams(self.words, np.zeros(0, np.int64), self.tokens, before)]
        for n in range(2, order + 1):
            at = np.flatnonzero(place >= n - 2)
            keys = mix(found[-1].keys[before[at]] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens[at]])
            keys &= np.uint64((1 << 64) - (1 << (64 - bits)))
            keys, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
            of_token = np.full(len(self.tokens), -1)
            of_token[at] = inverse
            found.append(Grams(keys, at[first], of_token, before))
            before = np.roll(of_token, 1)
        return found


def _segments(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, held_out) gathered into segments."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for i, (rows, texts) in enumerate(text_slices(batches, limit=SEGMENT_BYTES)):
            words = split_words([t.lower() for t in texts])
            ends = words.first[1:] + np.arange(len(texts))
            tokens = np.full(len(words.hashes) + len(texts), END)
            tokens[np.delete(np.arange(len(tokens)), ends)] = words.hashes
            known, tokens = np.unique(tokens, return_inverse=True)
            lists = [rows.column("doc_id"), rows.column("held_out"), pa.array(np.diff(words.first) + 1)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.concat_arrays([x])) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part + i]), *lists, pa.array([pack_keys(known)]), pa.array([pack(tokens.astype("<u4"))]), pa.array([len(known)]), pa.array([len(tokens)])],
                ["segment", "keys", "held_out", "lengths", "words", "tokens", "n_words", "n_tokens"],
            )

    kinds = f"segment long, keys array<{key}>, held_out array<boolean>, lengths array<long>, words binary, tokens binary, n_words long, n_tokens long"
    return docs.mapInArrow(run, kinds)


def _per_segment(rows: DataFrame, fn: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``fn`` to one segment row after the other."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist(list(fn(batch.slice(i, 1).to_pylist()[0])), kinds)

    return rows.mapInArrow(run, schema)


NO_KEYS = np.zeros(0, "<u8")


def _entries(segment: int, start: int, end: int, keys: np.ndarray, values: np.ndarray, asked: np.ndarray = NO_KEYS) -> Iterator[dict]:
    """Sorted keys with their values, and sorted keys that are only asked for, cut into the
    parts of a table from ``start`` to ``end``."""
    parts = end - start
    bounds = (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)
    edges, edges_asked = ([0, *np.searchsorted(k, bounds), len(k)] for k in (keys, asked))
    for i in range(parts):
        own, other = slice(*edges[i : i + 2]), slice(*edges_asked[i : i + 2])
        if own.stop > own.start or other.stop > other.start:
            yield {"segment": segment, "part": start + i, "keys": pack_keys(keys[own]), "values": pack(values[own]), "asked": pack_keys(asked[other])}


ENTRIES = "segment long, part int, keys binary, values binary, asked binary"


def _count(entries: DataFrame) -> DataFrame:
    """Add up the values of equal keys over all segments. A value is twice the count in
    training, plus one if held-out texts have the key. Returns (segment, part, totals,
    first, tally): the totals in the order of the segment's keys and of the same form, a
    bit for each key that is true in one segment only, and how many new keys have count 1,
    2, ..., with the number of all counted keys and the sum of their counts last."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(x) for x in rows["keys"]]
        edges = np.cumsum([len(k) for k in keys])[:-1]
        _, first, of_entry = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        values = np.concatenate([unpack(x, "<u8") for x in rows["values"]])
        totals = np.bincount(of_entry, values >> np.uint64(1)).astype("<u8")
        asked = np.bincount(of_entry, values & np.uint64(1)) > 0
        new = np.zeros(len(of_entry), bool)
        new[first] = True
        tally = [*(np.count_nonzero(totals == r) for r in range(1, DISCOUNTED + 2)), np.count_nonzero(totals), int(totals.sum())]
        return pd.DataFrame({
            "segment": rows["segment"], "part": rows["part"],
            "totals": [pack(x) for x in np.split((2 * totals + asked)[of_entry], edges)],
            "first": [np.packbits(x).tobytes() for x in np.split(new, edges)],
            "tally": [tally, *([[0] * len(tally)] * (len(rows) - 1))],
        })

    return materialize(entries.groupBy("part").applyInPandas(add, "segment long, part int, totals binary, first binary, tally array<long>"), "counts")


def _tally(counts: DataFrame) -> list[int]:
    sums = [F.coalesce(F.sum(F.get("tally", F.lit(i))), F.lit(0)) for i in range(DISCOUNTED + 3)]
    return list(counts.agg(*(s.alias(f"n{i}") for i, s in enumerate(sums))).first())


def _weigh(entries: DataFrame) -> DataFrame:
    """The backoff weights of the contexts that each segment asks for, from two sums over a
    context's followers in training: their probabilities after it, and alone."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        known, of_entry = np.unique(np.concatenate([unpack_keys(x) for x in rows["keys"]]), return_inverse=True)
        values = np.concatenate([unpack(x, "<c16") for x in rows["values"]])
        left, alone = (np.maximum(1 - np.bincount(of_entry, x), LEAST_LEFT) for x in (values.real, values.imag))
        weights = (left / alone).astype("<f8")
        found = [pack(weights[np.searchsorted(known, unpack_keys(x))]) for x in rows["asked"]]
        return pd.DataFrame({"segment": rows["segment"], "part": rows["part"], "totals": found})

    return materialize(entries.groupBy("part").applyInPandas(add, "segment long, part int, totals binary"), "weights")


def _answers(counts: DataFrame, name: str, *columns: str) -> DataFrame:
    """All answers to a segment in one row, in the order of the table's parts."""
    return counts.groupBy("segment").agg(F.sort_array(F.collect_list(F.struct("part", *columns))).alias(name))


def _joined(answers: list[dict], column: str, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(a[column], kind) for a in answers)])


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out), learning from the rows not held out how
    likely a word is after the ``order`` - 1 (at least one) before it.

    Returns per row doc_id, held_out, n_tokens (words and one end mark), n_known (those seen
    in training), train_tokens, base_score (log10 under a plain model of single words) and
    score (log10 under the backoff model). Letter case of A-Z doesn't count. A NULL or
    empty text is an end mark alone. NULL in held_out counts as false.
    """
    spark = docs.sparkSession
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"segments_{uuid.uuid4().hex}"
    rows = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    # Stored in buckets by segment, so that the answers come to the segments and not the other way round.
    _segments(rows).write.bucketBy(spread, "segment").option("path", new_output_folder(spark, "segments")).saveAsTable(name)
    segments = spark.table(name)
    n_words, n_tokens = segments.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    bits = min(64, int(n_tokens or 0).bit_length() + SPARE_BITS)
    # Sequences of each length have a range of parts of their own.
    parts = np.cumsum([0, int(n_words or 0) // PART_KEYS + 1, *[int(n_tokens or 0) // PART_KEYS + 1] * (order - 1)]).tolist()

    def listed(row: dict) -> Iterator[dict]:
        own = Segment(row)
        for grams, start, end in zip(own.grams(order, bits), parts, parts[1:], strict=False):
            counts, others = (np.bincount(grams.of_token[which & (grams.of_token >= 0)], minlength=len(grams.keys)) for which in (own.training, ~own.training))
            yield from _entries(own.number, start, end, grams.keys, (2 * counts + (others > 0)).astype("<u8"))

    counted = _count(_per_segment(segments, listed, ENTRIES))
    tallies = [_tally(counted.where(F.col("part").between(a, b - 1))) for a, b in zip(parts, parts[1:], strict=False)]
    *tally, distinct, total = tallies[0]
    model = Words.learn(total, distinct, tally)
    discounts = [Discounts.good_turing(t[: DISCOUNTED + 1]) for t in tallies]

    def split(values: np.ndarray, sizes: list[int]) -> list[np.ndarray]:
        return np.split(values, np.cumsum(sizes)[:-1])

    def known(row: dict) -> tuple[Segment, list[Grams], list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """A segment with its sequences of each length, their counts in training, whether
        held-out texts have them, and the contexts from which the segment backs off."""
        own = Segment(row)
        levels = own.grams(order, bits)
        totals = split(_joined(row["found"], "totals", "<u8"), [len(grams.keys) for grams in levels])
        counts, held = [t >> np.uint64(1) for t in totals], [(t & np.uint64(1)) > 0 for t in totals]
        missing = []
        for n in range(1, order):
            at = np.flatnonzero(levels[n].of_token >= 0)
            context = levels[n].context[at[counts[n][levels[n].of_token[at]] == 0]]
            missing.append(np.unique(context[counts[n - 1][context] > 0]))
        return own, levels, counts, held, missing

    def contexts(row: dict) -> Iterator[dict]:
        own, levels, counts, held, missing = known(row)
        bits = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(a["first"], np.uint8), count=zstandard.frame_content_size(a["totals"]) // 8) for a in row["found"])])
        first = split(bits, [len(grams.keys) for grams in levels])
        for n in range(1, order):
            shorter, grams = levels[n - 1], levels[n]
            at = np.flatnonzero((first[n] > 0) & (counts[n] > 0) & held[n - 1][grams.context[grams.token]])
            token = grams.token[at]
            context, lower = grams.context[token], counts[n - 1][shorter.of_token[token]]
            after = discounts[n].apply(counts[n][at]) / counts[n - 1][context]
            alone = model.probability(lower) if n == 1 else discounts[n - 1].apply(lower) / counts[n - 2][shorter.context[token]]
            context, place = np.unique(context, return_inverse=True)
            sums = np.bincount(place, after, len(context)) + 1j * np.bincount(place, alone, len(context))
            yield from _entries(own.number, parts[n - 1], parts[n], shorter.keys[context], sums.astype("<c16"), shorter.keys[missing[n - 1]])

    found = segments.join(_answers(counted, "found", "totals", "first"), "segment")
    weights = _weigh(_per_segment(found, contexts, ENTRIES))

    def score(row: dict) -> Iterator[dict]:
        own, levels, counts, _, missing = known(row)
        weights = split(_joined(row["weights_found"] or [], "totals", "<f8"), [len(m) for m in missing])
        likely = model.probability(counts[0])[own.tokens]
        for n in range(1, order):
            at = np.flatnonzero(levels[n].of_token >= 0)
            context, times = levels[n].context[at], counts[n][levels[n].of_token[at]]
            weight = np.ones(len(levels[n - 1].keys))
            weight[missing[n - 1]] = weights[n - 1]
            likely[at] = np.where(times > 0, discounts[n].apply(times) / np.maximum(counts[n - 1][context], 1), weight[context] * likely[at])
        base = np.log10((counts[0] + 0.5) / (total + 0.5 * (distinct + 1)))
        n_texts = len(own.lengths)
        sums = [np.bincount(own.text, x, n_texts) for x in (counts[0][own.tokens] > 0, base[own.tokens], np.log10(likely))]
        for key, held, length, seen, plain, full in zip(own.keys, own.held_out.tolist(), own.lengths.tolist(), *(x.tolist() for x in sums), strict=True):
            yield {"doc_id": key, "held_out": held, "n_tokens": length, "n_known": int(seen), "train_tokens": total, "base_score": plain, "score": full}

    key = docs.schema["doc_id"].dataType.simpleString()
    scores = _per_segment(
        found.join(_answers(weights, "weights_found", "totals"), "segment", "left"),
        score,
        f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    scores = materialize(scores, "scores")
    spark.sql(f"DROP TABLE {name}")  # the entry in the catalog; its files stay
    return scores


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document in ``folder``; one in five is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), 5)))
