"""Near-duplicate documents: a similarity join on shingles of five words.

Two documents are linked if their sets of five-word sequences have a Jaccard similarity
of at least 0.8. Candidates come from an LSH forest. Each of its trees writes a document
as a short string of MinHash values and keeps all strings sorted, which makes it a prefix
trie: similar documents share long prefixes and stand side by side. Neighbours are taken
at their longest common prefix, and ever shorter ones are allowed until a pair at the
similarity wanted is found by some tree with the target probability. All documents that
candidates connect are then compared exactly.

A few trees find nearly all groups. The rest of the forest is told which group a document is
in and reports only neighbours from different ones, so a large group of copies doesn't come
out of every tree again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.links import link_groups
from marketlake.llm.words import Words, mix, ngrams, split_words, text_slices
from marketlake.operators.graphs import connected_components
from marketlake.sources.tables import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Trees of the forest, and MinHash values in a tree's strings.
TREES, DEPTH = 24, 8
#: Trees searched first; the others then only look for links between the groups found.
FIRST_TREES = 4
#: Chance that a pair of the wanted similarity meets in some tree.
RECALL = 0.999

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
#: One bit of so many MinHash values gives a rough similarity.
SKETCH_BITS = 128


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest common prefix that finds a pair of this similarity often enough."""
    fit = [d for d in range(1, depth + 1) if 1 - (1 - similarity**d) ** trees >= recall]
    return max(fit, default=1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct shingles of each text, hashed and sorted. Letter case of A-Z doesn't
    count. A text of one to four words is one shingle; one without words has none."""
    words: Words = split_words([t.lower() for t in texts])
    hashes, sets = ngrams(words.hashes, SHINGLE_WORDS), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        whole = b - a < SHINGLE_WORDS
        sets.append(np.unique(ngrams(words.hashes[a:b], b - a) if whole else hashes[a : b - SHINGLE_WORDS + 1]) if b > a else hashes[:0])
    return sets


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """TREES * DEPTH MinHash values of a non-empty set, cut to 16 bits each."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(least, (values[i : i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def similar(texts: list[bytes], similarity: float = SIMILARITY) -> np.ndarray:
    """True where two texts' shingle sets have at least this Jaccard similarity."""
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    columns, owners = np.unique(columns[shared], return_inverse=True)[1], owners[shared]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        held = np.zeros((len(sets), min(width, int(columns[-1]) + 1 - start)), np.float32)
        held[owners[a:b], columns[a:b] - start] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes[None, :] - common.astype(np.float64)
    return common >= similarity * np.maximum(either, 1) - 1e-9


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the shingle set, its trie strings and a sketch; NULL without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            digests, strings, sketches = [], [], []
            for s in shingle_sets(texts):
                if not len(s):
                    digests.append(None), strings.append(None), sketches.append(None)
                    continue
                values = min_hashes(s)
                digests.append(np.array([mix(s).sum(), mix(~s).sum()], np.uint64).tobytes())
                strings.append(values.tobytes())
                sketches.append(np.packbits(values[:SKETCH_BITS].astype(np.uint8) & 1).tobytes())
            columns = [part.column("doc_id"), *(pa.array(c, pa.binary()) for c in (digests, strings, sketches))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "strings", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, digest binary, strings binary, sketch binary")


def _neighbours(rows: DataFrame, prefix: int) -> DataFrame:
    """Pairs (a, b) of ids that stand side by side in a tree, or with one between them that
    is unlike both, share a prefix of this length and have similar sketches, but are in no
    common group yet. ``rows``: tree, string, id, sketch, group."""
    ordered = rows.repartitionByRange("tree", "string", "id").sortWithinPartitions("tree", "string", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([b for b in (last, batch) if b is not None]).combine_chunks()
            last = batch.slice(max(0, batch.num_rows - 2))
            strings, sketches = (
                np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint8).reshape(table.num_rows, -1) for c in ("string", "sketch")
            )
            tree, ids, groups = (table.column(c).to_numpy() for c in ("tree", "id", "group"))

            def near(step: int) -> np.ndarray:
                same = (tree[step:] == tree[:-step]) & (strings[step:, : 2 * prefix] == strings[:-step, : 2 * prefix]).all(axis=1)
                at = np.flatnonzero(same)
                same[at] = np.bitwise_count(sketches[at] ^ sketches[at + step]).sum(axis=1) <= SKETCH_BITS // 4
                return same

            next_one = near(1)
            next_but_one = near(2) & ~(next_one[:-1] & next_one[1:])  # else they are connected already
            one, two = np.flatnonzero(next_one), np.flatnonzero(next_but_one)
            left, right = np.concatenate([one, two]), np.concatenate([one + 1, two + 2])
            apart = groups[left] != groups[right]
            a, b = ids[left[apart]], ids[right[apart]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return ordered.mapInArrow(run, "a long, b long").distinct()


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all ``classes`` (id, strings, sketch) which may be similar."""

    def search(rows: DataFrame, first: int, last: int) -> DataFrame:
        string = f"substring(strings, i * {2 * DEPTH} + 1, {2 * DEPTH})"
        trees = F.expr(f"transform(sequence({first}, {last}), i -> struct(i AS tree, {string} AS string))")
        return _neighbours(rows.select("id", "sketch", "group", F.inline(trees)), prefix_length(SIMILARITY))

    groups = connected_components(search(classes.withColumn("group", F.col("id")), 0, FIRST_TREES - 1))
    grouped = classes.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    return groups.where("id <> component").toDF("a", "b").union(search(grouped, FIRST_TREES, TREES - 1))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id integer, text).

    Returns per row doc_id, ``n_links`` (other documents with a similarity of 0.8 or
    more), ``component_id`` (the smallest doc_id that links lead to) and ``kept``, true for
    one document of each group. Texts without words link with nothing. Rows without a
    doc_id are left out; repeated ones count as copies, and a doc_id has one text.
    """
    signed = materialize(_signatures(docs.where("doc_id IS NOT NULL")), "signatures")
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("strings").alias("strings"), F.first("sketch").alias("sketch")
    )
    classes = materialize(classes, "classes")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("payload"))
    items = texts.join(classes.select("id", F.col("copies").alias("weight")), "id")
    items = items.groupBy("id", "weight").agg(F.max("payload").alias("payload"))  # repeated rows have one text
    linked = link_groups(items, _candidates(classes), similar)
    classes = classes.select("digest", "id", "copies").join(linked, "id", "left").select(
        "digest", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
