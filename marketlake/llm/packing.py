"""Packing documents into training sequences of equal length by best fit, under conflicts.

A sequence should mix sources and never show two copies of a text. Open sequences are
kept in order of the room left in them, each with a bitmap of its sources and one of its
groups of copies. A document goes to the fullest sequence that has room for it; where the
bitmaps say no, the search goes on to the next one up, and a new sequence is begun only
when none is left. Documents are dealt to many tasks by a hash, so a large source or
group of copies is spread evenly, and each task packs its own sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.near_texts import near_duplicates
from marketlake.sources.tables import materialize

#: Words in a sequence.
CAPACITY = 4096
#: Documents of one source that a sequence holds at most.
PER_SOURCE = 4
#: Documents packed together in one task, about.
TASK_DOCUMENTS = 8192

WORD = r"[^\x20\x09-\x0D]+"


def best_fit(
    lengths: list[int], sources: list[int], groups: list[int], capacity: int, per_source: int
) -> list[tuple[int, int, int, int, int]]:
    """Place documents, the longest first. Returns (document, start in it, length,
    sequence, place in the sequence) for every piece.

    A document longer than ``capacity`` fills sequences of its own and leaves a rest
    that is placed like a document. ``groups`` numbers groups of copies, -1: none.
    """
    placed, n_sequences, n_sources = [], 0, max(sources, default=0) + 1
    room: list[tuple[int, int]] = []  # room left and sequence, in order
    held_sources: dict[int, int] = {}  # bit level * n_sources + source: more than `level` documents of it
    held_groups: dict[int, int] = {}
    for doc in sorted(range(len(lengths)), key=lambda i: (-(lengths[i] % capacity), i)):
        start = 0
        while lengths[doc] - start >= capacity:
            placed.append((doc, start, capacity, n_sequences, 0))
            start, n_sequences = start + capacity, n_sequences + 1
        need = lengths[doc] - start
        if not need:
            continue
        group = 1 << groups[doc] if groups[doc] >= 0 else 0
        full = 1 << ((per_source - 1) * n_sources + sources[doc])
        at = bisect_left(room, (need, -1))
        while at < len(room) and (held_sources[room[at][1]] & full or held_groups[room[at][1]] & group):
            at += 1
        if at < len(room):
            left, sequence = room.pop(at)
        else:
            left, sequence, n_sequences = capacity, n_sequences, n_sequences + 1
            held_sources[sequence] = held_groups[sequence] = 0
        placed.append((doc, start, need, sequence, capacity - left))
        bit = 1 << sources[doc]
        while held_sources[sequence] & bit:
            bit <<= n_sources
        held_sources[sequence] |= bit
        held_groups[sequence] |= group
        if left > need:
            insort(room, (left - need, sequence))
    return placed


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Pack ``docs`` (doc_id, length, source, copies) into sequences of ``capacity``.

    Returns a row for every piece: doc_id, start and length in the document, sequence
    and offset in the sequence. No sequence holds two documents with the same non-NULL
    ``copies``, or more than ``per_source`` of one source (NULL is a source as well).
    Documents without a positive length get no row; repeated rows are packed each.
    """
    docs = docs.where("length > 0").select("doc_id", F.col("length").cast("long"), "source", "copies")
    tasks = max(1, -(-docs.count() // TASK_DOCUMENTS))
    deal = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(tasks))
    key = docs.schema["doc_id"].dataType.simpleString()

    def pack(task: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id"], kind="stable").reset_index(drop=True)
        repeated = part["copies"].notna() & part["copies"].duplicated(keep=False)
        groups = pd.factorize(part["copies"].where(repeated))[0]
        sources = pd.factorize(part["source"].astype(object))[0] + 1
        pieces = best_fit(part["length"].tolist(), sources.tolist(), groups.tolist(), capacity, per_source)
        out = pd.DataFrame(pieces, columns=["doc", "start", "length", "sequence", "offset"])
        out.insert(0, "doc_id", part["doc_id"].take(out.pop("doc")).to_numpy())
        out["sequence"] += int(task[0]) << 32
        return out

    return docs.groupBy(deal.alias("task")).applyInPandas(pack, f"doc_id {key}, start long, length long, sequence long, offset long")


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source) as packing takes them: length is the number of
    words and one end mark; equal texts are copies. NULL and empty texts have the end
    mark alone and are no copies."""
    return docs.select(
        "doc_id",
        (F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1).alias("length"),
        "source",
        F.when(F.length("text") > 0, F.xxhash64("text")).alias("copies"),
    )


def with_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id integer, text, source) as packing takes them, where all texts of a
    group of near-duplicates are copies. Texts without words are no copies; of rows
    without a doc_id only equal texts are.

    The result is stored, as packing reads it more than once.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    copies = F.when(F.col("length") > 1, F.coalesce("component_id", "copies"))
    sized = with_lengths(docs).join(groups, "doc_id", "left")
    return materialize(sized.select("doc_id", "length", "source", copies.alias("copies")), "lengths")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and offset of every piece of every document in ``folder``. No sequence
    holds two near-duplicates."""
    return pack_documents(with_near_copies(spark.read.parquet(f"{folder}/documents.parquet")))
