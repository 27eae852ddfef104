"""Near-duplicate embeddings: cross-polytope hashing with several probes.

A vector is turned by a fast pseudo-random rotation (signs are flipped, then a Hadamard
transform mixes all components, three times). The axis that it then lies closest to,
with its direction, is its hash: close vectors mostly share it. Two rotations make a
bucket. A vector near the border between two axes also goes to the next best bucket of
each rotation. Vectors that meet in a bucket are compared, and so are finally all vectors
that links connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.links import link_cells, link_groups
from marketlake.llm.words import mix
from marketlake.sources.tables import materialize

SIMILARITY = 0.98
#: Hash tables; each takes two rotations.
TABLES = 8


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of flipping signs and a Hadamard transform; the number of components
    must be a power of two."""
    n, size = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            pairs = vectors.reshape(n, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def nearest_axes(vectors: np.ndarray) -> np.ndarray:
    """The two axes closest to each vector, numbered from 0, negative directions after
    the positive ones."""
    size = vectors.shape[1]
    best = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, : min(2, size)]
    best = best if size > 1 else np.repeat(best, 2, axis=1)
    return best + size * (np.take_along_axis(vectors, best, axis=1) < 0)


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """For each vector 3 * tables bucket numbers: in each table its own bucket and the
    next best by either rotation."""
    n, size = vectors.shape
    padded = np.zeros((n, 1 << max(0, size - 1).bit_length()))
    padded[:, :size] = vectors
    random = np.random.default_rng(size)
    out = []
    for table in range(tables):
        a, b = (nearest_axes(rotate(padded, random.choice([-1.0, 1.0], (3, padded.shape[1])))) for _ in range(2))
        for i, j in ((0, 0), (1, 0), (0, 1)):
            out.append((table << 48) + (a[:, i].astype(np.int64) << 24) + b[:, j])
    return np.stack(out, axis=1)


def aligned(payloads: list[bytes], similarity: float = SIMILARITY) -> np.ndarray:
    """True where the cosine of two vectors (64-bit floats) is at least ``similarity``;
    vectors of different length are never alike."""
    out = np.zeros((len(payloads), len(payloads)), bool)
    sizes = np.array([len(p) for p in payloads])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        vectors = np.frombuffer(b"".join(payloads[i] for i in at), "<f8").reshape(len(at), -1)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        out[np.ix_(at, at)] = unit @ unit.T >= similarity
    return out


def _place(vectors: DataFrame) -> DataFrame:
    """id, weight, payload and bucket cells of distinct vectors (label, embedding, id, weight)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(v, float) for v in batch.column("embedding").to_pylist()]
            labels, sizes = batch.column("label").to_pylist(), np.array([len(v) for v in lists])
            cells: list[np.ndarray] = [np.zeros(0, np.int64)] * len(lists)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own = mix(np.array([hash((labels[i], int(size))) for i in at]).astype(np.uint64))
                found = mix(buckets(np.stack([lists[i] / np.abs(lists[i]).max() for i in at])).astype(np.uint64) ^ own[:, None])
                for i, row in zip(at, found.view(np.int64), strict=True):
                    cells[i] = np.unique(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("weight"), pa.array([v.astype("<f8").tobytes() for v in lists]), pa.array(cells, pa.list_(pa.int64()))],
                ["id", "weight", "payload", "cells"],
            )

    return vectors.mapInArrow(run, "id long, weight long, payload binary, cells array<long>")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Groups of near-duplicates among ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not NULL and their cosine is at
    least 0.98. Returns per row vec_id, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest vec_id that links lead to) and ``kept``, true for one
    vector of each group. Vectors that are NULL, empty, zero, or hold a NULL, infinite or
    NaN component link with nothing. Rows without a vec_id are left out.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long").alias("label"), F.when(finite & F.col("label").isNotNull(), numbers).alias("embedding")
    )
    equal = rows.where("embedding IS NOT NULL").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    placed = materialize(_place(equal), "buckets")
    items = placed.select("id", "weight", "payload")
    met = link_cells(placed.select(F.explode("cells").alias("cell"), "id", "weight", "payload"), aligned)
    candidates = met.where("id <> root").select(F.col("root").alias("a"), F.col("id").alias("b")).distinct()
    linked = items.select("id", "weight").join(link_groups(items, candidates, aligned), "id", "left")
    result = equal.select("label", "embedding", "id").join(linked, "id")
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
        (F.coalesce("component", "id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding in ``folder``."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
