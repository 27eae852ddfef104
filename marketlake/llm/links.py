"""Links between similar items, and the groups that linked items form.

Candidate search ends in cells: small sets of items that may be similar. Here all pairs
of a cell are compared, a large cell as many pairs of blocks in as many tasks, so that no
task holds more than two blocks. What comes out is a row for each item, not for each
pair, so a group of thousands of alike items stays as small as its members.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.graphs import connected_components
from marketlake.sources.tables import materialize

#: Items and payload bytes in a block at most, about.
BLOCK_ITEMS = 1024
BLOCK_BYTES = 32 << 20
#: Items and payload bytes compared in one task, about, where cells are small.
TASK_ITEMS, TASK_BYTES = 2048, 64 << 20


def _smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each item of a symmetric matrix of links the first item that it reaches."""
    n = len(linked)
    root = np.arange(n)
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1, initial=n))
        near = near[near]
        if (near == root).all():
            return root
        root = near


def link_cells(items: DataFrame, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Compare the items of each cell: ``items`` (cell long, id long, weight long,
    payload binary), ``linked`` from payloads to a matrix that is true where two of them
    are similar.

    Returns rows (cell, id, n_links, root, whole): the weight of the items linked with
    this one, and the smallest id that it reaches. A cell of several blocks gives an item
    several rows, with ``whole`` false: sum the links and join the roots.
    """
    sizes = items.groupBy("cell").agg(F.count("*").alias("n"), F.sum(F.length("payload")).alias("bytes")).where("n > 1")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ITEMS, F.least(F.col("n") / 2, F.col("bytes") / BLOCK_BYTES))).cast("int")
    dealt = items.join(sizes.select("cell", blocks.alias("blocks")), "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = spread.select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "weight", "payload", (F.col("blocks") == 1).alias("whole"),
    )
    n_items, n_bytes = items.agg(F.count("*"), F.coalesce(F.sum(F.length("payload")), F.lit(0))).first()
    tasks = 1 + max(n_items // TASK_ITEMS, n_bytes // TASK_BYTES)
    task = F.when(F.col("whole"), F.pmod(F.xxhash64("cell"), F.lit(tasks))).otherwise(F.xxhash64("cell", "low", "high"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["cell", "low", "high", "id"]).reset_index(drop=True)
        units = part[["cell", "low", "high"]].to_numpy()
        edges = np.flatnonzero(np.r_[True, (units[1:] != units[:-1]).any(axis=1), True])
        n_links, roots = np.zeros(len(part), np.int64), part["id"].to_numpy().copy()
        weights, block, payloads = part["weight"].to_numpy(), part["block"].to_numpy(), part["payload"].tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            if b - a < 2:
                continue
            matrix = linked(payloads[a:b])
            np.fill_diagonal(matrix, False)
            if units[a, 1] != units[a, 2]:
                matrix &= block[a:b, None] != block[None, a:b]
            n_links[a:b] = matrix @ weights[a:b]
            roots[a:b] = roots[a:b][_smallest_reached(matrix)]
        return pd.DataFrame({"cell": part["cell"], "id": part["id"], "n_links": n_links, "root": roots, "whole": part["whole"]})

    return unit.groupBy(task.alias("task")).applyInPandas(compare, "cell long, id long, n_links long, root long, whole boolean")


def link_groups(items: DataFrame, candidates: DataFrame, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Exact links and groups of ``items`` (id, weight, payload) from ``candidates`` (a, b).

    All items that candidates connect are compared with each other, so a link counts even
    where the search missed that very pair. Returns (id, n_links, component) for the items
    in candidates.
    """
    cells = connected_components(candidates).withColumnRenamed("component", "cell")
    found = materialize(link_cells(items.join(cells, "id").select("cell", "id", "weight", "payload"), linked), "links")
    whole = found.where("whole").select("id", "n_links", F.col("root").alias("component"))
    parts = found.where("NOT whole")
    if parts.isEmpty():
        return whole
    joined = connected_components(parts.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = parts.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(joined, "id", "left")
    return whole.union(counted.select("id", "n_links", F.coalesce("component", "id")))
