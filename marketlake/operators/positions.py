"""Gap-free positions over large ordered groups without a single-task window.

A plain ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every row of a
group in one task. When one group (one day, one source) holds a large share of the
data that task becomes the bottleneck. Here each group is cut into ordered blocks;
the rows of a block are numbered by a window over (group, block), and the block's
offset is the number of rows in earlier blocks, taken from a small per-block count
table. The result equals the plain window, with the work spread over all blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    out_col: str = "pos",
    block_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within ``group_cols``.

    Rows are ordered by ``block_cols`` (or ``block_order``, which must sort blocks
    consistently with ``order_cols``) and then by ``order_cols`` inside a block.
    ``block_cols`` must be a prefix of the sort order, so that every row of an
    earlier block sorts before every row of a later one.
    """
    group_cols = list(group_cols)
    block_cols = list(block_cols)
    block_sort = list(block_order) if block_order is not None else [F.col(c) for c in block_cols]
    counts = df.groupBy(*group_cols, *block_cols).agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.partitionBy(*group_cols).orderBy(*block_sort).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols,
        *block_cols,
        F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_block_offset"),
    )
    inside = Window.partitionBy(*group_cols, *block_cols).orderBy(*order_cols)
    return (
        df.join(offsets, on=group_cols + block_cols, how="inner")
        .withColumn(out_col, (F.col("_block_offset") + F.row_number().over(inside)).cast("long"))
        .drop("_block_offset")
    )
