"""What became of every landed feed row in the warehouse.

A key's stored values come from one row, the last one landed for it, so the rows in use are
counted as keys by the day of their last row. Together with the rows that could not be
used, that leaves the replaced ones; no row has to be compared with another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_for_rows(
    feed: str, landed: DataFrame, keys: Sequence[str], position: Sequence[str], matched: DataFrame | None = None
) -> DataFrame:
    """Per load date of ``landed``, in which rows at equal ``position`` are copies, the number
    of its positions and what became of them.

    Returns feed, load_date, landed, current (a key's values come from it), superseded (a
    later row took its place), no_key (NULL in ``keys``) and unmatched. ``matched`` are the
    rows that passed the lookups before the load; all, when None.
    """
    usable = landed if matched is None else matched
    has_key = F.lit(True)
    for key in keys:
        has_key = has_key & F.col(key).isNotNull()
    place = ["load_date", *position]
    seen = usable.select(*place, F.lit(True).alias("matched"), has_key.alias("keyed"))
    if matched is not None:
        seen = seen.unionAll(landed.select(*place, F.lit(False), F.lit(False)))
    rows = seen.groupBy(*place).agg(F.max("matched").alias("matched"), F.max("keyed").alias("keyed"))
    days = rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("keyed").alias("_usable"),
        F.count_if(F.col("matched") & ~F.col("keyed")).alias("no_key"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    )
    last = usable.where(has_key).groupBy(*keys).agg(F.max("load_date").alias("load_date"))
    current = last.groupBy("load_date").agg(F.count(F.lit(1)).alias("current"))
    return days.join(current, "load_date", "left").na.fill(0, ["current"]).select(
        F.lit(feed).alias("feed"), "load_date", "landed", "current", (F.col("_usable") - F.col("current")).alias("superseded"), "no_key", "unmatched"
    )
