"""Counting in listed days (trading days, export dates) instead of calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_listed_day(dates: DataFrame, listed: DataFrame) -> DataFrame:
    """For each of ``dates`` the first of the ``listed`` days on or after it.

    Both have one column ``day``. Returns ``day``, ``day_no`` (the position of that listed
    day, from 1) and ``last_no`` (the number of listed days). Dates after the last listed
    day are left out, as are NULLs. The windows see one row per calendar day, so they stay
    small whatever the tables hold.
    """
    days = (
        dates.select("day", F.lit(0).alias("listed"))
        .union(listed.select("day", F.lit(1)))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.max("listed").alias("listed"))
    )
    everything = Window.partitionBy(F.lit(0))
    numbered = days.select(
        "day",
        (F.sum("listed").over(everything.orderBy("day")) + 1 - F.col("listed")).alias("day_no"),
        F.sum("listed").over(everything).alias("last_no"),
    )
    return numbered.where("day_no <= last_no")
