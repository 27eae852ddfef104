"""Taking a landed day back out of the warehouse, for example a faulty delivery."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import merge
from marketlake.operators.snapshots import NATURAL_KEYS
from marketlake.plans.refresh import export_dimension, load_warehouse, previous_dimensions, warehouse_dimension, write_merged
from marketlake.plans.warehouse import Feeds, Warehouse, load_feeds
from marketlake.sources import files
from marketlake.sources.tables import materialize, new_output_folder, previous_version, read_version

WITHDRAWAL = "table_name string, removed long, changed long, total_rows long"


def restored_rows(
    table: DataFrame, rows: DataFrame, day: dt.date, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``table``, once merged from the feed ``rows``, as it would be without those landed on
    ``day``; in the form of :func:`marketlake.operators.merge.merge_changes`.

    Only keys that the day brought are worked out again, by ``reduce`` from their other rows.
    """
    faulty = F.col("load_date") == F.lit(day)
    touched = rows.where(faulty).select(*keys).distinct()
    fresh = reduce(rows.where(~faulty).join(touched, list(keys), "left_semi"))
    marked = table.join(touched.withColumn("_touched", F.lit(True)), list(keys), "left")
    return merge.merge_changes(marked, materialize(fresh.select(*table.columns), "restored"), keys, stale=F.col("_touched"))


def withdraw_day(spark: SparkSession, feeds: Feeds, root: str, day: dt.date) -> DataFrame:
    """Take the feed rows landed on ``day`` out of the warehouse that
    :func:`marketlake.plans.refresh.load_warehouse` keeps under ``root``.

    All eight tables are written again as the version of the newest load, equal to what the
    same loads give without that day; remaining keys keep their ids. The day's published bars
    and news are replaced by nothing. Later loads read all listings and markets, so the day
    must leave those feeds as well. Returns per table how many keys are gone, how many remain
    with another value, and how many it holds.
    """
    run_date = previous_version(spark, f"{root}/warehouse/ohlc", "run_date")
    landed = feeds.until(run_date)
    changes = []

    def store(table: str, merged: DataFrame) -> None:
        _, (_, _, changed, removed, total) = write_merged(merged, f"{root}/warehouse", table, run_date)
        changes.append((table, removed, changed, total))

    def stored(table: str) -> DataFrame:
        return read_version(spark, f"{root}/warehouse/{table}", "run_date", run_date)

    remaining = landed.where(F.col("load_date") != F.lit(day))
    master = f"{root}/master"
    corrected = Warehouse(spark, remaining, run_date, previous=previous_dimensions(spark, master), store=master)
    for table, rows in corrected.dimensions.tables().items():
        export_dimension(rows, root, table, run_date)
        fresh = warehouse_dimension(rows, table)
        store(table, merge.merge_changes(stored(table), fresh, NATURAL_KEYS[table], stale=F.lit(True)))
    store("news", restored_rows(stored("news"), landed.news, day, ["title"], merge.merge_news_first_seen))
    store("ohlc", restored_rows(stored("ohlc"), landed.bars, day, ["T", "t_time"], merge.backfill_bars))

    files.publish_nothing(spark, f"{root}/published", "ohlc", day, schemas.BAR_FEED)
    files.publish_nothing(spark, f"{root}/published", "news", day, schemas.NEWS_FEED)
    return spark.createDataFrame(changes, WITHDRAWAL)


def withdraw_landed_day(
    spark: SparkSession, folder: str, day: dt.date | str = "2025-07-03", out: str | None = None
) -> DataFrame:
    """Withdraw one landed day from the warehouse under ``out`` and report what changed.

    Where there is no warehouse yet, it is first loaded up to the newest day of the feeds.
    """
    root = out.rstrip("/") if out else new_output_folder(spark, "withdrawal")
    feeds, day = load_feeds(spark, folder), dt.date.fromisoformat(str(day))
    if previous_version(spark, f"{root}/warehouse/ohlc", "run_date") is None:
        load_warehouse(spark, feeds, root, feeds.newest_load_date() or day)
    return withdraw_day(spark, feeds, root, day)
