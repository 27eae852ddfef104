"""Catching up on landed files: every day merged into the warehouse, with a log of changes."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.times import midnight
from marketlake.operators import merge, replay
from marketlake.plans.jobs import DIMENSION_COLUMNS
from marketlake.plans.refresh import feeds_from_payloads, refresh_master_data
from marketlake.plans.warehouse import Feeds
from marketlake.sources.tables import feed_path, materialize, new_output_folder, write_version

CHANGE_LOG = "load_date date, table_name string, inserted long, updated long, unchanged long, total_rows long"


def replay_files(landed: DataFrame, root: str) -> DataFrame:
    """Merge all days of ``landed`` raw files into the eight warehouse tables under ``root``
    and return what each day changed in each of them.

    Only the newest version of a file counts. The tables are stored as the version of the
    last landed day, so running the same days again replaces them with equal ones, and keys
    of earlier runs keep their ids. Files without records add nothing.
    """
    spark = landed.sparkSession
    last = landed.agg(F.max("load_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], CHANGE_LOG)
    parsed = feeds_from_payloads(landed)
    feeds = Feeds(*(materialize(getattr(parsed, f.name), f.name) for f in fields(Feeds)))
    bars = materialize(replay.daily_bars(feeds.bars), "daily-bars")
    news = materialize(replay.daily_articles(feeds.news), "daily-news")
    master = refresh_master_data(spark, feeds, f"{root}/master", last)

    tables = {t: df.select(*DIMENSION_COLUMNS[t], midnight(F.col("first_seen")).alias("inserted_at")) for t, df in master.items()}
    tables |= {"news": merge.merge_news_first_seen(news), "ohlc": merge.backfill_bars(bars)}
    for table, rows in tables.items():
        write_version(rows, f"{root}/warehouse/{table}", "run_date", last)
    final = replay.dims.Dimensions(*master.values())
    log = replay.change_log(landed, feeds.listings, feeds.markets, bars, news, final)
    return write_version(log, f"{root}/changes", "run_date", last)


def replay_landed_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge every day of the folder's landed files and log what each day changed."""
    landed = spark.read.schema(schemas.FEED_PAYLOADS).parquet(feed_path(folder, "landed_files"))
    return replay_files(landed, out.rstrip("/") if out else new_output_folder(spark, "replay"))
