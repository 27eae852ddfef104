"""Jobs at the edges of the warehouse: parsing landed JSON files, landing raw
responses, converting them to Parquet, JSON Lines, publishing feed partitions,
loading by column name and setting aside rows the load cannot use.

Each job takes a SparkSession and the folder holding the feed tables. Jobs that
write put their files in a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) unless ``out`` is given, and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import quality
from marketlake.sources import files, payloads
from marketlake.sources.tables import new_output_folder, read_feed

PUBLISH_DATE = "2025-06-03"


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else new_output_folder(spark, job)


# -- parsing landed files -----------------------------------------------------
def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed listing file version parsed into typed records with their position."""
    return payloads.parse_listings(payloads.read_payloads(spark, folder))


def read_markets(spark: SparkSession, folder: str, envelope: str = "markets") -> DataFrame:
    """Every landed market file version, bare or wrapped, one row per market."""
    return payloads.parse_markets(payloads.read_payloads(spark, folder), envelope)


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bars file version, one row per bar, ``t`` renamed ``t_time``."""
    return payloads.parse_bars(payloads.read_payloads(spark, folder))


def read_news(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed news file version, one row per article, nested fields kept."""
    return payloads.parse_news(payloads.read_payloads(spark, folder))


def latest_snapshot(
    spark: SparkSession, folder: str, feed: str = "bars", run_date: dt.date | str = "2025-12-31"
) -> DataFrame:
    """The files of ``feed`` a run for ``run_date`` reads."""
    return payloads.latest_snapshot(payloads.read_payloads(spark, folder), feed, run_date)


# -- landing and converting -----------------------------------------------------
def land_raw_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every raw response under its feed and load date; return what is stored."""
    root = _out(spark, "landed", out)
    files.land_raw_json(payloads.read_payloads(spark, folder), root)
    return files.read_landed_json(spark, root)


def json_to_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Convert the newest news and bars files to Parquet by load date; return the
    news rows read back."""
    root = _out(spark, "converted", out)
    files.json_to_parquet(payloads.read_payloads(spark, folder), root)
    return files.read_converted(spark, root, "news")


def jsonl_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Listing records written as JSON Lines and read back with the declared schema."""
    path = _out(spark, "listings-jsonl", out)
    files.write_json_lines(read_feed(spark, folder, "listing_feed"), path)
    return files.read_json_lines(spark, path, schemas.LISTING_FEED)


# -- publishing ---------------------------------------------------------------
def publish_partition(
    spark: SparkSession, folder: str, republish: dt.date | str = PUBLISH_DATE, out: str | None = None
) -> DataFrame:
    """Publish every day of bars (as ``ohlc``) and news (as ``news``), republish one
    day from the same rows, and return the row count of every published partition."""
    root = _out(spark, "published", out)
    feeds = {"ohlc": read_feed(spark, folder, "bar_feed"), "news": read_feed(spark, folder, "news_feed")}
    for table, rows in feeds.items():
        files.publish_by_load_date(rows, root, table)
    day = F.col("load_date") == F.lit(republish).cast("date")
    for table, rows in feeds.items():
        files.publish_by_load_date(rows.where(day), root, table)
    schemas_of = {"ohlc": schemas.BAR_FEED, "news": schemas.NEWS_FEED}
    counts = [
        files.partition_counts(files.read_published(spark, root, t, schemas_of[t]), t) for t in feeds
    ]
    return counts[0].unionByName(counts[1])


def load_by_name(spark: SparkSession, folder: str, load_date: dt.date | str = PUBLISH_DATE) -> DataFrame:
    """One day's bars in the warehouse price table's shape, columns matched by name."""
    bars = read_feed(spark, folder, "bar_feed").where(F.col("load_date") == F.lit(load_date).cast("date"))
    return files.align_by_name(bars, schemas.OHLC)


# -- quarantine -----------------------------------------------------------------
def quarantine_bad_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Feed rows the warehouse load cannot key or parse, with the reason, written
    beside the warehouse and read back."""
    path = _out(spark, "quarantine", out)
    rows = quality.quarantine_bad_rows(read_feed(spark, folder, "bar_feed"), read_feed(spark, folder, "news_feed"))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
