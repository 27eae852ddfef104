"""Raw JSON feed files as landed, and the parsers that turn them into feed rows.

``feed_payloads`` holds one row per landed file version: ``load_date``, ``feed``,
``file_name``, ``modified_at`` and the whole JSON text in ``body``. Every parser
uses ``from_json`` with a declared schema (never inference, which would turn
``cik`` into a number and cost a pass over the data) and ``posexplode`` for the
0-based array position. Both run inside whole-stage code generation; each file is
parsed in the task that reads it, so files parse in parallel across the cluster.

A file whose envelope member is missing (an error notice instead of a news feed, a
bars file for a day without trading) parses to a NULL array and gives no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.operators.merge import latest_per_key

FILE_COLUMNS = ["load_date", "file_name", "modified_at"]

# One bar as the bars API writes it: ``T`` is the ticker and ``t`` the bar time in
# epoch milliseconds. JSON field names are matched case-sensitively.
BAR_RECORD = T.StructType(
    [
        T.StructField("T", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)

BARS_BODY = T.StructType([T.StructField("results", T.ArrayType(BAR_RECORD))])
NEWS_BODY = T.StructType([T.StructField("feed", T.ArrayType(schemas.ARTICLE_FIELDS))])
LISTINGS_BODY = T.ArrayType(schemas.LISTING_FIELDS)
MARKETS_ARRAY = T.ArrayType(schemas.MARKET_FIELDS)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The ``feed_payloads`` table of ``folder`` with its declared schema."""
    return spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{folder.rstrip('/')}/feed_payloads.parquet")


def _explode(files: DataFrame, records: Column, fields: list[str], keep: list[str]) -> DataFrame:
    """One row per array element with its 0-based position as ``seq``."""
    return files.select(*keep, F.posexplode(records).alias("seq", "_r")).select(
        *keep, F.col("seq").cast("long").alias("seq"), *[F.col("_r").getField(f).alias(f) for f in fields]
    )


def parse_listings(payloads: DataFrame, keep: list[str] = FILE_COLUMNS) -> DataFrame:
    """Listing files (a bare array of records) as typed listing records.

    Text fields stay exactly as written (leading zeros, blanks, padding);
    ``isDelisted`` is boolean; missing keys and JSON nulls are NULL.
    """
    files = payloads.where(F.col("feed") == "listings")
    return _explode(files, F.from_json("body", LISTINGS_BODY), schemas.LISTING_DATA_COLUMNS, keep)


def parse_markets(payloads: DataFrame, envelope: str = "markets", keep: list[str] = FILE_COLUMNS) -> DataFrame:
    """Market files, either a bare array of markets or an object whose ``envelope``
    member holds that array. An object without the member gives no rows."""
    files = payloads.where(F.col("feed") == "markets")
    wrapped = T.StructType([T.StructField(envelope, MARKETS_ARRAY)])
    is_array = F.col("body").rlike(r"^\s*\[")
    records = F.when(is_array, F.from_json("body", MARKETS_ARRAY)).otherwise(
        F.from_json("body", wrapped).getField(envelope)
    )
    return _explode(files, records, [f.name for f in schemas.MARKET_FIELDS.fields], keep)


def parse_bars(payloads: DataFrame, keep: list[str] = FILE_COLUMNS) -> DataFrame:
    """Bar files: the ``results`` array unwrapped, key ``t`` renamed ``t_time``.

    JSON integers in price fields become doubles. A file without ``results`` (or
    with an empty one) gives no rows. Column names resolve without regard to case,
    so the parsed records are cast, field by field in order, to records whose
    time field is already called ``t_time`` before any field is selected.
    """
    files = payloads.where(F.col("feed") == "bars")
    renamed = T.ArrayType(
        T.StructType([T.StructField("t_time" if f.name == "t" else f.name, f.dataType) for f in BAR_RECORD.fields])
    )
    records = F.from_json("body", BARS_BODY).getField("results").cast(renamed)
    out = _explode(files, records, [f.name for f in renamed.elementType.fields], keep)
    return out.select(*keep, "seq", *[f.name for f in schemas.BAR_FIELDS.fields])


def parse_news(payloads: DataFrame, keep: list[str] = FILE_COLUMNS) -> DataFrame:
    """News files: the ``feed`` array of articles unwrapped, with authors, topics
    and ticker scores kept as nested arrays in their original order."""
    files = payloads.where(F.col("feed") == "news")
    return _explode(files, F.from_json("body", NEWS_BODY).getField("feed"), schemas.ARTICLE_COLUMNS, keep)


def newest_versions(payloads: DataFrame) -> DataFrame:
    """Of several landed versions of one file (same feed, load_date and
    file_name), only the one with the greatest ``modified_at``."""
    return latest_per_key(
        payloads,
        ["feed", "load_date", "file_name"],
        ["modified_at"],
        ["modified_at", "body"],
    )


def latest_snapshot(payloads: DataFrame, feed: str = "bars", run_date: dt.date | str = "2025-12-31") -> DataFrame:
    """Files a run for ``run_date`` reads from ``feed``: those of the newest load
    date not after the run date, newest version of each file name.

    The newest date is a one-row aggregate, broadcast to the filter; files landed
    after the run date never reach the plan.
    """
    eligible = payloads.where((F.col("feed") == feed) & (F.col("load_date") <= F.lit(run_date).cast("date")))
    newest_day = eligible.agg(F.max("load_date").alias("load_date"))
    day = eligible.join(F.broadcast(newest_day), on="load_date", how="left_semi")
    return latest_per_key(day, ["file_name"], ["modified_at"], ["load_date", "modified_at", "body"]).select(
        "load_date", "file_name", "modified_at", "body"
    )


# The bars files a run on 2025-12-31 reads, in plain SQL over feed_payloads (a
# test of latest_snapshot).
LATEST_BARS_FILES_SQL = """
WITH eligible AS (
  SELECT * FROM feed_payloads WHERE feed = 'bars' AND load_date <= DATE '2025-12-31'
), newest_day AS (
  SELECT * FROM eligible WHERE load_date = (SELECT max(load_date) FROM eligible)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC) AS rn FROM newest_day
)
SELECT load_date, file_name, modified_at, body FROM ranked WHERE rn = 1
"""
