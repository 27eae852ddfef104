"""File sinks: landing raw JSON, converting it to Parquet, JSON Lines, published
partitions and loading by column name.

Every writer that replaces one day uses dynamic partition overwrite, so a rerun of
a day rewrites that day's partition only and other days stay untouched. The folders of
several days appear one after the other when the job commits; a job that is stopped then is
repeated as a whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.sources.payloads import newest_versions, parse_bars, parse_news

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` with one folder per value of ``partition_by``,
    replacing only the partitions present in ``df``.

    Rows are rebalanced by the partition columns first: small partitions get one file
    each, and large ones are split over several tasks, however many tasks ``df`` has.
    """
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .options(**DYNAMIC)
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


# -- raw JSON landing ---------------------------------------------------------
def land_raw_json(payloads: DataFrame, root: str) -> None:
    """Store each file's body as ``root/feed=<feed>/load_date=<day>/<file_name>``, byte for byte.

    Only the newest version of a file is written, in place of an earlier one; all other
    files are left alone. A file appears under its name once it is whole, so a repeated or
    stopped task leaves no part of one.
    """
    newest = newest_versions(payloads).select("feed", F.col("load_date").cast("string"), "file_name", F.col("body").cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = pa.fs.FileSystem.from_uri(root)
        for batch in batches:
            for feed, day, name, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                folder = f"{base}/feed={feed}/load_date={day}"
                files.create_dir(folder, recursive=True)
                unfinished = f"{folder}/.{uuid.uuid4().hex}"
                with files.open_output_stream(unfinished) as out:
                    out.write(body)
                files.move(unfinished, f"{folder}/{name}")
            yield batch.select(["file_name"])

    newest.mapInArrow(run, "file_name string").write.format("noop").mode("overwrite").save()


def read_landed_json(spark: SparkSession, root: str) -> DataFrame:
    """Bodies stored by :func:`land_raw_json`, byte for byte, one row per file."""
    schema = "path string, modificationTime timestamp, length long, content binary, feed string, load_date date"
    stored = spark.read.schema(schema).format("binaryFile").load(root)
    return stored.select("feed", "load_date", F.substring_index("path", "/", -1).alias("file_name"), F.col("content").cast("string").alias("body"))


# -- JSON to Parquet ------------------------------------------------------------
def json_to_parquet(payloads: DataFrame, root: str) -> None:
    """Parse the newest version of every news and bars file and write the rows as
    Parquet under ``root/news`` and ``root/bars``, one folder per load date."""
    newest = newest_versions(payloads)
    keep = ["load_date", "file_name"]
    news = parse_news(newest, keep=keep)
    bars = parse_bars(newest, keep=keep)
    write_partitions(news, f"{root.rstrip('/')}/news", ["load_date"])
    write_partitions(bars, f"{root.rstrip('/')}/bars", ["load_date"])


def read_converted(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Rows written by :func:`json_to_parquet` for ``feed`` ('news' or 'bars')."""
    fields = schemas.ARTICLE_FIELDS.fields if feed == "news" else schemas.BAR_FIELDS.fields
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("seq", T.LongType()),
            *fields,
            T.StructField("load_date", T.DateType()),
        ]
    )
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{feed}")
    return df.select("load_date", "file_name", "seq", *[f.name for f in fields])


# -- JSON Lines ---------------------------------------------------------------
def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, one object per row. NULL fields are left out of
    the object and read back as NULL; empty strings are written as ``""``."""
    df.write.mode("overwrite").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema; blank lines are skipped."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# -- published partitions -----------------------------------------------------
def publish_by_load_date(rows: DataFrame, root: str, table: str) -> None:
    """Publish feed rows as ``root/<table>/load_date=<day>``, unchanged and with
    duplicates kept, replacing only the days present in ``rows``."""
    write_partitions(rows, f"{root.rstrip('/')}/{table}", ["load_date"])


def publish_nothing(spark: SparkSession, root: str, table: str, day: object, schema: T.StructType) -> None:
    """Replace what was published for one day with no rows."""
    columns = T.StructType([f for f in schema if f.name != "load_date"])
    spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{table}/load_date={day}")


def read_published(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A published table with its feed schema (``load_date`` from the folder)."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}")


def partition_counts(df: DataFrame, table: str, date_col: str = "load_date") -> DataFrame:
    """Rows per published partition, as (table_name, load_date, rows)."""
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table_name"), F.col(date_col).alias("load_date"), "rows"
    )


# -- loading by column name ---------------------------------------------------
def align_by_name(df: DataFrame, target: T.StructType) -> DataFrame:
    """Map ``df`` onto ``target`` by column name, ignoring case.

    An exact-case match is preferred when two source columns differ only by case.
    Values are cast to the target types; target columns missing from the source
    are NULL and source columns missing from the target are dropped.
    """
    exact = set(df.columns)
    folded: dict[str, str] = {}
    for name in df.columns:
        folded.setdefault(name.lower(), name)
    cols = []
    for field in target.fields:
        source = field.name if field.name in exact else folded.get(field.name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Rows of every published partition, in plain SQL over the feeds (a test of the
# publishing job: a republish leaves every count as the feed's).
PARTITION_COUNTS_SQL = """
SELECT 'ohlc' AS table_name, load_date, count(*) AS rows FROM bar_feed GROUP BY load_date
UNION ALL
SELECT 'news', load_date, count(*) FROM news_feed GROUP BY load_date
"""

# One day's bars (2025-06-03) in the price table's shape, in plain SQL over
# bar_feed (a test of align_by_name).
BARS_BY_NAME_SQL = """
SELECT "T", v, vw, o, c, h, l, t_time, n, CAST(NULL AS TIMESTAMP) AS inserted_at
FROM bar_feed
WHERE load_date = DATE '2025-06-03'
"""

# Listing records read back from JSON Lines equal the table itself.
LISTINGS_SQL = "SELECT * FROM listing_feed"
