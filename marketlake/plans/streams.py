"""Streaming jobs: the feeds published as one folder per load date, then ingested
file by file with Structured Streaming, several files per micro-batch.

Each job returns the final table once every published file has been merged; it
equals the batch job over the same rows (backfill, the news merge by title and
company sentiment).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.warehouse import warehouse_from_folder
from marketlake.sources import files
from marketlake.sources.tables import new_output_folder, read_feed
from marketlake.streaming import ingest

FILES_PER_TRIGGER = 64


def _publish(spark: SparkSession, folder: str, feed: str, table: str) -> str:
    landing = new_output_folder(spark, "landing")
    files.publish_by_load_date(read_feed(spark, folder, feed), landing, table)
    return f"{landing}/{table}"


def ingest_new_files(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Bar files merged into the price table as they land."""
    source = _publish(spark, folder, "bar_feed", "ohlc")
    return ingest.ingest_bars(spark, source, new_output_folder(spark, "ohlc-stream"), files_per_trigger)


def ingest_news_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """News files merged into the news table by title as they land."""
    source = _publish(spark, folder, "news_feed", "news")
    return ingest.ingest_news(spark, source, new_output_folder(spark, "news-stream"), files_per_trigger)


def streaming_company_sentiment(
    spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Per-company daily sentiment kept current as news files land, against the
    company dimension as the last master-data refresh leaves it."""
    company = warehouse_from_folder(spark, folder).dim_company
    source = _publish(spark, folder, "news_feed", "news")
    root = new_output_folder(spark, "sentiment-stream")
    return ingest.stream_company_sentiment(spark, source, root, company, files_per_trigger)
