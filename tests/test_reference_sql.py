"""Queries compared with plain SQL over the same tables, run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from conftest import assert_same_rows, table_folders

from marketlake.operators import cleaning, dimensions, merge, quality
from marketlake.plans import jobs, landing, refresh, streams
from marketlake.sources import files, payloads

TABLES = ["bar_feed", "news_feed", "listing_feed", "market_feed", "feed_payloads"]

CASES = {
    "backfill": (jobs.backfill, merge.PRICE_TABLE_SQL),
    "restart_after_stop": (refresh.restart_after_stop, merge.PRICE_TABLE_SQL),
    "ingest_new_files": (streams.ingest_new_files, merge.PRICE_TABLE_SQL),
    "merge_first_seen": (jobs.merge_first_seen, merge.NEWS_TABLE_SQL),
    "ingest_news_stream": (streams.ingest_news_stream, merge.NEWS_TABLE_SQL),
    "previous_day_slice": (jobs.previous_day_slice, cleaning.PREVIOUS_DAY_BARS_SQL),
    "union_batches": (jobs.union_batches, cleaning.UNION_BATCHES_SQL),
    "quarantine_bad_rows": (landing.quarantine_bad_rows, quality.QUARANTINE_SQL),
    "publish_partition": (landing.publish_partition, files.PARTITION_COUNTS_SQL),
    "load_by_name": (landing.load_by_name, files.BARS_BY_NAME_SQL),
    "jsonl_roundtrip": (landing.jsonl_roundtrip, files.LISTINGS_SQL),
    "latest_snapshot": (landing.latest_snapshot, payloads.LATEST_BARS_FILES_SQL),
    "build_calendar": (jobs.build_calendar, dimensions.CALENDAR_SQL),
}


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in table_folders(data_root):
        df = job(spark, folder)
        assert_same_rows(df.collect(), _duck(folder, sql))
