"""What counts as landed, committed and equal: late years, stopped writes, blank keys,
padded times and signed zeros."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from conftest import assert_same_rows
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.keys import stable_id, text_of_double
from marketlake.functions.times import parse_published
from marketlake.operators import dimensions, merge
from marketlake.plans import jobs, refresh
from marketlake.sources.tables import previous_version, read_version, write_version
from marketlake.streaming import ingest
from test_merges import D1, D2, D3, _bars


def test_rows_landed_in_a_later_year_reach_the_models(spark, tiny, tmp_path):
    folder = str(tmp_path / "feeds")
    os.mkdir(folder)
    for name in ("listing_feed", "market_feed", "news_feed"):  # contents only: the source may be read-only
        shutil.copyfile(os.path.join(tiny, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    bars = spark.read.schema(schemas.BAR_FEED).parquet(os.path.join(tiny, "bar_feed.parquet"))
    bars.withColumn("load_date", F.date_add("load_date", 365)).write.parquet(os.path.join(folder, "bar_feed.parquet"))
    keys = bars.select("T", "t_time").distinct().count()
    assert jobs.backfill(spark, folder).count() == keys
    assert jobs.dim_ohlc(spark, folder).count() == keys
    assert jobs.daily_stock_performance(spark, folder).where("date_key >= '2026-01-01'").count() > 0


def test_restart_loads_a_day_that_a_stopped_commit_left_out(spark, tmp_path):
    bars, root = _bars(spark), str(tmp_path / "backfill")
    assert refresh.resumable_backfill(bars, root, dates_per_commit=1, max_commits=1) is None
    # The last day's folder is visible, the one before it is not, and neither is recorded.
    refresh._reduce_day(bars.where(F.col("load_date") == D3)).write.mode("append").partitionBy("load_date").parquet(f"{root}/daily")
    assert_same_rows(refresh.resumable_backfill(bars, root).collect(), merge.backfill_bars(bars).collect())


def test_only_recorded_versions_count(spark, tmp_path):
    root = str(tmp_path / "table")
    assert previous_version(spark, root, "run_date") is None
    write_version(spark.range(3), root, "run_date", D1)
    spark.range(9).write.parquet(f"{root}/run_date={D2}/stopped")
    assert previous_version(spark, root, "run_date") == str(D1)
    write_version(spark.range(5), root, "run_date", D1)
    assert read_version(spark, root, "run_date", D1).count() == 5
    assert previous_version(spark, root, "run_date", D1) is None
    for batch in (2, 10):
        write_version(spark.range(batch), str(tmp_path / "batches"), "batch", batch)
    assert previous_version(spark, str(tmp_path / "batches"), "batch") == "10"
    assert previous_version(spark, str(tmp_path / "batches"), "batch", 10) == "2"


def test_listing_without_an_exchange_matches_none(spark):
    # Made-up listings that differ in their exchange alone.
    fields = {"load_date": D1, "batch": 1, "name": "N", "ticker": "T", "cik": "1", "industry": "I", "sic": "1000"}
    rows = [tuple((fields | {"seq": i, "exchange": e}).get(c) for c in schemas.LISTING_FEED.fieldNames()) for i, e in enumerate(["", " ", None, "X"])]
    seen = lambda names, values: spark.createDataFrame([(*v, D1) for v in values], f"{names}, first_seen date")
    found = dimensions.company_rows(
        spark.createDataFrame(rows, schemas.LISTING_FEED),
        seen("exchange_name string, exchange_id int", [("", 1), (" ", 2), ("X", 3)]),
        seen("industry_name string, industry_id int", [("I", 1)]),
        seen("sic_code string", [("1000",)]),
    )
    assert [r["exchange_id"] for r in found.collect()] == [3]


def test_times_and_ids(spark):
    times = spark.createDataFrame([("20250102T093000",), ("20250102T093000\n",)], "t string").select(parse_published(F.col("t"))).collect()
    assert [r[0] for r in times] == [dt.datetime(2025, 1, 2, 9, 30), None]
    ids = spark.createDataFrame([(0.0,), (-0.0,), (1e-4,)], "x double").select(stable_id(text_of_double(F.col("x")))).collect()
    assert ids[0] == ids[1] != ids[2]


def test_positions_are_long(spark, tiny):
    from marketlake.plans import landing

    for read in (landing.read_listings, landing.read_markets, landing.read_bars, landing.read_news):
        assert dict(read(spark, tiny).dtypes)["seq"] == "bigint"


def test_a_stream_without_files_gives_an_empty_table(spark, tmp_path):
    os.mkdir(tmp_path / "news")
    company = spark.createDataFrame([], "company_name string, ticker string")
    found = ingest.stream_company_sentiment(spark, str(tmp_path / "news"), str(tmp_path / "out"), company)
    assert found.count() == 0 and {"company_name", "ticker", "date_key"} < set(found.columns)
