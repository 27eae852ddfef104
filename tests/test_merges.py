"""Laws of the keyed merges: replaying day by day equals one aggregation, late
files neither overwrite newer values nor move first-seen times, reruns change
nothing, ids survive later refreshes."""

from __future__ import annotations

import datetime as dt
import math

from conftest import assert_same_rows
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import merge
from marketlake.plans import jobs, refresh, streams
from marketlake.plans.warehouse import load_feeds
from marketlake.sources.tables import read_parts
from marketlake.streaming import ingest

D1, D2, D3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 6)


def _bars(spark):
    # Made-up bars: a revision, a late bar, a NaN, a repeated row and a padded ticker.
    rows = [
        (D1, 0, "AB", 10.0, 1.0, 1.0, 1.5, 2.0, 0.5, 100, 5),
        (D1, 1, "AB ", 11.0, 1.0, 1.0, 1.5, 2.0, 0.5, 100, 5),
        (D2, 0, "AB", 20.0, math.nan, 1.0, 1.7, 2.0, 0.5, 100, None),
        (D2, 1, "CD", 30.0, 3.0, 3.0, 3.5, 4.0, 2.5, 200, 9),
        (D2, 1, "CD", 30.0, 3.0, 3.0, 3.5, 4.0, 2.5, 200, 9),
        (D3, 0, "CD", 31.0, 3.0, 3.0, 3.6, 4.0, 2.5, 200, 9),
        (D3, 1, "AB", 40.0, 4.0, 4.0, 4.5, 5.0, 3.5, 50, 1),
    ]
    return spark.createDataFrame(rows, schemas.BAR_FEED)


def test_backfill_equals_day_by_day_merges(spark):
    bars = _bars(spark)
    full = merge.backfill_bars(bars)
    state = None
    for day in (D1, D2, D3):
        delta = merge.backfill_bars(bars.where(F.col("load_date") == day)).withColumn("_order", F.lit(day))
        state = delta if state is None else merge.merge_into(
            state, delta, ["T", "t_time"], schemas.BAR_VALUE_COLUMNS, "inserted_at", "_order"
        )
    assert_same_rows(state.select(*schemas.PRICE_COLUMNS).collect(), full.collect())
    ab = {(r.T, r.t_time): r for r in full.collect()}
    assert ab[("AB", 100)].vw is None and ab[("AB", 100)].n is None  # NaN and NULL of the winning row
    assert ab[("AB", 100)].inserted_at == dt.datetime(2025, 1, 2)


def test_a_late_older_batch_changes_nothing(spark):
    bars = _bars(spark)
    newer = merge.backfill_bars(bars.where(F.col("load_date") >= D2)).withColumn("_order", F.lit(2))
    older = merge.backfill_bars(bars.where(F.col("load_date") == D1)).withColumn("_order", F.lit(1))
    merged = merge.merge_into(newer, older, ["T", "t_time"], schemas.BAR_VALUE_COLUMNS, "inserted_at", "_order")
    again = merge.merge_into(merged, older, ["T", "t_time"], schemas.BAR_VALUE_COLUMNS, "inserted_at", "_order")
    expected = merge.backfill_bars(bars).collect()
    assert_same_rows(merged.select(*schemas.PRICE_COLUMNS).collect(), expected)
    assert_same_rows(again.select(*schemas.PRICE_COLUMNS).collect(), expected)


def test_bar_stream_in_reverse_day_order_equals_backfill(spark, tmp_path):
    bars = _bars(spark)
    source = str(tmp_path / "landing")
    for day in (D3, D2, D1):  # the oldest file arrives last
        bars.where(F.col("load_date") == day).write.mode("append").parquet(f"{source}/load_date={day}")
    out = ingest.ingest_bars(spark, source, str(tmp_path / "state"), files_per_trigger=1)
    assert_same_rows(out.collect(), merge.backfill_bars(bars).collect())


def test_a_micro_batch_rewrites_only_the_parts_of_its_keys(spark, tmp_path):
    bars = _bars(spark).na.fill(0.0)  # NaN is dealt with before the merge
    root, week = str(tmp_path / "state"), 7 * 24 * 3600 * 1000
    late = bars.where(F.col("load_date") == D3).withColumn("t_time", F.col("t_time") + week)
    how = (root, ["T", "t_time"], ["load_date", "seq"], schemas.BAR_VALUE_COLUMNS, ingest.TRADE_WEEK)
    first = bars.where(F.col("load_date") == D1)
    ingest.merge_micro_batch(first.unionByName(late), 0, *how)
    for _ in range(2):  # the second time as after a failure
        ingest.merge_micro_batch(bars.where(F.col("load_date") == D2), 1, *how)
    written = spark.read.parquet(f"{root}.parts").select("part", "version").distinct().collect()
    assert_same_rows(written, [(0, 1), (1, 1), (0, 2)])
    whole = merge.backfill_bars(bars.where(F.col("load_date") < D3).unionByName(late))
    assert_same_rows(read_parts(spark, root, schemas.OHLC).select(*schemas.PRICE_COLUMNS).collect(), whole.collect())


def test_resumable_backfill_after_stops_equals_backfill(spark, tmp_path):
    bars = _bars(spark)
    root = str(tmp_path / "resumable")
    assert refresh.resumable_backfill(bars, root, dates_per_commit=1, max_commits=1) is None
    assert refresh.resumable_backfill(bars, root, dates_per_commit=1, max_commits=1) is None
    out = refresh.resumable_backfill(bars, root, dates_per_commit=1)
    assert_same_rows(out.collect(), merge.backfill_bars(bars).collect())
    again = refresh.resumable_backfill(bars, root, dates_per_commit=1)
    assert_same_rows(again.collect(), merge.backfill_bars(bars).collect())


def test_master_data_ids_survive_a_later_refresh(spark, tiny, tmp_path):
    feeds = load_feeds(spark, tiny)
    dates = sorted(r[0] for r in feeds.listings.select("load_date").distinct().collect())
    middle = dates[len(dates) // 2]
    store = str(tmp_path / "master")
    early = {t: df.collect() for t, df in refresh.refresh_master_data(spark, feeds, store, middle).items()}
    late = refresh.refresh_master_data(spark, feeds, store, "2025-12-31")
    ids = {"company": ("ticker", "cik", "company_id"), "industry": ("industry_name", "industry_id"),
           "exchange": ("exchange_name", "exchange_id"), "region": ("region_name", "region_id"),
           "fama_classification": ("fama_industry", "fama_id")}
    for table, cols in ids.items():
        before = {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in early[table]}
        after = {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in late[table].collect()}
        assert all(after[k] == v for k, v in before.items()), table
    fresh = jobs.build_company(spark, tiny).collect()
    assert_same_rows(late["company"].select(*jobs.DIMENSION_COLUMNS["company"]).collect(), fresh)


def test_incremental_daily_loads_equal_one_load(spark, tiny, tmp_path):
    feeds = load_feeds(spark, tiny)
    root = str(tmp_path / "warehouse")
    refresh.load_warehouse(spark, feeds, root, "2025-06-03")
    tables = refresh.load_warehouse(spark, feeds, root, "2025-12-31")
    ohlc = tables["ohlc"].collect()
    assert_same_rows(ohlc, jobs.backfill(spark, tiny).collect())
    assert_same_rows(tables["news"].collect(), jobs.merge_first_seen(spark, tiny).collect())
    rerun = refresh.load_warehouse(spark, feeds, root, "2025-12-31")
    assert_same_rows(rerun["ohlc"].collect(), ohlc)


def test_streaming_company_sentiment_equals_batch(spark, tiny):
    streamed = streams.streaming_company_sentiment(spark, tiny, files_per_trigger=8)
    batch = jobs.company_sentiment(spark, tiny)
    assert_same_rows(streamed.select(*batch.columns).collect(), batch.collect())


def test_dated_exports_equal_a_refresh_on_that_date(spark, tiny, tmp_path):
    root = str(tmp_path / "snapshots")
    counts = refresh.snapshot_tables(spark, tiny, out=root).collect()
    dates = sorted({r.load_date for r in counts})
    by_table: dict[str, list[int]] = {}
    for r in sorted(counts, key=lambda r: r.load_date):
        by_table.setdefault(r.table_name, []).append(r.rows)
    assert all(a <= b for rows in by_table.values() for a, b in zip(rows, rows[1:]))  # never shrinks
    feeds = load_feeds(spark, tiny)
    day = dates[len(dates) // 2]
    for table, df in refresh.refresh_master_data(spark, feeds, str(tmp_path / "master"), day).items():
        cols = jobs.DIMENSION_COLUMNS[table]
        exported = spark.read.parquet(f"{root}/{table}").where(F.col("load_date") == day).select(*cols)
        assert_same_rows(exported.collect(), df.select(*cols).collect())
