"""A landed day taken back out of the warehouse, and every landed row accounted for."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows, table_folders
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.accounting import account_for_rows
from marketlake.plans import jobs, refresh, withdrawal
from marketlake.plans.warehouse import Warehouse, load_feeds
from marketlake.sources.files import read_published
from marketlake.sources.tables import previous_version, read_version

D1, D2, D3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 6)
REFERENCES = {"fama_id": ("fama_classification", "fama_industry"), "region_id": ("region", "region_name"),
              "exchange_id": ("exchange", "exchange_name"), "industry_id": ("industry", "industry_name")}


def _tables(spark, root) -> dict[str, tuple[list, dict]]:
    """Per warehouse table its rows with names in place of ids, and the id of each own key."""
    names = [*refresh.DIMENSION_ATTRS, "news", "ohlc"]
    stored = {t: read_version(spark, f"{root}/warehouse/{t}", "run_date", previous_version(spark, f"{root}/warehouse/{t}", "run_date")) for t in names}
    found = {}
    for table, rows in stored.items():
        own = rows.columns[0] if rows.columns[0].endswith("_id") else None
        ids = {} if own is None else {tuple(r[1:]): r[0] for r in rows.select(own, *withdrawal.NATURAL_KEYS[table]).collect()}
        for column, (other, name) in REFERENCES.items():
            if column in rows.columns and column != own:
                rows = rows.join(stored[other].select(column, F.col(name).alias(f"named_{column}")), column, "left").drop(column)
        rows = rows.drop(own) if own else rows
        found[table] = (rows.select(*sorted(rows.columns)).collect(), ids)
    return found


def test_withdrawn_day_leaves_what_loads_without_it_give(spark, data_root, tmp_path):
    folder = table_folders(data_root)[-1]
    feeds = load_feeds(spark, folder)
    root, other = str(tmp_path / "loaded"), str(tmp_path / "without")
    days = [r[0] for r in feeds.listings.select("load_date").distinct().join(feeds.bars.select("load_date"), "load_date", "left_semi").orderBy("load_date").collect()]
    day = days[0]  # the first one: many keys lose their first load date
    refresh.load_warehouse(spark, feeds, root, day)
    refresh.load_warehouse(spark, feeds, root, feeds.newest_load_date())
    assert read_published(spark, f"{root}/published", "ohlc", schemas.BAR_FEED).where(F.col("load_date") == day).count()
    before = _tables(spark, root)
    report = {r[0]: tuple(r[1:]) for r in withdrawal.withdraw_landed_day(spark, folder, day, root).collect()}
    after = _tables(spark, root)
    refresh.load_warehouse(spark, feeds.where(F.col("load_date") != F.lit(day)), other, feeds.newest_load_date())
    for table, (rows, _) in _tables(spark, other).items():
        assert_same_rows(after[table][0], rows)
        assert after[table][1].items() <= before[table][1].items()
        removed, changed, total = report[table]
        assert total == len(rows) and removed == len(before[table][0]) - total and 0 <= changed <= total
    assert sum(r[0] for r in report.values()) and sum(r[1] for r in report.values())
    assert not read_published(spark, f"{root}/published", "ohlc", schemas.BAR_FEED).where(F.col("load_date") == day).count()
    again = {r[0]: tuple(r[1:]) for r in withdrawal.withdraw_landed_day(spark, folder, day, root).collect()}
    assert again == {table: (0, 0, total) for table, (_, _, total) in report.items()}


def test_every_row_is_counted_once(spark):
    # Made-up rows: a copy, a key of two days, two rows of a key on one day, a NULL key, rows without a match.
    rows = [(D1, 0, "a"), (D1, 0, "a"), (D1, 1, "b"), (D1, 2, None), (D2, 0, "a"), (D2, 1, "a"), (D2, 2, "c"), (D3, 0, None)]
    landed = spark.createDataFrame(rows, "load_date date, seq long, k string")
    assert_same_rows(account_for_rows("feed", landed, ["k"], ["seq"]).collect(), [
        ("feed", D1, 3, 1, 1, 1, 0), ("feed", D2, 3, 2, 1, 0, 0), ("feed", D3, 1, 0, 0, 1, 0),
    ])
    matched = landed.where("NOT (load_date = '2025-01-03' AND seq <> 1) AND load_date < '2025-01-06'")
    assert_same_rows(account_for_rows("feed", landed, ["k"], ["seq"], matched).collect(), [
        ("feed", D1, 3, 1, 1, 1, 0), ("feed", D2, 3, 1, 0, 0, 2), ("feed", D3, 1, 0, 0, 0, 1),
    ])
    assert account_for_rows("feed", landed.limit(0), ["k"], ["seq"]).collect() == []


def test_rows_in_use_are_those_of_the_tables(spark, data_root):
    for folder in table_folders(data_root):
        found = jobs.account_for_landed_rows(spark, folder).collect()
        assert all(r["landed"] == r["current"] + r["superseded"] + r["no_key"] + r["unmatched"] and min(r[2:]) >= 0 for r in found)
        w = Warehouse(spark, load_feeds(spark, folder))
        for feed, table in (("listing_feed", w.company), ("bar_feed", w.ohlc), ("news_feed", w.news)):
            assert sum(r["current"] for r in found if r["feed"] == feed) == table.count()
        assert sum(r["unmatched"] for r in found) > 0
