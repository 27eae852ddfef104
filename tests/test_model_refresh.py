"""Models merged day by day: the changes reported, and the same tables as one refresh."""

from __future__ import annotations

from conftest import assert_same_rows, table_folders
from pyspark.sql import functions as F

from marketlake.operators import merge
from marketlake.plans import refresh
from marketlake.plans.warehouse import load_feeds
from marketlake.sources.tables import previous_version, read_version


def test_merge_changes(spark):
    cols = "k string, v double, seen int"
    old = spark.createDataFrame([("same", None, 1), ("new value", 1.0, 1), ("absent", 2.0, 1), ("stale", 3.0, 1)], cols)
    fresh = spark.createDataFrame([("same", None, 2), ("new value", None, 2), ("first", 4.0, 2)], cols)
    merged = merge.merge_changes(old, fresh, "k", stale=F.col("k") == "stale", first_col="seen")
    assert_same_rows(merged.select("row.*", "change").collect(), [
        ("same", None, 1, "kept"), ("new value", None, 1, "updated"), ("absent", 2.0, 1, "kept"),
        ("stale", 3.0, 1, "removed"), ("first", 4.0, 2, "inserted"),
    ])


def _newest(spark, root, model):
    return read_version(spark, f"{root}/{model}", "run_date", previous_version(spark, f"{root}/{model}", "run_date")).collect()


def test_days_merged_in_order_equal_one_refresh(spark, data_root, tmp_path):
    folder = table_folders(data_root)[-1]
    days = sorted(r[0] for r in load_feeds(spark, folder).news.select("load_date").distinct().collect())
    step, once = str(tmp_path / "step"), str(tmp_path / "once")
    refresh.refresh_models(spark, folder, days[len(days) // 2], step)
    changes = refresh.incremental_model_refresh(spark, folder, out=step).collect()
    again = refresh.incremental_model_refresh(spark, folder, out=step).collect()
    whole = {r["model"]: r["rows"] for r in refresh.refresh_models(spark, folder, out=once).collect()}
    assert_same_rows(again, changes)
    assert {r["model"]: r["total_rows"] for r in changes} == whole and len(whole) == 15
    assert all((r["inserted"] is None) == (r["model"] not in refresh.MODEL_KEYS) for r in changes)
    assert any(r["inserted"] for r in changes)
    for model, rows in whole.items():
        found = _newest(spark, step, model)
        assert len(found) == rows
        assert_same_rows(found, _newest(spark, once, model))
