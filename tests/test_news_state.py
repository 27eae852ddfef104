"""What the news streams store for each micro-batch."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows

from marketlake import schemas
from marketlake.streaming import ingest


def test_each_text_is_stored_once(spark, tmp_path):
    # made-up articles; the file of January 2 lands last
    days = [[(3, 1, "A", "new"), (3, 1, "A", "new"), (3, 2, None, "untitled")], [(4, 1, "B", "only")], [(2, 9, "A", "old")]]
    source, root = str(tmp_path / "news"), str(tmp_path / "table")
    for rows in days:
        filled = [{"load_date": dt.date(2025, 1, d), "batch": 1, "seq": n, "title": t, "summary": s} for d, n, t, s in rows]
        table = spark.createDataFrame([tuple(r.get(f) for f in schemas.NEWS_FEED.fieldNames()) for r in filled], schemas.NEWS_FEED)
        table.coalesce(1).write.mode("append").parquet(source)
        found = ingest.ingest_news(spark, source, root)
    midnight = [dt.datetime(2025, 1, d) for d in (2, 4)]
    assert_same_rows(found.select("title", "summary", "inserted_at").collect(), [("A", "new", midnight[0]), ("B", "only", midnight[1])])
    assert spark.read.parquet(f"{root}/rows").count() == 4
    paths = [r["path"] for r in spark.read.parquet(f"{root}/state.parts").collect()]
    assert "summary" not in spark.read.parquet(*paths).columns
