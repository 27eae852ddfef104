"""Which article versions count, and how often their texts are shuffled for that."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import redirect_stdout
from io import StringIO

from conftest import assert_same_rows

from marketlake import schemas
from marketlake.operators import models


def _news(spark, rows):
    """Made-up articles: (day, seq, title, url, summary)."""
    filled = [{"load_date": dt.date(2025, 1, d), "batch": 1, "seq": n, "title": t, "url": u, "summary": s} for d, n, t, u, s in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.NEWS_FEED.fieldNames()) for r in filled], schemas.NEWS_FEED)


def test_versions_that_count(spark):
    news = _news(spark, [
        (2, 1, "A", "u1", "first"), (2, 2, "A", "u2", "last of its day"), (3, 1, "A", "u2", "newer"),
        (4, 1, "A", "u2", "replaced that day"), (4, 2, "A", "u3", "newest"), (4, 2, "A", "u3", "newest"), (4, 3, None, "u4", "no title"),
    ])
    found = models.dim_news(news).select("url", "summary", "date_key").collect()
    assert_same_rows(found, [("u2", "newer", dt.date(2025, 1, 2)), ("u3", "newest", dt.date(2025, 1, 2))])


def test_texts_are_shuffled_once(spark):
    with redirect_stdout(StringIO()) as plan:
        models.dim_news(_news(spark, [(2, 1, "A", "u", "text")])).explain("formatted")
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue())
    assert len([columns for columns in exchanged if "summary" in columns or "valueWithExtremumOrdering" in columns]) == 1
