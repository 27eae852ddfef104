"""What the stream of company sentiment stores for each micro-batch."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows

from marketlake import schemas
from marketlake.streaming import ingest


def test_sentiment_is_kept_without_texts(spark, tmp_path):
    # a made-up article and company
    article = {"load_date": dt.date(2025, 1, 2), "batch": 1, "seq": 1, "title": "A", "summary": "text", "ticker_sentiment": [("T", "1", "0.5", "Bullish")]}
    source, root = str(tmp_path / "news"), str(tmp_path / "sentiment")
    spark.createDataFrame([tuple(article.get(f) for f in schemas.NEWS_FEED.fieldNames())], schemas.NEWS_FEED).coalesce(1).write.parquet(source)
    company = spark.createDataFrame([("Company", "T")], "company_name string, ticker string")
    found = ingest.stream_company_sentiment(spark, source, root, company)
    assert_same_rows(found.select("company_name", "ticker", "total_articles", "avg_sentiment_score").collect(), [("Company", "T", 1, 0.5)])
    assert not {"summary", "url"} & set(spark.read.parquet(f"{root}/rows").columns)
