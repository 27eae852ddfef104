"""Marts and dashboard queries against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from marketlake.functions import labels
from marketlake.operators import marts, serving

D1, D2 = dt.date(2025, 1, 3), dt.date(2025, 1, 6)


@pytest.fixture(scope="module")
def companies(spark):
    # Two companies hold the ticker AB.
    rows = [("Abel", "AB", 1, 1), ("Abel Two", "AB", 1, 2), ("Cedar", "CD", 1, 1)]
    return spark.createDataFrame(rows, "company_name string, ticker string, exchange_id int, industry_id int")


@pytest.fixture(scope="module")
def performance(spark, companies):
    bars = [
        ("AB", 10.0, 11.0, 12.0, 9.0, 100.0, 10.5, 1, D1),
        ("AB", 0.0, 5.0, 6.0, 1.0, None, None, 2, D2),
        ("CD", 20.0, 15.0, 21.0, 14.0, 50.0, 17.0, 1, D1),
        ("XY", 1.0, 2.0, 2.0, 1.0, 1.0, 1.0, 1, D1),
    ]
    columns = "open_price double, close_price double, highest_price double, lowest_price double, volume double, volumn_weight_average_price double"
    ohlc = spark.createDataFrame(bars, f"ticker string, {columns}, ex_dividend_date long, inserted_at date")
    return marts.daily_stock_performance(ohlc, companies)


@pytest.fixture(scope="module")
def sentiment(spark, companies):
    facts = [
        ("a1", "AB", "Bullish", 0.4, D1),
        ("a1", "AB", "Bullish", 0.4, D1),  # a second author
        ("a2", "AB", "negative", -0.2, D1),
        ("a3", "AB", "", None, D1),
        ("a3", "CD", "NEUTRAL", 0.15, D1),
        ("a3", None, None, None, D1),
    ]
    columns = "article_id string, ticker string, ticker_sentiment_label string, ticker_sentiment_score double, date_key date"
    return marts.company_sentiment(spark.createDataFrame(facts, columns), companies)


def test_daily_stock_performance(performance):
    rows = performance.select("company_name", "date_key", "daily_price_change", "daily_return_percentage", "daily_spread").collect()
    expected = [
        ("Abel", D1, 1.0, 10.0, 3.0),
        ("Abel Two", D1, 1.0, 10.0, 3.0),
        ("Abel", D2, 5.0, 0.0, 5.0),  # no return on an open of 0
        ("Abel Two", D2, 5.0, 0.0, 5.0),
        ("Cedar", D1, -5.0, -25.0, 7.0),
    ]
    assert_same_rows(rows, expected)


def test_industry_performance_and_ranking(spark, performance):
    industries = spark.createDataFrame([(1, "Banks", "Money"), (2, "Media", None)], "industry_id int, industry_name string, sector_name string")
    by_day = marts.industry_performance(performance, industries)
    expected = [
        (D1, "Banks", "Money", 2, 150.0, -7.5, 13.0),
        (D2, "Banks", "Money", 1, None, 0.0, 5.0),
        (D1, "Media", None, 1, 100.0, 10.0, 11.0),
        (D2, "Media", None, 1, None, 0.0, 5.0),
    ]
    assert_same_rows(by_day.collect(), expected)
    assert_same_rows(serving.industry_volume_ranking(by_day).collect(), [("Banks", 150.0, 1), ("Media", 100.0, 2)])


def test_company_sentiment(sentiment):
    ab = (D1, 3, 0.2, 0.4, -0.2, 2, 1, 0)  # every author's row counts in the mean, an article once in the number
    expected = [("Abel", "AB", *ab), ("Abel Two", "AB", *ab), ("Cedar", "CD", D1, 1, 0.15, 0.15, 0.15, 0, 0, 1)]
    assert_same_rows(sentiment.collect(), expected)


def test_sentiment_price_impact(performance, sentiment):
    impact = marts.sentiment_price_impact(performance, sentiment.where("company_name <> 'Abel Two'"))
    rows = impact.select("company_name", "date_key", "avg_sentiment_score", "sentiment_price_alignment").collect()
    expected = [
        ("Abel", D1, 0.2, labels.ALIGNED_POSITIVE),
        ("Abel Two", D1, 0.2, labels.ALIGNED_POSITIVE),
        ("Abel", D2, None, labels.NEUTRAL_MIXED),
        ("Abel Two", D2, None, labels.NEUTRAL_MIXED),
        ("Cedar", D1, 0.15, labels.NEUTRAL_MIXED),  # exactly at the limit
    ]
    assert_same_rows(rows, expected)


def test_ticker_queries(performance):
    assert_same_rows(serving.ticker_list(performance).collect(), [("AB", D2, 1), ("CD", D1, 2)])
    assert_same_rows(serving.ticker_return_series(performance, "CD").collect(), [(1, D1, 1, "Cedar", -25.0)])
    newest = serving.latest_rows(performance, 2).collect()
    assert [(r["rank"], r.date_key, r.ticker) for r in newest] == [(1, D2, "AB"), (2, D2, "AB")]


def test_tickers_of_one_date_are_ranked_in_many_tasks(spark):
    tickers = [a + b + c for a in "AZaé\uffee\U0001f600" for b in ["", "B", "-"] for c in ["", "C", "é"]]
    tickers = sorted({*tickers, ""}, key=lambda t: t.encode())
    rows = [(t, D2) for t in tickers] + [(t, D1) for t in tickers] + [(None, D2), ("A0", D1)]
    ranked = serving.ticker_list(spark.createDataFrame(rows, "ticker string, date_key date"))
    expected = [(t, D2, i) for i, t in enumerate([None, *tickers], 1)] + [("A0", D1, len(tickers) + 2)]
    assert_same_rows(ranked.collect(), expected)
    # Planned like a list too large to broadcast.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = Counter(r.task for r in ranked.select("rank", F.spark_partition_id().alias("task")).collect())
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert max(tasks.values()) < len(expected) / 2


def test_sentiment_distribution(spark):
    values = spark.createDataFrame([("AB", v) for v in (0.0, 0.1, 0.2, 0.3, 5.0)] + [("CD", 0.7), ("CD", None)], "ticker string, avg_sentiment_score double")
    expected = [("AB", 5, 0.1, 0.2, 0.3, 0.0, 0.3, 1), ("CD", 1, 0.7, 0.7, 0.7, 0.7, 0.7, 0)]
    assert_same_rows(serving.sentiment_distribution(values).collect(), expected)
