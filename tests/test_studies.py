"""Studies over prices and news, and dated exports, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows

from marketlake.operators import studies
from marketlake.operators.days import next_listed_day
from marketlake.operators.snapshots import valid_on


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def at(n: int) -> int:
    """21:00 UTC of a day in January 2025, in epoch milliseconds."""
    return int(dt.datetime(2025, 1, n, 21, tzinfo=dt.UTC).timestamp() * 1000)


def test_next_listed_day(spark):
    listed = spark.createDataFrame([(day(2),), (day(3),), (day(6),)], "day date")
    dates = spark.createDataFrame([(day(1),), (day(3),), (day(4),), (day(7),), (None,)], "day date")
    found = {r.day: (r.day_no, r.last_no) for r in next_listed_day(dates, listed).collect()}
    assert found[day(1)] == (1, 3) and found[day(3)] == (2, 3) and found[day(4)] == (3, 3)
    assert day(7) not in found and None not in found


def test_versions_are_exported_while_valid(spark):
    versions = spark.createDataFrame(
        [("a", day(1), "old"), ("a", day(3), "unseen"), ("a", day(4), "new"), ("b", day(9), "late")], "k string, load_date date, v string"
    )
    dates = spark.createDataFrame([(day(2),), (day(4),), (day(8),)], "snapshot_date date")
    rows = valid_on(versions, ["k"], dates).select("k", "snapshot_date", "v", "load_date").collect()
    assert_same_rows(rows, [("a", day(2), "old", day(1)), ("a", day(4), "new", day(4)), ("a", day(8), "new", day(4))])


def _dimensions(spark):
    # Two companies of one industry share the ticker AB; its bars must count once.
    companies = spark.createDataFrame([("AB", 1), ("AB", 1), ("AB", 2), ("CD", 1)], "ticker string, industry_id int")
    return companies, spark.createDataFrame([(1, "Banks"), (2, "Media")], "industry_id int, industry_name string")


BARS = "ticker string, ex_dividend_date long, inserted_at date, open_price double, close_price double, volume double, volumn_weight_average_price double"


def test_money_flow(spark):
    bars = [
        ("AB", at(2), day(3), 10.0, 11.0, 100.0, 2.0),
        ("CD", at(2), day(9), 10.0, 9.0, 10.0, 5.0),  # loaded late, counts on its own day
        ("AB", at(3), day(4), 10.0, 10.0, 7.0, 1.0),
        ("CD", at(3), day(4), None, 9.0, 3.0, 1.0),  # no change known: money, but no direction
        ("AB", at(6), day(7), 10.0, 8.0, 100.0, None),
        ("XY", at(2), day(3), 1.0, 2.0, 1.0, 1.0),  # not a listed company
    ]
    rows = studies.industry_money_flow(spark.createDataFrame(bars, BARS), *_dimensions(spark)).collect()
    expected = [
        (day(2), "Banks", 1, 1, 0, 250.0, 150.0, 150.0),
        (day(3), "Banks", 0, 0, 1, 10.0, 0.0, 150.0),
        (day(6), "Banks", 0, 1, 0, 0.0, 0.0, 150.0),
        (day(2), "Media", 1, 0, 0, 200.0, 200.0, 200.0),
        (day(3), "Media", 0, 0, 1, 7.0, 0.0, 200.0),
        (day(6), "Media", 0, 1, 0, 0.0, 0.0, 200.0),
    ]
    assert_same_rows(rows, expected)


def test_event_study(spark):
    bars = [("AB", at(3), 10.0, 11.0), ("CD", at(3), 10.0, 10.0), ("AB", at(6), 10.0, 12.0), ("CD", at(6), 0.0, 5.0), ("AB", at(7), 1.0, None)]
    ohlc = spark.createDataFrame(bars, "T string, t_time long, o double, c double")
    news = [
        ("20250104T120000", [("AB", "0.3"), ("CD", "0.15")]),  # a Saturday: counts on the 6th
        ("20250105T120000", [("AB", "0.1"), ("CD", "0.150"), (None, "0.9"), ("CD", "none")]),
        ("20250102T120000", [("CD", "-0.2")]),
        ("20250107T120000", [("AB", "0.9")]),  # no later day with prices
        ("not a time", [("AB", "-0.9")]),
        ("20250102T120000", None),
    ]
    articles = spark.createDataFrame(news, "time_published string, ticker_sentiment array<struct<ticker: string, ticker_sentiment_score: string>>")
    # CD's mean on the 6th is exactly 0.15, so it is no event there.
    expected = [("positive", -1, 1, 10.0, 5.0), ("positive", 0, 1, 20.0, 10.0), ("negative", 0, 1, 0.0, -5.0), ("negative", 1, 1, 0.0, -10.0)]
    assert_same_rows(studies.news_event_study(ohlc, articles).collect(), expected)


def test_topic_impact(spark):
    bars = [
        ("AB", at(2), day(3), 10.0, 11.0, 1.0, 1.0),
        ("AB", at(1), day(3), 10.0, None, 1.0, 1.0),  # a pair, but no return
        ("AB", at(3), day(4), 10.0, 20.0, 1.0, 1.0),
    ]
    news = [
        ("one", day(3), [("Tax",), ("Tax",), (None,), ("Oil",)], [("AB", "0.9"), ("AB", "0.1"), ("CD", "0.3"), (None, "1")]),
        ("two", day(5), [("Tax",)], [("CD", "NaN")]),
        ("three", day(3), None, [("AB", "0.5")]),
        ("four", day(3), [("Tax",)], None),
    ]
    articles = spark.createDataFrame(
        news, "title string, day date, topics array<struct<topic: string>>, ticker_sentiment array<struct<ticker: string, ticker_sentiment_score: string>>"
    )
    rows = studies.topic_industry_impact(articles, spark.createDataFrame(bars, BARS), *_dimensions(spark)).collect()
    expected = [
        ("Tax", "Banks", 2, 0.2, 2, 10.0),
        ("Oil", "Banks", 1, 0.2, 2, 10.0),
        ("Tax", "Media", 1, 0.1, 2, 10.0),
        ("Oil", "Media", 1, 0.1, 2, 10.0),
    ]
    assert_same_rows(rows, expected)
