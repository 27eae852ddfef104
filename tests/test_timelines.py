"""Prices around news, bursts of news, falls of prices and tickers per period, against
plain searches. All rows are made up, with ties, gaps of exactly the limit and NULLs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from conftest import assert_same_rows

from marketlake import schemas
from marketlake.operators import periods, timelines

START = dt.datetime(2025, 1, 30, 22)
MENTION = schemas.TICKER_SENTIMENT.simpleString()


def millis(at: dt.datetime) -> int:
    return round((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.fixture(scope="module")
def articles() -> list[tuple]:
    rng, rows = random.Random(1), []
    for i in range(400):
        at = START + dt.timedelta(minutes=rng.choice([0, 30, 60, 61]) * rng.randint(0, 90))
        tickers = [(rng.choice(["AA", "AA", "BB", "CC", None]), "1", rng.choice(["0.25", "-0.5", "x", None]), None) for _ in range(rng.randint(0, 4))]
        rows.append((f"t{i}", None if i % 50 == 0 else at, rng.choice(["one", "two", None]), tickers if i % 40 else None))
    return rows


@pytest.fixture(scope="module")
def bars() -> list[tuple]:
    rng, rows = random.Random(2), {}
    for _ in range(500):
        at = START + dt.timedelta(minutes=30 * rng.randint(-60, 240))
        rows[rng.choice(["AA", "BB", "DD"]), millis(at)] = rng.choice([None, 0.0, 1.5, 2.0, 2.0, 2.5, 3.0])
    return [(t, at, c) for (t, at), c in rows.items()]


@pytest.fixture(scope="module")
def frames(spark, articles, bars):
    return (
        spark.createDataFrame(articles, f"title string, published_at timestamp_ntz, source string, ticker_sentiment {MENTION}").repartition(4),
        spark.createDataFrame(bars, "T string, t_time long, c double").repartition(4),
    )


def utc(at: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=at)


def test_prices_around_news_equal_a_search(frames, articles, bars):
    expected = []
    for title, at, _, mentions in articles:
        for ticker in {m[0] for m in mentions or [] if m[0]} if at else ():
            own = sorted((utc(t), c) for name, t, c in bars if name == ticker and c is not None)
            before, after = max((b for b in own if b[0] <= at), default=(None, None)), min((b for b in own if b[0] > at), default=(None, None))
            move = (after[1] - before[1]) / before[1] * 100 if before[1] and after[0] else None
            expected.append((title, ticker, at, *before, *after, move))
    found = timelines.price_around_news(*frames).collect()
    assert_same_rows(found, expected)
    assert any(r.before_at is None for r in found) and any(r.before_at == r.published_at for r in found)


def test_bursts_equal_a_scan(frames, articles):
    by_ticker = defaultdict(list)
    for _, at, source, mentions in articles:
        for ticker in {m[0] for m in mentions or [] if m[0]} if at else ():
            by_ticker[ticker].append((at, source or "", [float(m[2]) for m in mentions if m[0] == ticker and m[2] not in ("x", None)]))
    expected, gap = [], dt.timedelta(minutes=60)
    for ticker, own in by_ticker.items():
        runs = []
        for row in sorted(own):
            if not runs or row[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(row)
        for run in (r for r in runs if len(r) >= 3):
            scores = [s for r in run for s in r[2]]
            expected.append((ticker, run[0][0], run[-1][0], len(run), len({r[1] for r in run} - {""}), sum(scores) / len(scores) if scores else None))
    assert_same_rows(timelines.news_bursts(frames[0]).collect(), expected)
    assert len(expected) > 3 and any(e[1].date() != e[2].date() for e in expected)


def test_drawdowns_equal_a_scan(frames, bars):
    expected = []
    for ticker in {b[0] for b in bars}:
        own = sorted((t, c) for name, t, c in bars if name == ticker and c)
        for i, (at, close) in enumerate(own):
            if any(c > close for _, c in own[:i]) or own[i + 1 : i + 2] == [] or own[i + 1][1] >= close:
                continue
            end = next((j for j in range(i + 1, len(own)) if own[j][1] >= close), len(own))
            low, trough = min((c, t) for t, c in own[i + 1 : end])
            recovered = utc(own[end][0]) if end < len(own) else None
            expected.append((ticker, utc(at), close, utc(trough), low, recovered, end - i - 1, (close - low) / close * 100))
    assert_same_rows(timelines.price_drawdowns(frames[1]).collect(), expected)
    assert len(expected) > 5 and any(e[5] is None for e in expected)


def test_tickers_per_period(spark):
    rng = random.Random(3)
    industries = [(1, "steel", "metals"), (2, "gold", "metals"), (3, "odd", None)]
    rows = [(dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 300)), f"T{rng.randint(0, 4000)}", rng.choice([1, 1, 2, 3, 9])) for _ in range(20_000)]
    sketches = periods.daily_ticker_sketches(
        spark.createDataFrame(rows, "date_key date, ticker string, industry_id long"),
        spark.createDataFrame(industries, "industry_id long, industry_name string, sector_name string"),
    )
    exact, names = defaultdict(set), {i: (s, n) for i, n, s in industries}
    for day, ticker, industry in rows:
        if industry in names:
            sector, name = names[industry]
            for period, start in (("month", day.replace(day=1)), ("quarter", dt.date(2025, (day.month - 1) // 3 * 3 + 1, 1)), ("year", dt.date(2025, 1, 1))):
                for key in (("industry", sector, name), ("sector", sector, None), ("total", None, None)):
                    exact[period, start, *key].add(ticker)
    found = {tuple(r)[:5]: r.tickers for r in periods.tickers_by_period(sketches).collect()}
    assert found.keys() == exact.keys()
    assert sum(abs(n - len(exact[k])) <= max(1, 0.05 * len(exact[k])) for k, n in found.items()) >= 0.99 * len(found)
