"""The sentiment backtest against a plain calculation. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from conftest import assert_same_rows

from marketlake import schemas
from marketlake.operators.backtest import sentiment_backtest

FIRST = dt.date(2025, 1, 3)


def test_backtest_equals_a_plain_calculation(spark):
    rng, bars, news = random.Random(4), {}, []
    days = [FIRST + dt.timedelta(days=i) for i in range(30)]
    for day in (d for d in days if d.weekday() < 5):
        for ticker in ("AA", "BB", "CC", "DD"):
            at = round((dt.datetime.combine(day, dt.time(21)) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
            bars[ticker, at] = rng.choice([0.0, 10.0, 20.0, None]), rng.choice([9.0, 11.0, 22.0, None])
    for i in range(200):
        scores = [(rng.choice(["AA", "BB", "CC", None]), "1", rng.choice(["0.15", "0.16", "0.7", "-0.15", "-0.3", "-0.7", "none", None]), None) for _ in range(2)]
        news.append((rng.choice([*days, days[-1] + dt.timedelta(days=9)]), rng.choice([1, 2]), i, rng.choice([f"t{i % 90}", None]), rng.choice([scores, scores, None])))

    first = {}
    for day, batch, seq, title, mentions in news:
        if title and (title not in first or (-day.toordinal(), batch, seq) > first[title][0]):
            first[title] = (-day.toordinal(), batch, seq), day, mentions
    change = defaultdict(list)
    for (ticker, at), (o, c) in bars.items():
        if c is not None:
            change[(dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=at)).date()].append((ticker, (c - o) / o * 100 if o else 0.0))
    signals = defaultdict(list)
    for _, day, mentions in first.values():
        opens = min((d for d in change if d >= day), default=None)
        for ticker, _, score, _ in mentions or []:
            if ticker and score not in ("none", None):
                signals[opens, ticker].append(Decimal(score))
    expected, growth = [], [1.0, 1.0]
    for day in sorted(change):
        mean = {t: sum(s) / len(s) for t in "AA BB CC".split() if (s := signals.get((day, t)))}
        longs = [r for t, r in change[day] if mean.get(t, 0) > Decimal("0.15")]
        shorts = [-r for t, r in change[day] if mean.get(t, 0) < Decimal("-0.15")]
        own, market = sum(longs + shorts) / max(1, len(longs + shorts)), sum(r for _, r in change[day]) / len(change[day])
        growth = [growth[0] * (1 + own / 100), growth[1] * (1 + market / 100)]
        expected.append((day, len(longs), len(shorts), own, market, *growth))

    prices = spark.createDataFrame([(*k, *v) for k, v in bars.items()], "T string, t_time long, o double, c double")
    landed = spark.createDataFrame(news, f"load_date date, batch int, seq long, title string, ticker_sentiment {schemas.TICKER_SENTIMENT.simpleString()}")
    assert_same_rows(sentiment_backtest(prices, landed.repartition(3)).collect(), expected)
    assert sum(e[1] for e in expected) > 3 and sum(e[2] for e in expected) > 3
