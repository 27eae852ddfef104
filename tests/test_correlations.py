"""Tickers that move alike against a plain comparison of all pairs. All prices are made up."""

from __future__ import annotations

import math
import random
import statistics

from marketlake.operators.correlations import comoving_tickers

DAY = 86_400_000


def test_peers_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    market = [rng.gauss(0, 1) for _ in range(150)]
    returns = {}
    for i in range(60):
        pull, days = rng.choice([0, 0.5, 3]), rng.sample(range(150), rng.choice([59, 80, 120, 150]))
        returns[f"T{i}"] = {d: pull * market[d] + rng.gauss(0, 1) for d in days}
    returns["same"] = returns["Same"] = dict(returns["T7"])  # ties, told apart by letter case
    returns["flat"] = dict.fromkeys(range(150), 1.0)
    returns["late"] = {d: 2.0 if d < 100 else rng.gauss(0, 1) for d in range(150)}
    returns["early"] = {d: market[d] for d in range(95)}  # "late" never changes on their common days
    returns["jump"] = {d: 1e7 if d == 149 else market[d] for d in range(150)}
    returns["é"] = {d: -market[d] for d in range(150)}
    bars = [(t, d * DAY + 5, 100.0, 100.0 + r) for t, own in returns.items() for d, r in own.items()]
    bars += [("T1", d * DAY + 1, 100.0, 500.0) for d in range(150) if d in returns["T1"]]  # an earlier bar of the day
    bars += [("T2", d * DAY + 9, 100.0, None) for d in range(150)] + [(None, 5, 1.0, 2.0)]
    table = spark.createDataFrame(bars, "T string, t_time long, o double, c double")

    expected = {}
    change = lambda r: (100.0 + r - 100.0) / 100.0 * 100.0
    for t, own in returns.items():
        found = []
        for p, other in returns.items():
            days = sorted(own.keys() & other.keys())
            x, y = [change(own[d]) for d in days], [change(other[d]) for d in days]
            if p != t and len(days) >= 60 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(statistics.correlation(x, y), 10), p, len(days)))
        for value, p, n in sorted(found)[:5]:
            expected[t, p] = (n, -value)
    for block in (1000, 9):
        rows = comoving_tickers(table, block_tickers=block).collect()
        got = {(r.ticker, r.peer): (r.common_days, r.correlation) for r in rows}
        assert len(rows) == len(got) and got.keys() == expected.keys()
        assert all(got[k][0] == n and math.isclose(got[k][1], value, abs_tol=1e-9) for k, (n, value) in expected.items())
        assert all(got[p, t] == value for (t, p), value in got.items() if (p, t) in got)
    assert ("late", "early") not in got and not any("flat" in pair for pair in got)
    assert comoving_tickers(table.limit(0)).count() == 0
