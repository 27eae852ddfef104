"""News and bars matched while they land, against a plain search. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from conftest import assert_same_rows

from marketlake import schemas
from marketlake.streaming.matching import stream_matches

FIRST = dt.date(2025, 3, 1)


def frame(spark, rows: list[dict], schema):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def land(spark, day: dt.date, news: list[dict], bars: list[dict], root: Path) -> None:
    for name, rows, schema in (("news", news, schemas.NEWS_FEED), ("bars", bars, schemas.BAR_FEED)):
        frame(spark, [r for r in rows if r["load_date"] == day], schema).coalesce(1).write.parquet(str(root / name / str(day)))


def test_matches_equal_a_search_and_survive_a_restart(spark, tmp_path):
    rng, news, bars = random.Random(8), [], []
    for i in range(14):
        day = FIRST + dt.timedelta(days=i)
        for k in range(12):
            at = dt.datetime.combine(day, dt.time(21)) - dt.timedelta(days=rng.choice([-3, 0, 1, 1, 2, 3, 4, 6]), hours=rng.choice([0, 0, 3, 24]))
            mentions = [(rng.choice(["AA", "BB", None]), "1", rng.choice(["0.4", "-0.4", "NaN", "none"]), None) for _ in range(2)]
            news.append({"load_date": day, "batch": 1, "seq": k, "url": f"u{i % 9}-{k}", "time_published": f"{at:%Y%m%dT%H%M%S}" if k else "soon", "ticker_sentiment": mentions})
        for k, ticker in enumerate(["AA", "BB", "CC"]):
            at = dt.datetime.combine(day, dt.time(21)) - dt.timedelta(days=rng.choice([0, 1, 1, 3, 5]))
            bars.append({"load_date": day, "seq": k, "T": ticker, "t_time": round((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000), "o": rng.choice([0.0, 2.0, None]), "c": rng.choice([1.0, 3.0])})

    at = lambda b: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=b["t_time"])
    late = lambda row, time: (row["load_date"] - time.date()).days > 3
    expected, n_late = set(), {"news": 0, "bars": sum(late(b, at(b)) for b in bars)}
    for a in (a for a in news if a["time_published"] != "soon"):
        published = dt.datetime.strptime(a["time_published"], "%Y%m%dT%H%M%S")
        n_late["news"] += late(a, published)
        for ticker, _, text, _ in a["ticker_sentiment"]:
            score = {"0.4": 0.4, "-0.4": -0.4}.get(text)
            for b in bars:
                if late(a, published) or late(b, at(b)) or b["T"] != ticker or not published <= at(b) < published + dt.timedelta(hours=24):
                    continue
                change = (b["c"] - b["o"]) / b["o"] * 100 if b["o"] else 0.0
                agree = "Neutral/Mixed" if score is None or not change else "Contradictory" if score * change < 0 else "Aligned: Positive" if score > 0 else "Aligned: Negative"
                expected.add((a["url"], ticker, published, at(b), score, change, agree))

    days = [FIRST + dt.timedelta(days=i) for i in range(14)]
    sources = str(tmp_path / "news" / "*"), str(tmp_path / "bars" / "*"), str(tmp_path / "out")
    for part in (days[:6], days[6:]):  # the second run takes up where the first one ended
        for day in part:
            land(spark, day, news, bars, tmp_path)
        matches, lateness = stream_matches(spark, *sources, files_per_trigger=2)
    assert_same_rows(matches.collect(), expected)
    assert dict(map(tuple, lateness.collect())) == n_late and min(n_late.values()) > 0 and len(expected) > 20
    again, _ = stream_matches(spark, *sources)
    assert_same_rows(again.collect(), expected)


def test_state_holds_a_few_days_when_no_article_is_dated_ahead(spark, tmp_path):
    tickers, days = [f"T{k}" for k in range(10)], [FIRST + dt.timedelta(days=i) for i in range(12)]
    news, bars = [], []
    for day in days:
        at = dt.datetime.combine(day, dt.time(21)) - dt.timedelta(days=1)
        news.append({"load_date": day, "batch": 1, "seq": 0, "url": f"u{day}", "time_published": f"{at:%Y%m%dT%H%M%S}", "ticker_sentiment": [("T1", "1", "0.4", None)]})
        bars += [{"load_date": day, "seq": k, "T": t, "t_time": round((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000), "o": 1.0, "c": 2.0} for k, t in enumerate(tickers)]
        land(spark, day, news, bars, tmp_path)
    out = tmp_path / "out"
    matches, _ = stream_matches(spark, str(tmp_path / "news" / "*"), str(tmp_path / "bars" / "*"), str(out), files_per_trigger=4)
    assert matches.count() == len(days)
    for join in ("timely", "ahead"):
        kept = spark.read.format("statestore").option("joinSide", "right").load(str(out / "progress" / "matches" / join)).count()
        assert 0 < kept <= 5 * 2 * len(tickers)  # five days of bars, each held for the two days that it can match
