"""Parsing landed JSON files, landing them raw and the JSON Lines round trip, on
small files written by the tests (all content is made up for the tests)."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows

from marketlake import schemas
from marketlake.sources import files, payloads

DAY = dt.date(2025, 3, 4)
AT = dt.datetime(2025, 3, 4, 12, 0, 0)


def _payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_PAYLOADS)


def test_bars_tell_T_and_t_apart_and_skip_files_without_results(spark):
    body = '{"results": [{"T": "AB", "t": 1741122000000, "v": 3, "vw": 2.5, "o": 1, "n": 7}, {"t": 5, "T": "x\\u00e9"}]}'
    rows = [
        (DAY, "bars", "b1.json", AT, body),
        (DAY, "bars", "b2.json", AT, '{"status": "OK", "resultsCount": 0}'),
        (DAY, "bars", "b3.json", AT, '{"results": []}'),
    ]
    out = payloads.parse_bars(_payloads(spark, rows)).collect()
    assert [(r.seq, r.T, r.t_time, r.v, r.o, r.n) for r in sorted(out, key=lambda r: r.seq)] == [
        (0, "AB", 1741122000000, 3.0, 1.0, 7),
        (1, "x\u00e9", 5, None, None, None),
    ]


def test_markets_accept_bare_and_wrapped_arrays(spark):
    market = '{"region": " United States ", "market_type": "Equity", "primary_exchanges": "A, B,C", "notes": ""}'
    rows = [
        (DAY, "markets", "bare.json", AT, f"[{market}]"),
        (DAY, "markets", "wrapped.json", AT, f'{{"endpoint": "x", "markets": [{market}, {{}}]}}'),
        (DAY, "markets", "other.json", AT, '{"Information": "limit reached"}'),
    ]
    out = payloads.parse_markets(_payloads(spark, rows)).collect()
    assert sorted((r.file_name, r.seq, r.region, r.notes) for r in out) == [
        ("bare.json", 0, " United States ", ""),
        ("wrapped.json", 0, " United States ", ""),
        ("wrapped.json", 1, None, None),
    ]


def test_listings_keep_text_exactly(spark):
    body = '[{"name": "Acme\\t", "ticker": "AC", "cik": "0000123", "sic": "0100", "isDelisted": true, "extra": 1}, {}]'
    out = payloads.parse_listings(_payloads(spark, [(DAY, "listings", "l.json", AT, body)])).collect()
    first = [r for r in out if r.seq == 0][0]
    assert (first.name, first.cik, first.sic, first.isDelisted, first.currency) == ("Acme\t", "0000123", "0100", True, None)
    assert len(out) == 2


def test_news_keeps_nested_fields_and_skips_error_bodies(spark):
    article = (
        '{"title": "Caf\\u00e9 opens", "authors": ["b", "a"], "topics": [], '
        '"overall_sentiment_score": 0.2, "ticker_sentiment": [{"ticker": "AC", "ticker_sentiment_score": "0.10"}]}'
    )
    rows = [
        (DAY, "news", "n1.json", AT, f'{{"items": "1", "feed": [{article}]}}'),
        (DAY, "news", "n2.json", AT, '{"Information": "limit reached"}'),
    ]
    out = payloads.parse_news(_payloads(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.title, r.authors, r.topics, r.ticker_sentiment[0].ticker_sentiment_score) == ("Café opens", ["b", "a"], [], "0.10")


def test_latest_snapshot_takes_newest_day_and_version(spark):
    later = dt.datetime(2025, 3, 5, 9, 0, 0)
    rows = [
        (DAY, "bars", "a.json", AT, "old"),
        (DAY, "bars", "a.json", later, "new"),
        (DAY - dt.timedelta(days=1), "bars", "z.json", AT, "older day"),
        (DAY + dt.timedelta(days=1), "bars", "a.json", AT, "after run date"),
    ]
    out = payloads.latest_snapshot(_payloads(spark, rows), "bars", DAY).collect()
    assert [(r.file_name, r.body) for r in out] == [("a.json", "new")]
    assert payloads.latest_snapshot(_payloads(spark, rows), "bars", "2024-01-01").count() == 0


def test_land_raw_json_is_byte_exact_and_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path / "landed")
    body = '{\n  "k": "caf\u00e9 \\u00e9",\n  "t": "tab\there"\n}\n'
    first = [(DAY, "news", "n.json", AT, body), (DAY + dt.timedelta(days=1), "news", "n.json", AT, "day two")]
    files.land_raw_json(_payloads(spark, first), root)
    rerun = [(DAY, "news", "n.json", dt.datetime(2025, 3, 4, 13, 0, 0), "rerun")]
    files.land_raw_json(_payloads(spark, rerun), root)
    stored = files.read_landed_json(spark, root).collect()
    assert sorted((r.load_date, r.body) for r in stored) == [(DAY, "rerun"), (DAY + dt.timedelta(days=1), "day two")]
    files.land_raw_json(_payloads(spark, first[:1]), root)
    stored = files.read_landed_json(spark, root).collect()
    assert sorted((r.load_date, r.body) for r in stored) == [(DAY, body), (DAY + dt.timedelta(days=1), "day two")]
    assert {r.file_name for r in stored} == {"n.json"}
    assert (tmp_path / "landed/feed=news" / f"load_date={DAY}" / "n.json").read_bytes() == body.encode()


def test_a_market_array_may_follow_any_white_space(spark):
    rows = [(DAY, "markets", f"{i}.json", AT, f'{gap}[{{"region": "R{i}"}}]') for i, gap in enumerate(["", " ", "\n", "\t\r\n "])]
    assert sorted(r.region for r in payloads.parse_markets(_payloads(spark, rows)).collect()) == ["R0", "R1", "R2", "R3"]


def test_json_lines_round_trip_keeps_nulls_blanks_and_zeros(spark, tmp_path):
    odd = [
        (DAY, 1, 0, "", "\t", "0000001", None, "\u00a0", None, None, None, None, "0100", None, "\\/", None, "usd", " ; x "),
        (DAY, 1, 1, None, None, None, None, None, False, None, None, None, None, None, None, None, None, None),
        (DAY, 1, 1, None, None, None, None, None, False, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(odd, schemas.LISTING_FEED)
    path = str(tmp_path / "jsonl")
    files.write_json_lines(df, path)
    back = files.read_json_lines(spark, path, schemas.LISTING_FEED)
    assert back.schema == schemas.LISTING_FEED
    assert_same_rows(back.collect(), df.collect())
