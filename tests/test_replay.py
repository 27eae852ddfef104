"""The change log of landed files against a replay of the days one by one in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from conftest import table_folders

from marketlake import schemas
from marketlake.plans import replay
from marketlake.sources.tables import read_version

FEEDS = {"listings": None, "markets": "markets", "news": "feed", "bars": "results"}


def clean(value):
    return None if isinstance(value, str) and not value.strip() else value


def records(files) -> dict[str, list[dict]]:
    """The records of one day's files, each feed's in order of file name and position."""
    out = {feed: [] for feed in FEEDS}
    for f in sorted(files, key=lambda f: f.file_name):
        body = json.loads(f.body)
        out[f.feed] += (body if isinstance(body, list) else body.get(FEEDS[f.feed])) or []
    return out


def day_seconds(text: str | None) -> int | None:
    return text and sum(int(x) * y for x, y in zip(text.split(":"), (3600, 60, 1), strict=False))


def merge_day(day: dict[str, list[dict]], tables: dict[str, dict]) -> dict[str, dict]:
    """What a day's records bring for each table: values by key, the last one winning."""
    new = {t: {} for t in tables}

    def distinct(rows: list[dict], *names: str) -> list[tuple]:
        return list(dict.fromkeys(tuple(clean(r.get(n)) for n in names) for r in rows))

    def known(table: str, key) -> bool:
        return key in tables[table] or key in new[table]

    listings, markets = day["listings"], day["markets"]
    for fama, in distinct(listings, "famaIndustry"):
        if fama is not None:
            new["fama_classification"][fama] = ()
    for industry, sector in distinct(listings, "industry", "sector"):
        if industry is not None:
            new["industry"][industry] = sector
    for region, kind, opens, closes in distinct(markets, "region", "market_type", "local_open", "local_close"):
        if region is not None:
            new["region"][region] = kind, day_seconds(opens), day_seconds(closes)
    for sic, industry, sector, fama in distinct(listings, "sic", "sicIndustry", "sicSector", "famaIndustry"):
        if fama is not None and sic is not None:
            new["sic_classification"][sic] = fama, "and" if industry == "\\/" else industry, sector
    for r in markets:
        if r.get("primary_exchanges") is not None and known("region", r.get("region")):
            new["exchange"] |= dict.fromkeys(r["primary_exchanges"].split(", "), r["region"])
    matching = [
        r for r in listings
        if clean(r.get("exchange")) is not None and known("exchange", r["exchange"]) and known("industry", r.get("industry")) and known("sic_classification", r.get("sic"))
    ]
    for ticker, cik, *rest in distinct(matching, "ticker", "cik", "name", "cusip", "exchange", "isDelisted", "industry", "location", "currency", "category", "sic"):
        if ticker is not None and cik is not None:
            new["company"][ticker, cik] = rest
    values = [c for c in schemas.ARTICLE_COLUMNS if c != "title"]
    new["news"] = {r["title"]: [r.get(c) for c in values] for r in day["news"] if r.get("title") is not None}
    new["ohlc"] = {(r["T"], r["t"]): [r.get(c) for c in schemas.BAR_VALUE_COLUMNS] for r in day["bars"] if r.get("T") is not None and r.get("t") is not None}
    return new


def plain_replay(files) -> tuple[set[tuple], dict[str, dict]]:
    newest, days = {}, defaultdict(list)
    for f in files:
        key = f.feed, f.load_date, f.file_name
        if key not in newest or newest[key].modified_at < f.modified_at:
            newest[key] = f
    for f in newest.values():
        days[f.load_date].append(f)
    tables: dict[str, dict] = {t: {} for t in [*replay.DIMENSION_COLUMNS, "news", "ohlc"]}
    log = set()
    for date in sorted(days):
        for table, new in merge_day(records(days[date]), tables).items():
            old = tables[table]
            inserted, same = sum(k not in old for k in new), sum(k in old and old[k] == v for k, v in new.items())
            old |= new
            log.add((date, table, inserted, len(new) - inserted - same, same, len(old)))
    return log, tables


@pytest.mark.parametrize("which", [0, 1])
def test_log_equals_a_replay_day_by_day(spark, data_root, tmp_path, which):
    folders = table_folders(data_root)
    if which >= len(folders):
        pytest.skip("there is no odd copy of the tables")
    landed = spark.read.schema(schemas.FEED_PAYLOADS).parquet(f"{folders[which]}/landed_files.parquet")
    log, tables = plain_replay(landed.collect())
    root = str(tmp_path / "replay")
    found = replay.replay_files(landed.repartition(5), root)
    assert {tuple(r) for r in found.collect()} == log and found.count() == len(log)
    last = max(r[0] for r in log)
    stored = {t: read_version(spark, f"{root}/warehouse/{t}", "run_date", last) for t in tables}
    assert {t: df.count() for t, df in stored.items()} == {t: len(rows) for t, rows in tables.items()}
    if which == 0:  # the same days again change nothing
        before = {t: set(map(str, df.collect())) for t, df in stored.items()}
        assert {tuple(r) for r in replay.replay_files(landed, root).collect()} == log
        again = {t: read_version(spark, f"{root}/warehouse/{t}", "run_date", last) for t in tables}
        assert {t: set(map(str, df.collect())) for t, df in again.items()} == before


def test_nothing_landed_gives_an_empty_log(spark, tmp_path):
    assert replay.replay_files(spark.createDataFrame([], schemas.FEED_PAYLOADS), str(tmp_path / "none")).count() == 0
