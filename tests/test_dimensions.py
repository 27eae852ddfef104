"""The six dimensions from a few made-up listings and markets, with results written out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import dimensions

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)

LISTING = {"load_date": D1, "batch": 1, "seq": 0, "name": "Ant", "ticker": "ANT", "cik": "01", "exchange": "XA", "isDelisted": False,
           "sector": "Tools", "industry": "Saws", "sic": "0100", "sicSector": "Farms", "sicIndustry": "Crops", "famaIndustry": "Agric"}
LISTINGS = [
    LISTING,
    {**LISTING, "seq": 1, "sector": "Metal"},  # the later pair of a day wins
    {**LISTING, "seq": 2},  # a copy of the first one: it keeps that one's place
    {**LISTING, "seq": 3, "name": "Bee", "ticker": "BEE", "cik": " ", "industry": " ", "famaIndustry": ""},
    {**LISTING, "seq": 4, "name": "Cat", "ticker": "CAT", "cik": "03", "exchange": "XB"},  # XB is known from the next day on
    {**LISTING, "load_date": D2, "name": "Cat", "ticker": "CAT", "cik": "03", "exchange": "XB", "sector": None, "location": ""},
    {**LISTING, "load_date": D2, "seq": 1, "ticker": "DOG", "cik": "04", "industry": "saws", "sic": "0200", "sicIndustry": "\\/"},
    {**LISTING, "load_date": D2, "seq": 2, "ticker": "ELK", "cik": "05", "industry": "saws", "sic": "0300", "sicIndustry": "/", "famaIndustry": None},
]
MARKET = {"load_date": D1, "seq": 0, "region": "Here", "market_type": "Equity", "primary_exchanges": "XA, XC,XD", "local_open": "9:30", "local_close": "16:00:00"}
MARKETS = [
    MARKET,
    {**MARKET, "seq": 1, "region": " Here", "primary_exchanges": None, "local_open": None},
    {**MARKET, "seq": 2, "region": None, "primary_exchanges": "XE"},
    {**MARKET, "load_date": D2, "region": "There", "primary_exchanges": "XB, XA", "local_close": ""},
]


def _table(spark, rows, schema):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_dimensions_of_a_few_records(spark):
    found = dimensions.build_dimensions(_table(spark, LISTINGS, schemas.LISTING_FEED), _table(spark, MARKETS, schemas.MARKET_FEED))
    assert_same_rows(found.fama.select("fama_industry", "fama_sector", "first_seen").collect(), [("Agric", None, D1)])
    assert_same_rows(found.industry.drop("industry_id").collect(), [("Saws", None, D1), ("saws", "Tools", D2)])
    assert_same_rows(found.region.drop("region_id").collect(), [
        ("Here", "Equity", 34_200_000_000, 57_600_000_000, D1), (" Here", "Equity", None, 57_600_000_000, D1), ("There", "Equity", 34_200_000_000, None, D2),
    ])
    sic = found.sic.join(found.fama.select("fama_id", "fama_industry"), "fama_id")
    assert_same_rows(sic.select("sic_code", "fama_industry", "sic_industry", "sic_sector", "first_seen").collect(), [
        ("0100", "Agric", "Crops", "Farms", D1), ("0200", "Agric", "and", "Farms", D2),
    ])
    exchange = found.exchange.join(found.region.select("region_id", "region_name"), "region_id")
    assert_same_rows(exchange.select("exchange_name", "region_name", "first_seen").collect(), [
        ("XA", "There", D1), ("XC,XD", "Here", D1), ("XB", "There", D2),
    ])
    company = found.company.join(found.exchange.select("exchange_id", "exchange_name"), "exchange_id")
    company = company.join(found.industry.select("industry_id", "industry_name"), "industry_id")
    assert_same_rows(company.select("company_name", "ticker", "cik", "exchange_name", "industry_name", "location", "sic_code", "first_seen").collect(), [
        ("Ant", "ANT", "01", "XA", "Saws", None, "0100", D1), ("Cat", "CAT", "03", "XB", "Saws", None, "0100", D2),
        ("Ant", "DOG", "04", "XA", "saws", None, "0200", D2),
    ])


def test_the_later_pair_of_a_day_wins(spark):
    first = _table(spark, LISTINGS, schemas.LISTING_FEED).where(F.col("load_date") == D1)
    assert_same_rows(dimensions.build_industry(first).drop("industry_id").collect(), [("Saws", "Metal", D1)])
