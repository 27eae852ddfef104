"""Master-data dimensions built from listing and market records.

Each builder replays the daily refresh over the whole history at once: records are
cleaned, repeated tuples of a load date keep the position of their first copy, and
an upsert by the natural key keeps the tuple that comes last in (load date, first
copy) order. Every dimension also carries ``first_seen``, the first load date on
which its key existed; the warehouse stores it as ``inserted_at`` and the staging
models expose it as ``date_key``.

Dependencies follow the refresh order: fama before sic, region before exchange,
and exchange, industry and sic before company. "As of that date" lookups are
equi-joins on the name plus ``load_date >= first_seen`` of the looked-up key, which
is exact because no dimension row is ever deleted and ids never change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null, is_blank, nullify_blanks
from marketlake.functions.times import hhmm_to_micros
from marketlake.operators.identity import assign_identity
from marketlake.operators.merge import latest_per_key, upsert_by_date

# sicIndustry values spelt with an escaped slash are rewritten to the word 'and'.
ESCAPED_SLASH = "\\/"
SLASH_REPLACEMENT = "and"


def _until(df: DataFrame, run_date: dt.date | str | None) -> DataFrame:
    if run_date is None:
        return df
    return df.where(F.col("load_date") <= F.lit(run_date).cast("date"))


def build_fama(listings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per Fama industry name: fama_id, fama_industry, fama_sector (NULL),
    first_seen."""
    names = (
        listings.select("load_date", blank_to_null(F.col("famaIndustry")).alias("fama_industry"))
        .where(F.col("fama_industry").isNotNull())
        .groupBy("fama_industry")
        .agg(F.min("load_date").alias("first_seen"))
    )
    ided = assign_identity(names, ["fama_industry"], "first_seen", "fama_id", existing=existing)
    return ided.select(
        "fama_id", "fama_industry", F.lit(None).cast("string").alias("fama_sector"), "first_seen"
    )


def industry_pairs(listings: DataFrame) -> DataFrame:
    """Cleaned (industry, sector) pairs of every listing record with its position."""
    pairs = nullify_blanks(
        listings.select(
            "load_date",
            "batch",
            "seq",
            F.col("industry").alias("industry_name"),
            F.col("sector").alias("sector_name"),
        )
    ).where(F.col("industry_name").isNotNull())
    return pairs


def build_industry(listings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per industry name with its surviving sector: industry_id,
    industry_name, sector_name, first_seen."""
    pairs = industry_pairs(listings)
    latest = upsert_by_date(pairs, ["industry_name"], ["sector_name"])
    ided = assign_identity(latest, ["industry_name"], "first_seen", "industry_id", existing=existing)
    return ided.select("industry_id", "industry_name", "sector_name", "first_seen")


def region_tuples(markets: DataFrame) -> DataFrame:
    """Cleaned (region, market, hours) tuples of every market record with its position."""
    tuples = nullify_blanks(
        markets.select(
            "load_date",
            "seq",
            F.col("region").alias("region_name"),
            "market_type",
            "local_open",
            "local_close",
        )
    ).where(F.col("region_name").isNotNull())
    return tuples


def build_region(markets: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per region (exact text) with its surviving market and local trading
    hours as microseconds after midnight: region_id, region_name, market_type,
    local_open, local_close, first_seen."""
    tuples = region_tuples(markets)
    latest = upsert_by_date(
        tuples,
        ["region_name"],
        ["market_type", "local_open", "local_close"],
        position_cols=("seq",),
    )
    ided = assign_identity(latest, ["region_name"], "first_seen", "region_id", existing=existing)
    return ided.select(
        "region_id",
        "region_name",
        "market_type",
        hhmm_to_micros(F.col("local_open")).alias("local_open"),
        hhmm_to_micros(F.col("local_close")).alias("local_close"),
        "first_seen",
    )


def sic_tuples(listings: DataFrame, fama: DataFrame) -> DataFrame:
    """Distinct SIC tuples of each load date with the position of their first copy,
    linked to their Fama id."""
    tuples = nullify_blanks(
        listings.select(
            "load_date",
            "batch",
            "seq",
            F.col("sic").alias("sic_code"),
            F.col("sicIndustry").alias("sic_industry"),
            F.col("sicSector").alias("sic_sector"),
            F.col("famaIndustry").alias("fama_industry"),
        )
    )
    deduped = (
        tuples.groupBy("load_date", "sic_code", "sic_industry", "sic_sector", "fama_industry")
        .agg(F.min(F.struct("batch", "seq")).alias("_first"))
        .where(F.col("fama_industry").isNotNull() & F.col("sic_code").isNotNull())
        # The slash rewrite comes after deduplication, so two tuples it makes
        # equal keep their own positions: the later one still wins.
        .withColumn(
            "sic_industry",
            F.when(F.col("sic_industry") == F.lit(ESCAPED_SLASH), F.lit(SLASH_REPLACEMENT)).otherwise(
                F.col("sic_industry")
            ),
        )
        .join(fama.select("fama_industry", "fama_id"), on="fama_industry", how="inner")
    )
    return deduped


def build_sic(listings: DataFrame, fama: DataFrame) -> DataFrame:
    """One row per SIC code linked to its Fama industry: sic_code, fama_id,
    sic_industry, sic_sector, first_seen."""
    deduped = sic_tuples(listings, fama)
    latest = latest_per_key(
        deduped,
        ["sic_code"],
        ["load_date", "_first"],
        ["fama_id", "sic_industry", "sic_sector"],
        first_col="load_date",
        first_alias="first_seen",
    )
    return latest.select("sic_code", "fama_id", "sic_industry", "sic_sector", "first_seen")


def exchange_parts(markets: DataFrame, region: DataFrame) -> DataFrame:
    """Every part of every market's exchange list, linked to its record's region as
    the region dimension stood on the record's load date."""
    parts = markets.select(
        "load_date",
        "seq",
        "region",
        F.posexplode(F.split(F.col("primary_exchanges"), ", ")).alias("part_pos", "exchange_name"),
    )
    linked = parts.join(
        region.select(F.col("region_name").alias("region"), "region_id", F.col("first_seen").alias("_rf")),
        on="region",
        how="inner",
    ).where(F.col("load_date") >= F.col("_rf"))
    return linked


def build_exchange(markets: DataFrame, region: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per exchange code: exchange_id, exchange_name, region_id, first_seen.

    Each market's exchange list is split on exactly ', ' without other cleaning,
    and every part is linked to its record's region as the region dimension stood
    on that load date. The last part in (load_date, seq, list position) order sets
    the region.
    """
    linked = exchange_parts(markets, region)
    keyed = linked.groupBy("exchange_name").agg(
        F.max_by(F.col("region_id"), F.struct("load_date", "seq", "part_pos")).alias("region_id"),
        F.min("load_date").alias("first_seen"),
    )
    ided = assign_identity(keyed, ["exchange_name"], "first_seen", "exchange_id", existing=existing)
    return ided.select("exchange_id", "exchange_name", "region_id", "first_seen")


COMPANY_VALUE_COLUMNS = [
    "company_name",
    "cusip",
    "exchange_id",
    "isdelisted",
    "industry_id",
    "location",
    "currency",
    "category",
    "sic_code",
]


def matched_listings(listings: DataFrame, exchange: DataFrame, industry: DataFrame, sic: DataFrame) -> DataFrame:
    """Listing records whose raw exchange, industry and SIC text each name a key that
    the dimension had on the record's load date, with exchange_id and industry_id."""
    ex = exchange.select(
        F.col("exchange_name").alias("exchange"), "exchange_id", F.col("first_seen").alias("_ef")
    )
    ind = industry.select(
        F.col("industry_name").alias("industry"), "industry_id", F.col("first_seen").alias("_if")
    )
    sc = sic.select(F.col("sic_code").alias("_sic"), F.col("first_seen").alias("_sf"))
    return (
        listings.where(~is_blank(F.col("exchange")))
        .join(ex, on="exchange", how="inner")
        .where(F.col("load_date") >= F.col("_ef"))
        .join(ind, on="industry", how="inner")
        .where(F.col("load_date") >= F.col("_if"))
        .join(sc, on=(F.col("sic") == F.col("_sic")) & (F.col("load_date") >= F.col("_sf")), how="left_semi")
    )


def company_rows(listings: DataFrame, exchange: DataFrame, industry: DataFrame, sic: DataFrame) -> DataFrame:
    """Cleaned listing records that match a known exchange, industry and SIC code
    as of their load date, with their position; NULL keys set aside."""
    rows = nullify_blanks(
        matched_listings(listings, exchange, industry, sic).select(
            "load_date",
            "batch",
            "seq",
            F.col("name").alias("company_name"),
            "ticker",
            "cik",
            "cusip",
            "exchange_id",
            F.col("isDelisted").alias("isdelisted"),
            "industry_id",
            "location",
            "currency",
            "category",
            F.col("sic").alias("sic_code"),
        )
    ).where(F.col("ticker").isNotNull() & F.col("cik").isNotNull())
    return rows


def build_company(
    listings: DataFrame,
    exchange: DataFrame,
    industry: DataFrame,
    sic: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """One row per (ticker, cik): company_id, company_name, ticker, cik, cusip,
    exchange_id, isdelisted, industry_id, location, currency, category, sic_code,
    first_seen.

    A record counts only if its raw exchange, industry and SIC text each name a key
    that existed in that dimension on the record's load date. Matching records are
    then cleaned (blanks to NULL, repeated rows keep their first copy, NULL keys set
    aside) and upserted by (ticker, cik).
    """
    rows = company_rows(listings, exchange, industry, sic)
    latest = upsert_by_date(rows, ["ticker", "cik"], COMPANY_VALUE_COLUMNS)
    ided = assign_identity(latest, ["ticker", "cik"], "first_seen", "company_id", existing=existing)
    return ided.select(
        "company_id",
        "company_name",
        "ticker",
        "cik",
        "cusip",
        "exchange_id",
        "isdelisted",
        "industry_id",
        "location",
        "currency",
        "category",
        "sic_code",
        "first_seen",
    )


@dataclass(frozen=True)
class Dimensions:
    """The six master-data dimensions, each with its ``first_seen`` date."""

    fama: DataFrame
    industry: DataFrame
    region: DataFrame
    sic: DataFrame
    exchange: DataFrame
    company: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Warehouse table name -> dimension (with ``first_seen``)."""
        return {
            "fama_classification": self.fama,
            "industry": self.industry,
            "region": self.region,
            "sic_classification": self.sic,
            "exchange": self.exchange,
            "company": self.company,
        }


def build_dimensions(
    listings: DataFrame,
    markets: DataFrame,
    run_date: dt.date | str | None = None,
    previous: Dimensions | None = None,
) -> Dimensions:
    """All six dimensions from the feed records landed up to ``run_date``.

    With ``previous`` dimensions (an earlier refresh), keys already known keep
    their ids.
    """
    listings = _until(listings, run_date)
    markets = _until(markets, run_date)
    prev = previous
    fama = build_fama(listings, existing=prev.fama if prev else None)
    industry = build_industry(listings, existing=prev.industry if prev else None)
    region = build_region(markets, existing=prev.region if prev else None)
    sic = build_sic(listings, fama)
    exchange = build_exchange(markets, region, existing=prev.exchange if prev else None)
    company = build_company(listings, exchange, industry, sic, existing=prev.company if prev else None)
    return Dimensions(fama, industry, region, sic, exchange, company)


def build_calendar(
    spark: SparkSession,
    start: dt.date | str = "2025-01-01",
    end: dt.date | str = "2035-12-31",
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar attributes.

    Month and day names are the full English names; ``day_of_week`` is ISO
    (Monday 1 .. Sunday 7). Nothing depends on the session time zone or locale.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date_key")
    )
    d = F.col("date_key")
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
    )


# The calendar dimension from 2025-01-01 to 2035-12-31 in plain SQL (a test of
# build_calendar): ISO weekday numbers, full English month and day names.
CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date_key,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%A') AS day_name,
       isodow(d) IN (6, 7) AS is_weekend
FROM generate_series(DATE '2025-01-01', DATE '2035-12-31', INTERVAL 1 DAY) AS t(d)
"""
