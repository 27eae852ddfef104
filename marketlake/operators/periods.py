"""How many different tickers were traded in a period, from small daily summaries.

Distinct counts can't be added up, but sketches of them can be merged. A day's trading in
an industry is stored as one sketch of a few kilobytes; any month, quarter or year, and any
sector, is then counted from sketches without reading a price again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch as a power of two; 13 gives a standard error of about 1 %.
SKETCH_SIZE = 13
PERIODS = ("month", "quarter", "year")


def daily_ticker_sketches(performance: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """One sketch of the traded tickers per date_key, sector_name and industry_name.
    ``performance`` needs date_key, ticker and industry_id."""
    named = performance.select("date_key", "ticker", "industry_id").join(dim_industry.select("industry_id", "industry_name", "sector_name"), "industry_id")
    return named.groupBy("date_key", "sector_name", "industry_name").agg(F.hll_sketch_agg("ticker", F.lit(SKETCH_SIZE)).alias("tickers"))


def tickers_by_period(sketches: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Distinct tickers per period and industry, per period and sector, and per period.

    ``periods`` are units that Spark's trunc() knows. Returns period, period_start, level
    (industry, sector or total), sector_name, industry_name and tickers. Names that a level
    doesn't have are NULL; a sector without a name is a group of its own.
    """
    spans = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("date_key", p).alias("period_start")) for p in periods]))
    rows = sketches.select(spans.alias("span"), "sector_name", "industry_name", "tickers").select("span.*", "sector_name", "industry_name", "tickers")
    period = [F.col("period"), F.col("period_start")]
    names = [F.col("sector_name"), F.col("industry_name")]
    merged = rows.groupingSets([[*period, *names], [*period, names[0]], period], *period, *names).agg(
        F.grouping_id().alias("level"), F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers")
    )
    level = F.when(F.col("level") == 0, "industry").when(F.col("level") == 1, "sector").otherwise("total")
    return merged.select("period", "period_start", level.alias("level"), "sector_name", "industry_name", F.greatest("tickers", F.lit(1)).alias("tickers"))
