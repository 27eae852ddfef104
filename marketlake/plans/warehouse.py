"""The warehouse as of a run date, computed from the landed feeds.

Replaying every daily load up to a run date D, in date order, gives the same tables
as one aggregation over all feed rows with ``load_date <= D`` (see
:mod:`marketlake.operators.merge`). That lets a backfill, a rebuild and a daily
run share one definition, and lets Spark plan each as a single job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import dimensions as dims
from marketlake.operators import marts, merge, models
from marketlake.sources.tables import materialize, read_feed, write_version

DEFAULT_RUN_DATE = "2025-12-31"


@dataclass(frozen=True)
class Feeds:
    """The four landed feeds as tables."""

    listings: DataFrame
    markets: DataFrame
    bars: DataFrame
    news: DataFrame

    def until(self, run_date: dt.date | str | None) -> Feeds:
        """Only rows landed on or before ``run_date``."""
        if run_date is None:
            return self
        cut = F.col("load_date") <= F.lit(run_date).cast("date")
        return self.where(cut)

    def where(self, condition: Column) -> Feeds:
        """Only rows that meet ``condition``, on columns that all four feeds have."""
        return Feeds(*(getattr(self, f.name).where(condition) for f in fields(self)))

    def newest_load_date(self) -> dt.date | None:
        newest = [getattr(self, f.name).agg(F.max("load_date").alias("newest")) for f in fields(self)]
        return reduce(DataFrame.union, newest).agg(F.max("newest")).first()[0]


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(
        listings=read_feed(spark, folder, "listing_feed"),
        markets=read_feed(spark, folder, "market_feed"),
        bars=read_feed(spark, folder, "bar_feed"),
        news=read_feed(spark, folder, "news_feed"),
    )


class Warehouse:
    """Warehouse tables, staging models and marts derived from ``feeds``.

    Everything is lazy: each property is a DataFrame plan, and Spark prunes what a
    requested output does not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        run_date: dt.date | str | None = None,
        previous: dims.Dimensions | None = None,
        store: str | None = None,
    ):
        """``previous`` holds the dimensions of an earlier refresh, whose keys keep
        their ids. With ``store``, each dimension is written there as the version
        for ``run_date`` (``<store>/<table>/run_date=<D>``) instead of a scratch
        folder, which makes the dimensions of this run the stored master data."""
        self.spark = spark
        self.run_date = run_date
        self.feeds = feeds.until(run_date)
        self.previous = previous
        self.store = store

    def _keep(self, df: DataFrame, table: str) -> DataFrame:
        if self.store is None:
            return materialize(df, table)
        return write_version(df, f"{self.store}/{table}", "run_date", self.run_date)

    def _existing(self, attr: str) -> DataFrame | None:
        return getattr(self.previous, attr) if self.previous is not None else None

    # -- warehouse tables -------------------------------------------------
    @cached_property
    def fama(self) -> DataFrame:
        return self._keep(dims.build_fama(self.feeds.listings, self._existing("fama")), "fama_classification")

    @cached_property
    def industry(self) -> DataFrame:
        return self._keep(dims.build_industry(self.feeds.listings, self._existing("industry")), "industry")

    @cached_property
    def region(self) -> DataFrame:
        return self._keep(dims.build_region(self.feeds.markets, self._existing("region")), "region")

    @cached_property
    def sic(self) -> DataFrame:
        return self._keep(dims.build_sic(self.feeds.listings, self.fama), "sic_classification")

    @cached_property
    def exchange(self) -> DataFrame:
        return self._keep(
            dims.build_exchange(self.feeds.markets, self.region, self._existing("exchange")), "exchange"
        )

    @cached_property
    def company(self) -> DataFrame:
        return self._keep(
            dims.build_company(
                self.feeds.listings, self.exchange, self.industry, self.sic, self._existing("company")
            ),
            "company",
        )

    @property
    def dimensions(self) -> dims.Dimensions:
        """The six dimensions; each is computed once and checkpointed, since they
        are small and read by many models."""
        return dims.Dimensions(self.fama, self.industry, self.region, self.sic, self.exchange, self.company)

    @cached_property
    def ohlc(self) -> DataFrame:
        return merge.backfill_bars(self.feeds.bars)

    @cached_property
    def news(self) -> DataFrame:
        return merge.merge_news_first_seen(self.feeds.news)

    # -- staging models ---------------------------------------------------
    @cached_property
    def dim_company(self) -> DataFrame:
        return models.dim_company(self.company)

    @cached_property
    def dim_exchange(self) -> DataFrame:
        return models.dim_exchange(self.exchange)

    @cached_property
    def dim_fama(self) -> DataFrame:
        return models.dim_fama(self.fama)

    @cached_property
    def dim_industry(self) -> DataFrame:
        return models.dim_industry(self.industry)

    @cached_property
    def dim_sic(self) -> DataFrame:
        return models.dim_sic(self.sic)

    @cached_property
    def dim_region(self) -> DataFrame:
        return models.dim_region(self.region)

    @cached_property
    def dim_ohlc(self) -> DataFrame:
        return models.dim_ohlc(self.ohlc)

    @cached_property
    def dim_news(self) -> DataFrame:
        return models.dim_news(self.feeds.news)

    @cached_property
    def id_versions(self) -> DataFrame:
        """Article versions with only the columns that the article id needs."""
        return models.news_versions(self.feeds.news, models.ID_VALUES)

    @cached_property
    def mention_news(self) -> DataFrame:
        """Articles with only what the marts on mentions need; these read no summaries."""
        return models.dim_news(self.feeds.news, models.MENTION_VALUES)

    @cached_property
    def dim_article(self) -> DataFrame:
        return models.dim_article(self.dim_news)

    # -- marts ------------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return dims.build_calendar(self.spark)

    @cached_property
    def fact_news(self) -> DataFrame:
        return marts.fact_news(self.mention_news)

    @cached_property
    def fact_ticker(self) -> DataFrame:
        return marts.fact_ticker(self.dim_company, self.dim_ohlc, self.calendar)

    @cached_property
    def daily_stock_performance(self) -> DataFrame:
        return marts.daily_stock_performance(self.dim_ohlc, self.dim_company)

    @cached_property
    def industry_performance(self) -> DataFrame:
        return marts.industry_performance(self.daily_stock_performance, self.dim_industry)

    @cached_property
    def company_sentiment(self) -> DataFrame:
        return marts.company_sentiment(self.fact_news, self.dim_company)

    @cached_property
    def sentiment_price_impact(self) -> DataFrame:
        return marts.sentiment_price_impact(self.daily_stock_performance, self.company_sentiment)


def warehouse_from_folder(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> Warehouse:
    return Warehouse(spark, load_feeds(spark, folder), run_date)
