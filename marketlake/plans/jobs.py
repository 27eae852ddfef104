"""Jobs over a folder of landed feed tables.

Every job takes a SparkSession and the folder holding ``listing_feed``,
``market_feed``, ``bar_feed``, ``news_feed`` and ``feed_payloads`` (Parquet), and
returns a DataFrame. Nothing is collected; the caller decides what to do with the
result. Jobs that write tables put them in a fresh folder under the session's
shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.text import nullify_blanks
from marketlake.functions.times import parse_published
from marketlake.operators import backtest, cleaning, dimensions, marts, merge, periods, quality, serving, studies, timelines
from marketlake.operators.accounting import account_for_rows
from marketlake.operators.correlations import comoving_tickers as most_alike
from marketlake.operators.graphs import centrality
from marketlake.operators.identities import company_identities as known_companies
from marketlake.operators.identity import assign_identity
from marketlake.operators.models import incremental_articles
from marketlake.plans.warehouse import DEFAULT_RUN_DATE, Warehouse, warehouse_from_folder
from marketlake.sources.tables import materialize, new_output_folder, read_feed

DIMENSION_COLUMNS = {
    "fama_classification": ["fama_id", "fama_industry", "fama_sector"],
    "industry": ["industry_id", "industry_name", "sector_name"],
    "region": ["region_id", "region_name", "market_type", "local_open", "local_close"],
    "sic_classification": ["sic_code", "fama_id", "sic_industry", "sic_sector"],
    "exchange": ["exchange_id", "exchange_name", "region_id"],
    "company": [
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
    ],
}


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "listing_feed")


# -- cleaning ---------------------------------------------------------------
def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Listing records with every blank string turned into NULL."""
    return cleaning.blank_to_null(_listings(spark, folder))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned listing records with the position of their first copy."""
    return cleaning.distinct_records(cleaning.blank_to_null(_listings(spark, folder)))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listing records that carry at least one value."""
    return cleaning.drop_empty_records(cleaning.blank_to_null(_listings(spark, folder)))


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listing records that have both company keys (cik and ticker)."""
    return cleaning.require_keys(cleaning.blank_to_null(_listings(spark, folder)))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Listing fields of the company model under the model's names."""
    return cleaning.listing_company_fields(_listings(spark, folder))


def previous_day_slice(spark: SparkSession, folder: str, run_date: str = "2025-06-03") -> DataFrame:
    """Bars a run for ``run_date`` works on: trading day ``run_date - 1``."""
    return cleaning.previous_day_slice(read_feed(spark, folder, "bar_feed"), run_date)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's two news request windows concatenated in batch order."""
    return cleaning.union_batches(read_feed(spark, folder, "news_feed"))


# -- dimensions and identity -----------------------------------------------
def _dimension(spark: SparkSession, folder: str, table: str, run_date: str | None = None) -> DataFrame:
    w = warehouse_from_folder(spark, folder, run_date)
    attr = {"fama_classification": "fama", "sic_classification": "sic"}.get(table, table)
    return getattr(w, attr).select(*DIMENSION_COLUMNS[table])


def build_fama(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "fama_classification")


def build_industry(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "industry")


def build_region(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "region")


def build_sic(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "sic_classification")


def build_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "exchange")


def build_company(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "company")


def build_calendar(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2035-12-31"
) -> DataFrame:
    """The calendar dimension that company load dates are keyed against."""
    return dimensions.build_calendar(spark, start, end)


def assign_industry_identity(spark: SparkSession, folder: str) -> DataFrame:
    """A stable integer id for every distinct industry value of the listings."""
    from marketlake.functions.text import blank_to_null as blank

    values = (
        _listings(spark, folder)
        .select("load_date", blank(F.col("industry")).alias("industry"))
        .where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.min("load_date").alias("first_load_date"))
    )
    return assign_identity(values, ["industry"], "first_load_date", "industry_id").select(
        "industry", "industry_id", "first_load_date"
    )


# -- keyed merges -----------------------------------------------------------
def upsert_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Listing records upserted by (ticker, cik): the last record of a key wins."""
    rows = cleaning.blank_to_null(_listings(spark, folder)).where(
        F.col("ticker").isNotNull() & F.col("cik").isNotNull()
    )
    values = [c for c in schemas.LISTING_DATA_COLUMNS if c not in ("ticker", "cik")] + ["load_date"]
    return merge.latest_per_key(rows, ["ticker", "cik"], ["load_date", "batch", "seq"], values)


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse price table after loading every day of bars; returns it."""
    return materialize(merge.backfill_bars(read_feed(spark, folder, "bar_feed")), "ohlc")


def merge_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse news table after merging every day of news by title; returns it."""
    return materialize(merge.merge_news_first_seen(read_feed(spark, folder, "news_feed")), "news")


def incremental_model(spark: SparkSession, folder: str) -> DataFrame:
    """Article model table after every daily incremental merge by article id."""
    return incremental_articles(warehouse_from_folder(spark, folder).id_versions)


# -- staging models and marts ----------------------------------------------
def _model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Model ``name`` over everything that has landed."""
    return getattr(warehouse_from_folder(spark, folder), name)


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_company")


def dim_exchange(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_exchange")


def dim_fama(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_fama")


def dim_industry(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_industry")


def dim_sic(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_sic")


def dim_region(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_region")


def dim_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_ohlc")


def dim_news(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_news")


def dim_article(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "dim_article")


def dim_news_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from marketlake.operators.models import dim_news_full_refresh as full

    return full(warehouse_from_folder(spark, folder).news)


def fact_news(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "fact_news")


def fact_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "fact_ticker")


def daily_stock_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "daily_stock_performance")


def daily_stock_performance_by_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse_from_folder(spark, folder)
    return marts.daily_stock_performance(w.dim_ohlc, w.dim_company, by_trade_date=True)


def industry_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "industry_performance")


def industry_performance_approx(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse_from_folder(spark, folder)
    return marts.industry_performance(w.daily_stock_performance, w.dim_industry, approximate=True)


def company_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "company_sentiment")


def company_sentiment_article_weighted(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse_from_folder(spark, folder)
    return marts.company_sentiment_article_weighted(marts.article_mentions(w.mention_news), w.dim_company)


def sentiment_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder, "sentiment_price_impact")


# -- studies over prices and news -------------------------------------------
def industry_money_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Rising and falling tickers and the money traded, per trading day and industry."""
    w = warehouse_from_folder(spark, folder)
    return studies.industry_money_flow(w.dim_ohlc, w.dim_company, w.dim_industry)


def _current_articles(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The warehouse news table with only these columns, so that the scan reads no others;
    ``day`` is the first load date of the title."""
    news = read_feed(spark, folder, "news_feed").where("title IS NOT NULL")
    return merge.latest_per_key(news, ["title"], ["load_date", "batch", "seq"], columns, "load_date", "day")


def news_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Returns in the trading days around strongly positive or negative news."""
    bars = merge.backfill_bars(read_feed(spark, folder, "bar_feed"))
    return studies.news_event_study(materialize(bars, "ohlc"), _current_articles(spark, folder, ["time_published", "ticker_sentiment"]))


def topic_industry_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage, sentiment and same-day returns per news topic and industry."""
    w = warehouse_from_folder(spark, folder)
    news = _current_articles(spark, folder, ["topics", "ticker_sentiment"])
    return studies.topic_industry_impact(news, w.dim_ohlc, w.dim_company, w.dim_industry)


def sentiment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What trading on each morning's news sentiment would have returned, day by day."""
    bars = materialize(merge.backfill_bars(read_feed(spark, folder, "bar_feed")), "ohlc")
    return backtest.sentiment_backtest(bars, read_feed(spark, folder, "news_feed"))


# -- histories of single tickers ---------------------------------------------
def _dated_articles(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    articles = _current_articles(spark, folder, ["time_published", "ticker_sentiment", *columns])
    return articles.select("title", parse_published(F.col("time_published")).alias("published_at"), "ticker_sentiment", *columns)


def price_around_news(spark: SparkSession, folder: str) -> DataFrame:
    """The last price before and the first after every article, for each ticker it names."""
    bars = merge.backfill_bars(read_feed(spark, folder, "bar_feed"))
    return timelines.price_around_news(_dated_articles(spark, folder), bars)


def news_bursts(
    spark: SparkSession, folder: str, gap_minutes: int = timelines.BURST_GAP_MINUTES, least: int = timelines.BURST_ARTICLES
) -> DataFrame:
    """Runs of articles about a ticker that follow each other closely."""
    return timelines.news_bursts(_dated_articles(spark, folder, "source"), gap_minutes, least)


def price_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Every fall of a ticker's price from a high until it is regained."""
    return timelines.price_drawdowns(merge.backfill_bars(read_feed(spark, folder, "bar_feed")))


def tickers_traded_by_period(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Different tickers traded per month, quarter and year, by industry, sector and in total.

    The daily summaries are stored under ``out``; any other period can be counted from them
    with :func:`marketlake.operators.periods.tickers_by_period`.
    """
    w = warehouse_from_folder(spark, folder)
    traded = marts.daily_stock_performance(w.dim_ohlc, w.dim_company, by_trade_date=True)
    sketches = periods.daily_ticker_sketches(traded, w.dim_industry)
    path = out or new_output_folder(spark, "ticker-sketches")
    sketches.write.mode("overwrite").parquet(path)
    return periods.tickers_by_period(spark.read.schema(sketches.schema).parquet(path))


# -- networks -----------------------------------------------------------------
def company_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every company in the listings with all names, tickers and numbers it was known by."""
    return known_companies(_listings(spark, folder))


def central_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """How central each ticker is among those that articles name together."""
    articles = _current_articles(spark, folder, ["ticker_sentiment"])
    tickers = F.array_sort(F.filter(F.array_distinct(F.col("ticker_sentiment.ticker")), lambda t: t.isNotNull()))
    named = materialize(articles.select(F.monotonically_increasing_id().alias("group"), tickers.alias("tickers")), "named-together")
    found = centrality(named.select("group", F.explode("tickers").alias("node")))
    return found.select(F.col("node").alias("ticker"), F.col("groups").alias("articles"), "centrality")


def comoving_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """For every ticker the five others whose daily returns move most like its own."""
    return most_alike(merge.backfill_bars(read_feed(spark, folder, "bar_feed")))


# -- serving ----------------------------------------------------------------
def latest_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return serving.latest_rows(_model(spark, folder, "daily_stock_performance"), n)


def ticker_list(spark: SparkSession, folder: str) -> DataFrame:
    return serving.ticker_list(_model(spark, folder, "daily_stock_performance"))


def ticker_return_series(spark: SparkSession, folder: str, ticker: str = "QVLX") -> DataFrame:
    return serving.ticker_return_series(_model(spark, folder, "daily_stock_performance"), ticker)


def industry_volume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return serving.industry_volume_ranking(_model(spark, folder, "industry_performance"))


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return serving.sentiment_distribution(_model(spark, folder, "company_sentiment"))


def sentiment_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    return serving.sentiment_distribution_approx(_model(spark, folder, "company_sentiment"))


def sentiment_return_points(spark: SparkSession, folder: str) -> DataFrame:
    return serving.sentiment_return_points(_model(spark, folder, "sentiment_price_impact"))


def news_window_top_k(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return serving.news_window_top_k(read_feed(spark, folder, "news_feed"), k)


# -- quality ----------------------------------------------------------------
def _dimension_tables(w: Warehouse) -> dict[str, DataFrame]:
    return w.dimensions.tables()


def check_not_null(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """NULL counts of the ten columns the warehouse declares NOT NULL."""
    w = warehouse_from_folder(spark, folder, run_date)
    return quality.check_not_null(_dimension_tables(w), schemas.NOT_NULL_COLUMNS)


def check_unique(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Repeated values of the key columns and of company tickers."""
    w = warehouse_from_folder(spark, folder, run_date)
    return quality.check_unique(_dimension_tables(w), schemas.UNIQUE_COLUMNS)


def check_max_length(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Values longer than the warehouse's declared text widths."""
    w = warehouse_from_folder(spark, folder, run_date)
    tables = dict(_dimension_tables(w))
    tables["news"] = w.news
    tables["ohlc"] = w.ohlc
    return quality.check_max_length(tables, schemas.MAX_LENGTHS)


def account_for_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed listing, bar and article, per feed and load date."""
    w = warehouse_from_folder(spark, folder)
    listings = w.feeds.listings
    matched = nullify_blanks(dimensions.matched_listings(listings, w.exchange, w.industry, w.sic), ["ticker", "cik"])
    batches = ["batch", "seq"]
    companies = account_for_rows("listing_feed", listings, ["ticker", "cik"], batches, matched)
    bars = account_for_rows("bar_feed", w.feeds.bars, ["T", "t_time"], ["seq"])
    return companies.unionAll(bars).unionAll(account_for_rows("news_feed", w.feeds.news, ["title"], batches))
