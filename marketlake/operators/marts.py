"""Marts: facts and daily aggregates over the staging models.

Lineage::

    fact_news               <- dim_news
    fact_ticker             <- dim_company, dim_ohlc, calendar
    daily_stock_performance <- dim_ohlc, dim_company
    industry_performance    <- daily_stock_performance, dim_industry
    company_sentiment       <- fact_news, dim_company
    sentiment_price_impact  <- daily_stock_performance, company_sentiment

Companies are keyed by (ticker, cik) but joined to bars and news by ticker alone,
so a ticker held by k companies repeats its bars k times; the marts keep that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.keys import stable_id
from marketlake.functions.labels import (
    alignment,
    is_negative_label,
    is_neutral_label,
    is_positive_label,
)
from marketlake.functions.times import epoch_ms_to_utc_date


def _distinct_authors(authors: Column) -> Column:
    """Authors of an article, NULL names as '', each once; [''] when there are none."""
    cleaned = F.array_distinct(F.transform(F.coalesce(authors, F.array()), lambda a: F.coalesce(a, F.lit(""))))
    return F.when(F.size(cleaned) > 0, cleaned).otherwise(F.array(F.lit("")))


def last_element_per_ticker(ticker_sentiment: Column) -> Column:
    """Ticker elements with one element per ticker (NULL equal to NULL), the later
    element of a repeated ticker winning. Sorting keeps this O(k log k) per row."""
    indexed = F.transform(
        F.coalesce(ticker_sentiment, F.array()),
        lambda e, i: F.named_struct(F.lit("t"), e.getField("ticker"), F.lit("k"), -i, F.lit("e"), e),
    )
    ordered = F.array_sort(indexed)
    kept = F.filter(
        ordered,
        lambda x, i: (i == 0) | ~F.get(ordered, i - 1).getField("t").eqNullSafe(x.getField("t")),
    )
    return F.transform(kept, lambda x: x.getField("e"))


def fact_news(dim_news_df: DataFrame) -> DataFrame:
    """One row per article version, author and mentioned ticker.

    No author gives one row with author ''; no ticker gives one row with NULL
    ticker fields. Built row by row from each article (no shuffle): authors and
    ticker elements are deduplicated inside the row before exploding.
    """
    exploded = dim_news_df.select(
        "article_id",
        "date_key",
        F.explode(_distinct_authors(F.col("authors"))).alias("author"),
        last_element_per_ticker(F.col("ticker_sentiment")).alias("_ts"),
    ).select("article_id", "date_key", "author", F.explode_outer("_ts").alias("_e"))
    e = F.col("_e")
    return exploded.select(
        stable_id(F.col("article_id"), F.col("author"), e.getField("ticker")).alias("ticker_topic_id"),
        "article_id",
        F.col("author").alias("authors"),
        e.getField("ticker").alias("ticker"),
        e.getField("relevance_score").try_cast("double").alias("relevance_score_ticker"),
        e.getField("ticker_sentiment_label").alias("ticker_sentiment_label"),
        e.getField("ticker_sentiment_score").try_cast("double").alias("ticker_sentiment_score"),
        "date_key",
    )


def article_mentions(dim_news_df: DataFrame) -> DataFrame:
    """One row per article version and non-NULL mentioned ticker, however many
    authors the article has (the article-weighted view of fact_news)."""
    exploded = dim_news_df.select(
        "article_id", "date_key", F.explode(last_element_per_ticker(F.col("ticker_sentiment"))).alias("_e")
    )
    e = F.col("_e")
    return exploded.select(
        "article_id",
        e.getField("ticker").alias("ticker"),
        e.getField("ticker_sentiment_label").alias("ticker_sentiment_label"),
        e.getField("ticker_sentiment_score").try_cast("double").alias("ticker_sentiment_score"),
        "date_key",
    ).where(F.col("ticker").isNotNull())


def fact_ticker(dim_company_df: DataFrame, dim_ohlc_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Bars with company attributes and the calendar row of the company's first
    load date (not the bar's). The calendar is bounded by its two dates, so it is
    broadcast."""
    companies = dim_company_df.select("company_name", "ticker", "date_key")
    bars = dim_ohlc_df.select(
        "ticker",
        F.col("open_price").alias("price_open"),
        "highest_price",
        "lowest_price",
        "close_price",
        "volume",
        "volumn_weight_average_price",
        "ex_dividend_date",
    )
    return (
        companies.join(bars, on="ticker", how="inner")
        .join(F.broadcast(calendar), on="date_key", how="inner")
        .select(
            "company_name",
            "ticker",
            "price_open",
            "highest_price",
            "lowest_price",
            "close_price",
            "volume",
            "volumn_weight_average_price",
            "ex_dividend_date",
            "date_key",
            "year",
            "quarter",
            "month",
            "month_name",
            "day_of_month",
            "day_of_week",
            "day_name",
            "is_weekend",
        )
    )


def daily_return(open_price: Column, close_price: Column) -> Column:
    """(close - open) / open * 100 when open > 0, else 0 (also for a NULL open)."""
    return F.when(open_price > 0, (close_price - open_price) / open_price * F.lit(100.0)).otherwise(F.lit(0.0))


def daily_stock_performance(dim_ohlc_df: DataFrame, dim_company_df: DataFrame, by_trade_date: bool = False) -> DataFrame:
    """Per bar and listed company: change, return against the open and spread.

    ``date_key`` is the bar's first load date, or with ``by_trade_date`` the UTC
    calendar day of the bar itself.
    """
    companies = dim_company_df.select("company_name", "ticker", "exchange_id", "industry_id")
    o, c = F.col("open_price"), F.col("close_price")
    date_key = epoch_ms_to_utc_date(F.col("ex_dividend_date")) if by_trade_date else F.col("inserted_at")
    return dim_ohlc_df.join(companies, on="ticker", how="inner").select(
        "company_name",
        "ticker",
        "exchange_id",
        "industry_id",
        "open_price",
        "close_price",
        "highest_price",
        "lowest_price",
        "volume",
        "volumn_weight_average_price",
        "ex_dividend_date",
        (c - o).alias("daily_price_change"),
        daily_return(o, c).alias("daily_return_percentage"),
        (F.col("highest_price") - F.col("lowest_price")).alias("daily_spread"),
        date_key.alias("date_key"),
    )


def industry_performance(dsp: DataFrame, dim_industry_df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per day, industry and sector: distinct tickers traded, total volume, mean
    return and mean close. With ``approximate`` the ticker count is a HyperLogLog
    estimate (bounded memory per group, for very long histories)."""
    joined = dsp.join(
        dim_industry_df.select("industry_id", "industry_name", "sector_name"), on="industry_id", how="inner"
    )
    tickers = (
        F.approx_count_distinct("ticker", rsd=0.02) if approximate else F.count_distinct("ticker")
    ).cast("long")
    return joined.groupBy("date_key", "industry_name", "sector_name").agg(
        tickers.alias("num_companies_traded"),
        F.sum("volume").alias("total_trading_volume"),
        F.avg("daily_return_percentage").alias("avg_industry_return"),
        F.avg("close_price").alias("avg_closing_price"),
    )


def _sentiment_aggregates(mentions: DataFrame) -> DataFrame:
    label = F.col("ticker_sentiment_label")
    return mentions.groupBy("company_name", "ticker", "date_key").agg(
        F.count_distinct("article_id").alias("total_articles"),
        F.avg("ticker_sentiment_score").alias("avg_sentiment_score"),
        F.max("ticker_sentiment_score").alias("max_sentiment_score"),
        F.min("ticker_sentiment_score").alias("min_sentiment_score"),
        F.count_if(is_positive_label(label)).alias("positive_articles"),
        F.count_if(is_negative_label(label)).alias("negative_articles"),
        F.count_if(is_neutral_label(label)).alias("neutral_articles"),
    )


def company_sentiment(fact_news_df: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """Per company name, ticker and day: distinct articles, score statistics and
    label counts. Every fact row counts, so an article with k authors weighs k
    times in the mean and the label counts but once in ``total_articles``."""
    mentions = fact_news_df.select(
        "article_id", "ticker", "ticker_sentiment_label", "ticker_sentiment_score", "date_key"
    ).join(dim_company_df.select("company_name", "ticker"), on="ticker", how="inner")
    return _sentiment_aggregates(mentions)


def company_sentiment_article_weighted(mentions: DataFrame, dim_company_df: DataFrame) -> DataFrame:
    """As :func:`company_sentiment` with each article mention counted once."""
    joined = mentions.join(dim_company_df.select("company_name", "ticker"), on="ticker", how="inner")
    return _sentiment_aggregates(joined)


def sentiment_price_impact(dsp: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Each bar labelled by whether that day's sentiment and its return agree.

    Left join on (ticker, date_key): bars without news keep NULL sentiment columns.
    """
    s = sentiment.select(
        "ticker",
        "date_key",
        "total_articles",
        "avg_sentiment_score",
        "positive_articles",
        "negative_articles",
        "neutral_articles",
    )
    return dsp.join(s, on=["ticker", "date_key"], how="left").select(
        "date_key",
        "ticker",
        "company_name",
        "total_articles",
        "avg_sentiment_score",
        "positive_articles",
        "negative_articles",
        "neutral_articles",
        "daily_price_change",
        "daily_return_percentage",
        "volume",
        alignment(F.col("avg_sentiment_score"), F.col("daily_return_percentage")).alias(
            "sentiment_price_alignment"
        ),
    )
