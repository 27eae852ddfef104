"""Dashboard queries over the marts, returning small chart-ready tables.

Each result is ordered and numbered inside Spark; nothing is sorted or filtered on
the driver. Top-k reports use ``orderBy().limit()`` (a per-task top-k, then a merge
of k rows per task) or a ranked window that Spark cuts per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import parse_published
from marketlake.operators.positions import positions

def _latest_rows_order() -> list:
    """Newest date first, then ticker, company and the remaining mart columns, so
    that no two distinct rows tie."""
    return [
        F.col("date_key").desc(),
        F.col("ticker").asc(),
        F.col("company_name").asc_nulls_last(),
        F.col("ex_dividend_date").desc(),
        F.col("exchange_id").asc(),
        F.col("industry_id").asc(),
    ]


def latest_rows(dsp: DataFrame, n: int = 10) -> DataFrame:
    """Newest ``n`` rows of the daily performance mart in a fully determined order,
    numbered 1..n."""
    order = _latest_rows_order()
    top = dsp.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "date_key",
        "ticker",
        "company_name",
        "daily_return_percentage",
        "close_price",
        "volume",
    )


def ticker_list(dsp: DataFrame) -> DataFrame:
    """Distinct tickers, most recently seen first, ranked without gaps. Most tickers share
    the newest date, so those of a date are numbered in ranges by their first characters."""
    last = dsp.groupBy("ticker").agg(F.max("date_key").alias("last_date"))
    last = last.withColumn("range", F.coalesce(F.substring("ticker", 1, 2), F.lit("")))
    ranked = positions(
        last,
        group_cols=[],
        block_cols=["last_date", "range"],
        block_order=[F.col("last_date").desc_nulls_last(), F.col("range").asc()],
        order_cols=["ticker"],
        out_col="rank",
    )
    return ranked.select("ticker", "last_date", F.col("rank").cast("int").alias("rank"))


def ticker_return_series(dsp: DataFrame, ticker: str = "QVLX") -> DataFrame:
    """One ticker's returns in date order. The window holds one ticker's history,
    which is bounded by the number of days it traded."""
    order = [F.col("date_key").asc(), F.col("ex_dividend_date").asc(), F.col("company_name").asc_nulls_last()]
    return dsp.where(F.col("ticker") == F.lit(ticker)).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "date_key",
        "ex_dividend_date",
        "company_name",
        "daily_return_percentage",
    )


def industry_volume_ranking(industry_perf: DataFrame) -> DataFrame:
    """All-time volume per industry, largest first; all-NULL sums count as 0. The
    ranking window sees one row per industry (a bounded vocabulary)."""
    totals = (
        industry_perf.where(F.col("industry_name").isNotNull())
        .groupBy("industry_name")
        .agg(F.coalesce(F.sum("total_trading_volume"), F.lit(0.0)).alias("total_trading_volume"))
    )
    order = Window.orderBy(F.col("total_trading_volume").desc(), F.col("industry_name").asc())
    return totals.select(
        "industry_name", "total_trading_volume", F.row_number().over(order).cast("int").alias("rank")
    )


def sentiment_distribution(sentiment: DataFrame) -> DataFrame:
    """Box-plot statistics of daily mean sentiment per ticker: exact quartiles
    (linear interpolation), 1.5 x IQR whiskers and the outlier count."""
    values = sentiment.where(F.col("avg_sentiment_score").isNotNull()).select(
        "ticker", F.col("avg_sentiment_score").alias("v")
    )
    quartiles = values.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("v"), [0.25, 0.5, 0.75]).alias("_q"),
    ).select(
        "ticker",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    whiskers = (
        values.join(quartiles, on="ticker", how="inner")
        .groupBy("ticker", "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
            F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
            F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"),
        )
    )
    return whiskers.select("ticker", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def sentiment_distribution_approx(sentiment: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per ticker from a bounded-memory quantile sketch; the
    count is exact. Each quartile is a value of the group."""
    values = sentiment.where(F.col("avg_sentiment_score").isNotNull())
    return values.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_sentiment_score", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(
        "ticker",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def sentiment_return_points(impact: DataFrame) -> DataFrame:
    """Score and return pairs for a scatter chart; rows missing either are not drawn."""
    return impact.where(
        F.col("avg_sentiment_score").isNotNull() & F.col("daily_return_percentage").isNotNull()
    ).select("avg_sentiment_score", "daily_return_percentage", "sentiment_price_alignment", "ticker", "date_key")


def news_window_top_k(news_rows: DataFrame, k: int = 50, split_hour: int = 10) -> DataFrame:
    """Latest ``k`` articles per publication day in each of two windows, before and
    from ``split_hour``. Articles are identified by url (last row in load order).
    The ranked filter lets Spark keep only k rows per window in every task before
    the shuffle."""
    latest = news_rows.groupBy("url").agg(
        F.max_by(F.struct("title", "time_published"), F.struct("load_date", "batch", "seq")).alias("_v")
    )
    parsed = latest.select(
        "url",
        F.col("_v").getField("title").alias("title"),
        parse_published(F.col("_v").getField("time_published")).alias("time_published"),
    ).where(F.col("time_published").isNotNull())
    framed = parsed.withColumn("pub_date", F.to_date("time_published")).withColumn(
        "time_window", F.when(F.hour("time_published") < split_hour, F.lit(1)).otherwise(F.lit(2))
    )
    order = Window.partitionBy("pub_date", "time_window").orderBy(
        F.col("time_published").desc(), F.col("title").asc_nulls_last(), F.col("url").asc()
    )
    return (
        framed.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("pub_date", "time_window", F.col("rank").cast("int").alias("rank"), "url", "title", "time_published")
    )
