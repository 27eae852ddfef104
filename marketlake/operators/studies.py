"""Studies over the warehouse: where money flows between industries, how prices move
around news, and which topics move which industries.

Bars and mentions are summed per ticker and day before they meet, so a ticker that is in
a tenth of all articles, or an industry with a third of all bars, reaches a join or the
last aggregation as a few rows per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_utc_date, parse_published
from marketlake.operators.days import next_listed_day
from marketlake.operators.marts import daily_return, last_element_per_ticker

#: A mean sentiment beyond this, either way, makes a day's news an event.
EVENT_SCORE = "0.15"
#: Trading days shown before and after an event.
EVENT_DAYS = 5


def exact_score(text: Column) -> Column:
    """A score written as text, as an exact decimal; NULL where it is no number."""
    return text.try_cast("decimal(27,18)")


def ticker_industries(dim_company: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Distinct (ticker, industry_name): companies that share both count once."""
    return dim_company.join(dim_industry, "industry_id").select("ticker", "industry_name").distinct()


def industry_money_flow(dim_ohlc: DataFrame, dim_company: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Per trading day and industry: tickers that rose, fell or stood still, the money
    traded, that of rising less that of falling bars, and the running total of the latter.

    Days are those of the bars themselves, so a bar that is loaded late still counts on
    its own day. A bar without a price or volume adds no money.
    """
    change = F.col("close_price") - F.col("open_price")
    bars = dim_ohlc.select(
        epoch_ms_to_utc_date(F.col("ex_dividend_date")).alias("date_key"),
        "ticker",
        F.signum(change).alias("way"),
        F.coalesce(F.col("volume") * F.col("volumn_weight_average_price"), F.lit(0.0)).alias("value"),
    )
    per_ticker = bars.groupBy("date_key", "ticker").agg(
        F.max(F.coalesce(F.col("way") > 0, F.lit(False))).cast("long").alias("rising"),
        F.max(F.coalesce(F.col("way") < 0, F.lit(False))).cast("long").alias("falling"),
        F.max(F.coalesce(F.col("way") == 0, F.lit(False))).cast("long").alias("unchanged"),
        F.sum("value").alias("traded_value"),
        F.sum(F.coalesce(F.col("way") * F.col("value"), F.lit(0.0))).alias("net_flow"),
    )
    measures = ["rising", "falling", "unchanged", "traded_value", "net_flow"]
    per_industry = (
        per_ticker.join(ticker_industries(dim_company, dim_industry), "ticker")
        .groupBy("date_key", "industry_name")
        .agg(*[F.sum(c).alias(c) for c in measures])
    )
    so_far = Window.partitionBy("industry_name").orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)
    return per_industry.select("date_key", "industry_name", *measures, F.sum("net_flow").over(so_far).alias("cumulative_flow"))


def news_event_study(ohlc: DataFrame, news: DataFrame) -> DataFrame:
    """Mean returns in the trading days around strongly positive or negative news.

    ``ohlc`` is the warehouse price table; ``news`` needs ``time_published`` and
    ``ticker_sentiment`` of the warehouse news table. News counts on the first trading day
    on or after its publication. A ticker's day is an event if the mean of its scores lies
    beyond ``EVENT_SCORE``. The excess return is the return less that day's mean over all
    bars. Returns one row per signal and distance in trading days that has bars.
    """
    bars = (
        ohlc.where("c IS NOT NULL")
        .groupBy(F.col("T").alias("ticker"), epoch_ms_to_utc_date(F.col("t_time")).alias("day"))
        .agg(F.sum(daily_return(F.col("o"), F.col("c"))).alias("total"), F.count("*").alias("bars"))
    )
    market = bars.groupBy("day").agg((F.sum("total") / F.sum("bars")).alias("market_return"))

    mentions = news.select(
        F.to_date(parse_published(F.col("time_published"))).alias("day"), F.explode("ticker_sentiment").alias("mention")
    ).select("day", F.col("mention.ticker").alias("ticker"), exact_score(F.col("mention.ticker_sentiment_score")).alias("score"))
    # Sums of the distances to both limits: exact, where a mean would be rounded.
    limit = F.lit(EVENT_SCORE).cast("decimal(2,2)")
    sums = [F.sum(F.col("score") - limit).alias("above"), F.sum(F.col("score") + limit).alias("below")]
    per_date = mentions.where("day IS NOT NULL AND ticker IS NOT NULL AND score IS NOT NULL").groupBy("ticker", "day").agg(*sums)

    days = next_listed_day(per_date.select("day").distinct(), market.select("day"))
    signal = F.when(F.col("above") > 0, "positive").when(F.col("below") < 0, "negative")
    events = (
        per_date.join(F.broadcast(days), "day")
        .groupBy("ticker", "day_no")
        .agg(F.sum("above").alias("above"), F.sum("below").alias("below"))
        .select("ticker", "day_no", signal.alias("signal"))
        .where("signal IS NOT NULL")
    )
    around = events.select(
        "ticker", "signal", "day_no", F.explode(F.sequence(F.lit(-EVENT_DAYS), F.lit(EVENT_DAYS))).alias("day_offset")
    ).withColumn("day_no", F.col("day_no") + F.col("day_offset"))
    trading_days = next_listed_day(market.select("day"), market.select("day")).join(market, "day")
    placed = bars.join(F.broadcast(trading_days), "day").select(
        "ticker", "day_no", "bars", "total", (F.col("total") - F.col("bars") * F.col("market_return")).alias("excess")
    )
    return around.join(placed, ["ticker", "day_no"]).groupBy("signal", "day_offset").agg(
        F.count("*").alias("events"),
        (F.sum("total") / F.sum("bars")).alias("avg_return"),
        (F.sum("excess") / F.sum("bars")).alias("avg_excess_return"),
    )


def topic_industry_impact(news: DataFrame, dim_ohlc: DataFrame, dim_company: DataFrame, dim_industry: DataFrame) -> DataFrame:
    """Per news topic and industry: articles, the mean sentiment towards the industry's
    tickers, and the mean return of these tickers' bars first loaded on the article's day.

    ``news``: title, day, topics and ticker_sentiment, one row per title. A ticker that an
    article lists twice counts once, with the later score; so does a repeated topic.
    Scores that are no number are ignored. A mean over nothing is NULL.
    """
    bars = dim_ohlc.groupBy("ticker", F.col("inserted_at").alias("day")).agg(
        F.count("*").alias("bars"),
        F.count(daily_return(F.col("open_price"), F.col("close_price"))).alias("returns"),
        F.sum(daily_return(F.col("open_price"), F.col("close_price"))).alias("total_return"),
    )
    mentions = news.select(
        "title", "day", "topics", F.explode(last_element_per_ticker(F.col("ticker_sentiment"))).alias("mention")
    ).select(
        "title",
        "day",
        F.array_distinct(F.filter(F.transform("topics", lambda t: t.getField("topic")), lambda t: t.isNotNull())).alias("topics"),
        F.col("mention.ticker").alias("ticker"),
        exact_score(F.col("mention.ticker_sentiment_score")).cast("double").alias("score"),
    )
    # An article's tickers are summed per industry first, so that topics repeat few rows.
    per_article = (
        mentions.where("ticker IS NOT NULL AND size(topics) > 0")
        .join(ticker_industries(dim_company, dim_industry), "ticker")
        .join(bars, ["ticker", "day"], "left")
        .groupBy("title", "industry_name")
        .agg(
            F.first("topics").alias("topics"),
            F.count("score").alias("scores"),
            F.sum("score").alias("total_score"),
            F.coalesce(F.sum("bars"), F.lit(0)).alias("bars"),
            F.coalesce(F.sum("returns"), F.lit(0)).alias("returns"),
            F.sum("total_return").alias("total_return"),
        )
    )
    return (
        per_article.withColumn("topic", F.explode("topics"))
        .groupBy("topic", "industry_name")
        .agg(
            F.count("*").alias("articles"),
            F.try_divide(F.sum("total_score"), F.sum("scores")).alias("avg_sentiment_score"),
            F.sum("bars").alias("traded_pairs"),
            F.try_divide(F.sum("total_return"), F.sum("returns")).alias("avg_return"),
        )
    )
