"""Questions about what came before and after in a ticker's history: the prices around an
article, bursts of news, falls of the price and their recovery.

Each needs the best value so far in a long ordered history. One ticker may hold a large
share of all rows, so its history is cut into blocks of time: every block is worked
through in a task of its own and then takes over the result of the blocks before it,
which is one short row for each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_ntz, epoch_ms_to_utc_date
from marketlake.operators.studies import exact_score

#: Longest time between two articles of one burst, and the articles it has at least.
BURST_GAP_MINUTES, BURST_ARTICLES = 60, 3


def best_so_far(
    rows: DataFrame, key: str, block: str, order: list[str], value: Column, out: str,
    best: Callable[[Column | str], Column] = F.max, backwards: bool = False, itself: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest (``best`` F.max) or least (F.min) ``value`` of the key's rows
    up to each row in ``order``, or from it on if ``backwards``; without the row if not
    ``itself``. NULL where there is none.

    ``block`` must ascend with ``order``. A struct that starts with the time gives the last
    or next value in time.
    """
    way = F.desc if backwards else F.asc
    rows = rows.withColumn("_value", value)
    inside = Window.partitionBy(key, block).orderBy(*map(way, order)).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    earlier = Window.partitionBy(key).orderBy(way(block)).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, block).agg(best("_value").alias("_best")).select(key, block, best("_best").over(earlier).alias("_earlier"))
    either = F.greatest if best is F.max else F.least
    return rows.join(blocks, [key, block]).withColumn(out, either(best("_value").over(inside), F.col("_earlier"))).drop("_value", "_earlier")


def price_around_news(articles: DataFrame, ohlc: DataFrame) -> DataFrame:
    """The last price before and the first price after each article, for every ticker it names.

    ``articles``: title, published_at, ticker_sentiment; ``ohlc`` is the warehouse price
    table. A bar at the very time of publication counts as before. Returns title, ticker,
    published_at, before_at, close_before, after_at, close_after and move_percentage; what
    there is no bar for is NULL. Articles without a time or ticker give no rows.
    """
    tickers = F.array_distinct(F.col("ticker_sentiment").getField("ticker"))
    mentions = articles.select("title", F.explode(tickers).alias("ticker"), F.col("published_at").alias("at"), F.lit(None).cast("double").alias("c"))
    ticks = ohlc.where("c IS NOT NULL").select(F.lit(None).cast("string").alias("title"), F.col("T").alias("ticker"), epoch_ms_to_ntz(F.col("t_time")).alias("at"), "c")
    rows = mentions.where("ticker IS NOT NULL AND at IS NOT NULL").union(ticks)
    rows = rows.withColumns({"day": F.to_date("at"), "is_article": F.col("c").isNull()})
    tick = F.when(~F.col("is_article"), F.struct("at", "c"))
    order = ["at", "is_article"]
    rows = best_so_far(rows, "ticker", "day", order, tick, "before")
    rows = best_so_far(rows, "ticker", "day", order, tick, "after", F.min, backwards=True)
    move = F.when(F.col("before.c") > 0, (F.col("after.c") - F.col("before.c")) / F.col("before.c") * 100)
    return rows.where("is_article").select(
        "title", "ticker", F.col("at").alias("published_at"),
        F.col("before.at").alias("before_at"), F.col("before.c").alias("close_before"),
        F.col("after.at").alias("after_at"), F.col("after.c").alias("close_after"), move.alias("move_percentage"),
    )


def news_bursts(articles: DataFrame, gap_minutes: int = BURST_GAP_MINUTES, least: int = BURST_ARTICLES) -> DataFrame:
    """Runs of ``least`` or more articles about a ticker with at most ``gap_minutes`` between
    one and the next.

    ``articles``: published_at, source, ticker_sentiment. An article counts once for each
    ticker, all its numeric scores for the ticker in the mean. Returns ticker, started_at,
    ended_at, articles, sources and avg_sentiment_score. Runs may have any length.
    """
    mentioned = F.expr(
        "transform(array_distinct(ticker_sentiment.ticker), t -> struct(t AS ticker, filter(ticker_sentiment, e -> e.ticker = t).ticker_sentiment_score AS scores))"
    )
    rows = articles.where("published_at IS NOT NULL").select(F.col("published_at").alias("at"), "source", F.inline(mentioned)).where("ticker IS NOT NULL")
    scores = F.filter(F.transform("scores", exact_score), lambda s: s.isNotNull())
    zero = F.lit(0).cast("decimal(38,18)")
    total = F.aggregate(scores, zero, lambda a, s: (a + s).cast("decimal(38,18)"))
    rows = rows.select("ticker", "at", F.to_date("at").alias("day"), "source", total.alias("total"), F.size(scores).alias("scores"))
    rows = best_so_far(rows, "ticker", "day", ["at"], F.col("at"), "last_at", itself=False)
    starts = F.when(F.col("last_at").isNull() | (F.col("at") > F.col("last_at") + F.make_dt_interval(mins=F.lit(gap_minutes))), F.col("at"))
    rows = best_so_far(rows, "ticker", "day", ["at", "last_at"], starts, "started_at")
    return (
        rows.groupBy("ticker", "started_at")
        .agg(
            F.max("at").alias("ended_at"), F.count("*").alias("articles"), F.count_distinct("source").alias("sources"),
            F.try_divide(F.sum("total").cast("double"), F.sum("scores")).alias("avg_sentiment_score"),
        )
        .where(F.col("articles") >= least)
    )


def price_drawdowns(ohlc: DataFrame) -> DataFrame:
    """Every fall of a ticker's close from a high until it is regained.

    ``ohlc`` is the warehouse price table; bars without a positive close are left out. A
    high is a bar that closes at or above all earlier ones. Every later bar up to the first
    that regains it belongs to the last high before that bar. Returns ticker, peak_at,
    peak_close, trough_at, trough_close (the earliest of equal ones), recovered_at (NULL
    while open), bars_below and depth_percentage.
    """
    bars = ohlc.where("c > 0").select(F.col("T").alias("ticker"), "t_time", "c", F.trunc(epoch_ms_to_utc_date(F.col("t_time")), "month").alias("month"))
    bars = best_so_far(bars, "ticker", "month", ["t_time"], F.struct("c", "t_time"), "peak", itself=False)
    below = F.col("c") < F.col("peak.c")
    falls = (
        bars.where("peak IS NOT NULL")
        .groupBy("ticker", "peak")
        .agg(
            F.min(F.when(below, F.struct("c", "t_time"))).alias("trough"), F.count_if(below).alias("bars_below"),
            F.min(F.when(~below, F.col("t_time"))).alias("recovered"),
        )
        .where("bars_below > 0")
    )
    return falls.select(
        "ticker", epoch_ms_to_ntz(F.col("peak.t_time")).alias("peak_at"), F.col("peak.c").alias("peak_close"),
        epoch_ms_to_ntz(F.col("trough.t_time")).alias("trough_at"), F.col("trough.c").alias("trough_close"),
        epoch_ms_to_ntz(F.col("recovered")).alias("recovered_at"), "bars_below",
        ((F.col("peak.c") - F.col("trough.c")) / F.col("peak.c") * 100).alias("depth_percentage"),
    )
