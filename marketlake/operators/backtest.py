"""Would trading on the morning's news have paid?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import epoch_ms_to_utc_date
from marketlake.operators.marts import daily_return
from marketlake.operators.studies import EVENT_SCORE, exact_score


def sentiment_backtest(ohlc: DataFrame, news: DataFrame) -> DataFrame:
    """Returns of buying tickers with good news and selling those with bad news, by day.

    An article counts once, as it first landed (the last row of its first load date), and is
    traded on the first trading day from then on; what is known later plays no part. A ticker
    is bought if the mean of its scores lies above ``EVENT_SCORE``, sold if it lies below the
    negative of that, both compared exactly. ``ohlc`` is the warehouse price table, ``news``
    the landed articles. Returns per trading_day longs, shorts, strategy_return,
    market_return (both the mean over bars, in percent) and the growth of each so far.
    """
    bars = ohlc.where("c IS NOT NULL").select(
        F.col("T").alias("ticker"), epoch_ms_to_utc_date(F.col("t_time")).alias("trading_day"), daily_return(F.col("o"), F.col("c")).alias("change")
    )
    first = F.struct(-F.unix_date("load_date"), F.col("batch"), F.col("seq"))
    articles = news.where("title IS NOT NULL").groupBy("title").agg(
        F.min("load_date").alias("day"), F.max_by(F.struct("ticker_sentiment"), first).getField("ticker_sentiment").alias("mentions")
    )
    mentions = articles.select("day", F.explode("mentions").alias("m")).select("day", F.col("m.ticker").alias("ticker"), exact_score(F.col("m.ticker_sentiment_score")).alias("score"))
    # Sums of the distances to both limits: exact, where a mean would be rounded.
    limit = F.lit(EVENT_SCORE).cast("decimal(2,2)")
    scores = mentions.where("ticker IS NOT NULL AND score IS NOT NULL").groupBy("ticker", "day").agg(
        F.sum(F.col("score") - limit).alias("above"), F.sum(F.col("score") + limit).alias("below")
    )

    traded = bars.select("trading_day").distinct()
    days = scores.select("day", F.lit(None).cast("date").alias("trading_day")).distinct().union(traded.select("trading_day", "trading_day"))
    coming = F.min("trading_day").over(Window.orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, 0))  # a row or two a calendar day
    opens = days.select("day", coming.alias("trading_day")).distinct().where("trading_day IS NOT NULL")
    signals = scores.join(F.broadcast(opens), "day").groupBy("ticker", "trading_day").agg(F.sum("above").alias("above"), F.sum("below").alias("below"))
    way = F.when(F.col("above") > 0, 1).when(F.col("below") < 0, -1)
    positions = bars.join(signals.select("ticker", "trading_day", way.alias("way")), ["ticker", "trading_day"], "left")

    by_day = positions.groupBy("trading_day").agg(
        F.count_if(F.col("way") == 1).alias("longs"), F.count_if(F.col("way") == -1).alias("shorts"),
        F.coalesce(F.avg(F.col("change") * F.col("way")), F.lit(0.0)).alias("strategy_return"), F.avg("change").alias("market_return"),
    )
    so_far = Window.orderBy("trading_day").rowsBetween(Window.unboundedPreceding, 0)
    growth = [F.product(1 + F.col(f"{n}_return") / 100).over(so_far).alias(f"{n}_growth") for n in ("strategy", "market")]
    return by_day.select("*", *growth)
