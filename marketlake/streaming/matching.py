"""News matched with the price bar that closes within a day of it, while both land.

Two streams of files are joined by ticker and day. Watermarks over the days of landing tell
Spark how long an event may still find a partner; then its state is dropped, so the state
stays as large as a few days of both feeds, however long the streams run. Rows that land too
late for that are stored apart and counted.

Some articles are dated ahead of their landing. They wait longer for their bars, so a join of
their own matches them, and the others need not be kept as long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions.labels import alignment
from marketlake.functions.times import MS_PER_DAY, epoch_ms_to_ntz, midnight, parse_published
from marketlake.operators.marts import daily_return
from marketlake.operators.merge import nan_to_null

#: Days between an event and its landing, beyond which a row is late.
LATE_DAYS = 3
#: Days that an article may be dated ahead of its landing.
AHEAD_DAYS = 60


def _instant(ntz: Column) -> Column:
    """A UTC time without time zone as the instant it stands for."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ntz))


def _landing(rows: DataFrame) -> DataFrame:
    """``rows`` with the time of their landing, ``landed``, as the stream's event time."""
    return rows.withColumn("landed", _instant(midnight(F.col("load_date")))).withWatermark("landed", "1 day")


def news_events(news: DataFrame) -> DataFrame:
    """url, at, load_date, landed and the mentions of each article with a valid time."""
    events = news.select("url", _instant(parse_published(F.col("time_published"))).alias("at"), "load_date", "ticker_sentiment")
    return _landing(events.where("at IS NOT NULL"))


def bar_events(bars: DataFrame) -> DataFrame:
    """ticker, at, load_date, landed and the return of each bar."""
    price = [nan_to_null(F.col(c)) for c in "oc"]
    return _landing(bars.where("T IS NOT NULL AND t_time IS NOT NULL").select(
        F.col("T").alias("ticker"), F.timestamp_millis("t_time").alias("at"), "load_date", daily_return(*price).alias("return_percentage")
    ))


def _day(time: str) -> Column:
    """Number of the UTC day of an instant."""
    return F.floor(F.unix_millis(time) / MS_PER_DAY)


def _days_ahead() -> Column:
    """Days between landing and event. It reads ``landed``, not ``load_date``: Spark then filters
    by it only after the watermark has seen the row, so a stream without rows of one
    kind still moves on."""
    return _day("at") - _day("landed")


def is_late() -> Column:
    return _days_ahead() < -LATE_DAYS


def match_events(news: DataFrame, bars: DataFrame, ahead_days: int = 0) -> DataFrame:
    """Every mention of a ticker with each of its bars from then on and within 24 hours.

    Works on two streams as on two tables of news_events() and bar_events(); late rows match
    nothing. The result may repeat rows where a feed does. No bar may be dated after its load
    date and no article more than ``ahead_days`` after its own. An article's bars then land at
    most LATE_DAYS before it and ``ahead_days`` + LATE_DAYS + 1 after it.

    A bar can only match articles of its own day and the day before. It is joined with these
    two days alone, so a mention never meets the other bars of its ticker that are in the state.
    """
    mentions = (
        news.where(~is_late())
        .select("landed", "url", F.col("at").alias("published_at"), _day("at").alias("day"), F.explode("ticker_sentiment").alias("mention"))
        .select("landed", "url", "published_at", "day", F.col("mention.ticker").alias("ticker"), nan_to_null(F.col("mention.ticker_sentiment_score").try_cast("double")).alias("score"))
        .where("ticker IS NOT NULL")
    )
    closes = bars.where(~is_late()).select(
        F.col("landed").alias("bar_landed"), F.col("ticker").alias("bar_ticker"), F.col("at").alias("bar_at"), "return_percentage", F.explode(F.array(_day("at") - 1, _day("at"))).alias("bar_day")
    )
    within = F.expr(
        "ticker = bar_ticker AND day = bar_day AND bar_at >= published_at AND bar_at < published_at + INTERVAL 24 HOURS"
        f" AND bar_landed >= landed - INTERVAL {LATE_DAYS} DAYS AND bar_landed <= landed + INTERVAL {ahead_days + LATE_DAYS + 1} DAYS"
    )
    times = {c: epoch_ms_to_ntz(F.unix_millis(c)) for c in ("published_at", "bar_at")}
    return mentions.join(closes, within).select(
        "url", "ticker", *[t.alias(c) for c, t in times.items()], "score", "return_percentage",
        alignment(F.col("score"), F.col("return_percentage")).alias("alignment"),
    )


def stream_matches(
    spark: SparkSession, news_source: str, bar_source: str, root: str, files_per_trigger: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Match the files that have landed in two folders since the last run and return all
    matches so far, each once, and the late rows per feed (feed, late_rows).

    Files must land in the order of their load dates. Bars dated after their load date and
    articles dated over AHEAD_DAYS after it count as late too. Progress, state and results lie
    under ``root``; a run that was stopped is taken up where it ended, and no file is read twice.
    """

    def read(source: str, schema: T.StructType) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    news, bars = news_events(read(news_source, schemas.NEWS_FEED)), bar_events(read(bar_source, schemas.BAR_FEED))
    ahead, timely = _days_ahead(), ~is_late() & (_days_ahead() <= 0)
    outputs = {
        "matches/timely": match_events(news.where(ahead <= 0), bars.where(timely)),
        "matches/ahead": match_events(news.where(ahead.between(1, AHEAD_DAYS)), bars.where(timely), AHEAD_DAYS),
        "late/news": news.where(is_late() | (ahead > AHEAD_DAYS)).select("load_date", "at"),
        "late/bars": bars.where(~timely).select("load_date", "at"),
    }
    queries = [
        rows.writeStream.format("parquet").option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/progress/{name}").trigger(availableNow=True).start()
        for name, rows in outputs.items()
    ]
    for query in queries:
        query.awaitTermination()
    stored = {name: spark.read.schema(rows.schema).parquet(f"{root}/{name}") for name, rows in outputs.items()}
    late = [stored[f"late/{feed}"].agg(F.count("*").alias("late_rows")).select(F.lit(feed).alias("feed"), "late_rows") for feed in ("news", "bars")]
    return stored["matches/timely"].union(stored["matches/ahead"]).distinct(), late[0].union(late[1])
