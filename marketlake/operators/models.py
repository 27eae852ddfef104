"""Staging models: the warehouse tables renamed, typed and keyed for the marts.

Each dimension model exposes ``date_key``, the first load date of its key. The
article models key every version of an article by an id over seven fields, so a
rescored article keeps its superseded versions (an incremental model).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.keys import stable_id, text_of_double
from marketlake.functions.text import split_part_trimmed
from marketlake.functions.times import micros_to_hms, parse_published
from marketlake.operators.merge import latest_per_key


def dim_company(company: DataFrame) -> DataFrame:
    """Companies with ``location`` split into trimmed ``state`` and ``country``."""
    loc = F.col("location")
    return company.select(
        "company_id",
        "company_name",
        "ticker",
        "cik",
        "cusip",
        "exchange_id",
        "isdelisted",
        "industry_id",
        split_part_trimmed(loc, ";", 1).alias("state"),
        split_part_trimmed(loc, ";", 2).alias("country"),
        "currency",
        "category",
        "sic_code",
        F.col("first_seen").alias("date_key"),
    )


def dim_exchange(exchange: DataFrame) -> DataFrame:
    return exchange.select("exchange_id", "exchange_name", "region_id", F.col("first_seen").alias("date_key"))


def dim_fama(fama: DataFrame) -> DataFrame:
    return fama.select("fama_id", "fama_industry", "fama_sector", F.col("first_seen").alias("date_key"))


def dim_industry(industry: DataFrame) -> DataFrame:
    return industry.select(
        "industry_id", "industry_name", "sector_name", F.col("first_seen").alias("date_key")
    )


def dim_sic(sic: DataFrame) -> DataFrame:
    return sic.select(
        "sic_code", "fama_id", "sic_industry", "sic_sector", F.col("first_seen").alias("date_key")
    )


def dim_region(region: DataFrame) -> DataFrame:
    """Regions with stored microseconds after midnight shown as ``HH:mm:ss``."""
    return region.select(
        "region_id",
        "region_name",
        "market_type",
        micros_to_hms(F.col("local_open")).alias("local_open"),
        micros_to_hms(F.col("local_close")).alias("local_close"),
        F.col("first_seen").alias("date_key"),
    )


def dim_ohlc(ohlc: DataFrame) -> DataFrame:
    """Bars with named price columns and the text id ``T-t_time``.

    ``ex_dividend_date`` is the bar's epoch milliseconds and ``inserted_at`` the
    date of its first load; both names are kept as the marts expect them.
    """
    return ohlc.select(
        F.concat(F.col("T"), F.lit("-"), F.col("t_time").cast("string")).alias("ohlc_id"),
        F.col("T").alias("ticker"),
        F.col("v").alias("volume"),
        F.col("vw").alias("volumn_weight_average_price"),
        F.col("o").alias("open_price"),
        F.col("c").alias("close_price"),
        F.col("h").alias("highest_price"),
        F.col("l").alias("lowest_price"),
        F.col("t_time").alias("ex_dividend_date"),
        F.col("n").alias("transactions"),
        F.to_date(F.col("inserted_at")).alias("inserted_at"),
    )


ARTICLE_ID_FIELDS = [
    "title",
    "url",
    "time_published",
    "category_within_source",
    "source_domain",
    "overall_sentiment_score",
    "overall_sentiment_label",
]


def article_id() -> Column:
    """Id of an article version: its seven identifying fields, NULL equal to NULL."""
    return stable_id(
        *[
            text_of_double(F.col(c)) if c == "overall_sentiment_score" else F.col(c)
            for c in ARTICLE_ID_FIELDS
        ]
    )


#: What the marts built on mentions carry of an article besides its id.
MENTION_VALUES = ["authors", "ticker_sentiment"]

# What the article id needs, so that the news scan never reads summaries, images or topics.
ID_VALUES = [
    "url",
    "time_published",
    "category_within_source",
    "source_domain",
    "overall_sentiment_score",
    "overall_sentiment_label",
]


def news_versions(news_rows: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Article versions: per non-NULL title and load date, its last row that day.

    After the merge of load date d the warehouse holds, for a title seen on d,
    exactly this row. ``date_key`` is the title's first load date. The window per
    title holds at most one row per load date, so its size is bounded by the
    number of days, not by the data. ``values`` limits the carried columns (all
    article columns by default).
    """
    if values is None:
        values = [c for c in schemas.ARTICLE_COLUMNS if c != "title"]
    per_day = (
        news_rows.where(F.col("title").isNotNull())
        .groupBy("title", "load_date")
        .agg(F.max_by(F.struct(*values), F.struct("batch", "seq")).alias("_v"))
        .select("title", "load_date", *[F.col("_v").getField(c).alias(c) for c in values])
    )
    return per_day.withColumn("date_key", F.min("load_date").over(Window.partitionBy("title")))


DIM_NEWS_COLUMNS = [
    "article_id",
    "title",
    "url",
    "time_published",
    "authors",
    "summary",
    "source",
    "category_within_source",
    "source_domain",
    "overall_sentiment_score",
    "overall_sentiment_label",
    "ticker_sentiment",
    "date_key",
]


def identified_rows(news_rows: DataFrame) -> DataFrame:
    """News rows that have a title, with the id of the article version they hold."""
    return news_rows.where(F.col("title").isNotNull()).withColumn("article_id", article_id())


def current_articles(identified: DataFrame, values: list[str]) -> DataFrame:
    """article_id, ``values`` and date_key of each article version in :func:`identified_rows`.

    A version counts if it was the last of its title on some load date; it has the values of
    the latest such date, and date_key is the title's first load date. Which versions and
    dates count is found from ids and titles alone, so the articles' texts are shuffled once.
    """
    last_of_day = identified.groupBy("title", "load_date").agg(F.max(F.struct("batch", "seq", "article_id"))["article_id"].alias("article_id"))
    dated = last_of_day.withColumn("date_key", F.min("load_date").over(Window.partitionBy("title")))
    counted = dated.groupBy("article_id").agg(F.max("load_date").alias("load_date"), F.min("date_key").alias("date_key"))
    rows = latest_per_key(identified, ["article_id", "load_date"], ["batch", "seq"], values)
    return rows.join(counted, ["article_id", "load_date"]).select("article_id", *values, "date_key")


def dim_news(news_rows: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One row per article id over all versions; the latest version's values win.

    ``values`` limits the carried columns (all by default)."""
    if values is None:
        values = [c for c in DIM_NEWS_COLUMNS if c not in ("article_id", "date_key")]
    found = current_articles(identified_rows(news_rows), values)
    return found.withColumn("time_published", parse_published(F.col("time_published"))) if "time_published" in values else found


def dim_news_full_refresh(news: DataFrame) -> DataFrame:
    """Article model rebuilt from the merged news table: one current version per
    title, as a full refresh of the incremental model gives."""
    return news.select(
        article_id().alias("article_id"),
        "title",
        "url",
        parse_published(F.col("time_published")).alias("time_published"),
        "authors",
        "summary",
        "source",
        "category_within_source",
        "source_domain",
        "overall_sentiment_score",
        "overall_sentiment_label",
        "ticker_sentiment",
        F.to_date(F.col("inserted_at")).alias("date_key"),
    )


def dim_article(dim_news_df: DataFrame) -> DataFrame:
    """Flat article attributes of every article version."""
    return dim_news_df.select(
        "article_id",
        "title",
        "url",
        "time_published",
        "summary",
        "source",
        "category_within_source",
        "source_domain",
        "overall_sentiment_score",
        "overall_sentiment_label",
    )


def incremental_articles(versions: DataFrame) -> DataFrame:
    """The article model table after merging every daily output by article id:
    one row per id ever produced, with title, score and the title's first date."""
    return (
        versions.withColumn("article_id", article_id())
        .groupBy("article_id")
        .agg(
            F.max_by(F.struct("title", "overall_sentiment_score", "date_key"), F.col("load_date")).alias("_v")
        )
        .select(
            "article_id",
            F.col("_v").getField("title").alias("title"),
            F.col("_v").getField("overall_sentiment_score").alias("overall_sentiment_score"),
            F.col("_v").getField("date_key").alias("date_key"),
        )
    )
