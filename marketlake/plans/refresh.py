"""Jobs that write the warehouse: the master-data refresh, the daily warehouse load,
the model refresh, full materialisation of a model, SQL over the marts, a
resumable backfill and the end-to-end run from landed JSON files.

Stored tables are folders of versions (see :mod:`marketlake.sources.tables`): a
run writes the version for its run date and reads earlier versions only, so a
rerun of a date replaces its own output and nothing else, and ids or first-seen
times carried over from an earlier version never change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions.times import midnight
from marketlake.operators import dimensions as dims
from marketlake.operators import marts, merge, models
from marketlake.operators import snapshots as snapshot_ops
from marketlake.plans.jobs import DIMENSION_COLUMNS
from marketlake.plans.warehouse import DEFAULT_RUN_DATE, Feeds, Warehouse, load_feeds
from marketlake.sources import files, payloads
from marketlake.sources.tables import (
    materialize,
    new_output_folder,
    previous_version,
    read_feed,
    read_version,
    write_version,
)

DIMENSION_ATTRS = {
    "fama_classification": "fama",
    "industry": "industry",
    "region": "region",
    "sic_classification": "sic",
    "exchange": "exchange",
    "company": "company",
}

#: Unique keys of the models that are merged; the other marts are rebuilt.
MODEL_KEYS = {
    "dim_company": "company_id",
    "dim_exchange": "exchange_name",
    "dim_fama": "fama_id",
    "dim_industry": "industry_id",
    "dim_sic": "sic_code",
    "dim_region": "region_id",
    "dim_ohlc": "ohlc_id",
    "dim_news": "article_id",
    "dim_article": "article_id",
    "fact_news": "ticker_topic_id",
}

MART_QUERY = (
    "SELECT Ticker, Date_Key, Daily_Return_Percentage FROM daily_stock_performance "
    "WHERE Daily_Return_Percentage > 5"
)


def _root(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else new_output_folder(spark, job)


def _counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table with its row count, computed in one Spark job."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias(name_col), "rows") for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- master data ---------------------------------------------------------------
def previous_dimensions(spark: SparkSession, store: str, run_date: str | None = None) -> dims.Dimensions | None:
    """Dimensions of the latest refresh (before ``run_date``, if given) stored under ``store``."""
    found = {}
    for table, attr in DIMENSION_ATTRS.items():
        version = previous_version(spark, f"{store}/{table}", "run_date", run_date)
        if version is None:
            return None
        found[attr] = read_version(spark, f"{store}/{table}", "run_date", version)
    return dims.Dimensions(**found)


def refresh_master_data(
    spark: SparkSession, feeds: Feeds, store: str, run_date: dt.date | str = DEFAULT_RUN_DATE
) -> dict[str, DataFrame]:
    """Refresh the six dimensions from feed rows landed up to ``run_date`` and
    store them as the version for that date, in dependency order (fama before sic,
    region before exchange, exchange, industry and sic before company). Keys known
    to the previous stored refresh keep their ids. Returns the stored tables."""
    previous = previous_dimensions(spark, store, str(run_date))
    w = Warehouse(spark, feeds, str(run_date), previous=previous, store=store)
    return w.dimensions.tables()


def master_data_refresh(
    spark: SparkSession, folder: str, run_date: dt.date | str = DEFAULT_RUN_DATE, out: str | None = None
) -> DataFrame:
    """Daily master-data refresh at ``run_date``; returns (table_name, rows)."""
    store = _root(spark, "master-data", out)
    tables = refresh_master_data(spark, load_feeds(spark, folder), store, run_date)
    return _counts({t: df.select(*DIMENSION_COLUMNS[t]) for t, df in tables.items()})


def snapshot_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A dated full export of the six dimensions for every market-feed load date.

    All exports are computed in one plan per table from the keys' daily versions
    (see :mod:`marketlake.operators.snapshots`); each export date is a partition
    ``load_date=<D>`` of its table, written by dynamic overwrite so that
    exporting a date again replaces only that date. Returns (table_name,
    load_date, rows) read back from the exports.
    """
    root = _root(spark, "snapshots", out)
    feeds = load_feeds(spark, folder)
    dates = feeds.markets.select(F.col("load_date").alias("snapshot_date")).distinct()
    last = feeds.markets.agg(F.max("load_date")).first()[0]
    w = Warehouse(spark, feeds, str(last))
    exports = snapshot_ops.snapshots(w.feeds.listings, w.feeds.markets, w.dimensions, dates, DIMENSION_COLUMNS)
    counts = []
    for table, rows in exports.items():
        path = f"{root}/{table}"
        files.write_partitions(rows.withColumnRenamed("snapshot_date", "load_date"), path, ["load_date"])
        counts.append(files.partition_counts(spark.read.parquet(path), table))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def snapshot_tables_as_of(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The six dimensions with their values as they stood on every market-feed date.

    Written as one partition per table and export date; exporting a date again replaces
    only that date. Returns the export read back: table_name, load_date, key,
    attributes, valid_from.
    """
    path = f"{_root(spark, 'snapshots-as-of', out)}/dimensions"
    feeds = load_feeds(spark, folder)
    dates = feeds.markets.select(F.col("load_date").alias("snapshot_date")).distinct()
    last = feeds.markets.agg(F.max("load_date")).first()[0]
    w = Warehouse(spark, feeds, last)
    rows = snapshot_ops.snapshots_as_text(w.feeds.listings, w.feeds.markets, w.dimensions, dates)
    files.write_partitions(rows, path, ["table_name", "load_date"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# -- the daily warehouse load -------------------------------------------------------
def warehouse_dimension(df: DataFrame, table: str) -> DataFrame:
    """A dimension as the warehouse stores it: with the time its keys were first loaded."""
    return df.select(*DIMENSION_COLUMNS[table], midnight(F.col("first_seen")).alias("inserted_at"))


def export_dimension(df: DataFrame, root: str, table: str, run_date: str) -> None:
    """Export a dimension as its dated snapshot for ``run_date``."""
    snapshot = df.select(*DIMENSION_COLUMNS[table], F.lit(run_date).cast("date").alias("load_date"))
    files.write_partitions(snapshot, f"{root}/snapshots/{table}", ["load_date"])


def _merge_fact(
    spark: SparkSession,
    root: str,
    table: str,
    rows: DataFrame,
    reduce,
    key_cols: list[str],
    value_cols: list[str],
    run_date: str,
) -> DataFrame:
    """Merge feed rows into a stored fact table (ohlc or news) at ``run_date``.

    Without an earlier version the table is one aggregation over every feed row
    up to the run date. With one, only the rows landed after that version's date
    are reduced and merged by key: matched keys take the new values (they landed
    later) and keep their first-seen time.
    """
    path = f"{root}/{table}"
    before = previous_version(spark, path, "run_date", run_date)
    upto = rows.where(F.col("load_date") <= F.lit(run_date).cast("date"))
    if before is None:
        merged = reduce(upto)
    else:
        target = read_version(spark, path, "run_date", before).withColumn("_order", F.lit(0))
        delta = reduce(upto.where(F.col("load_date") > F.lit(before).cast("date"))).withColumn("_order", F.lit(1))
        merged = merge.merge_into(target, delta, key_cols, value_cols, "inserted_at", "_order").drop("_order")
    ordered = schemas.PRICE_COLUMNS if table == "ohlc" else schemas.NEWS.fieldNames()
    return write_version(merged.select(*ordered), path, "run_date", run_date)


def load_warehouse(
    spark: SparkSession, feeds: Feeds, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE
) -> dict[str, DataFrame]:
    """The daily warehouse load for ``run_date``.

    1. Publish that day's bars and news as partition ``load_date=<D>`` (replacing
       only an earlier copy of the day).
    2. Refresh the master data and export a dated snapshot of the six dimensions.
    3. Merge the eight warehouse tables by key, keeping first-seen times.
    """
    run_date = str(run_date)
    day = F.col("load_date") == F.lit(run_date).cast("date")
    files.publish_by_load_date(feeds.bars.where(day), f"{root}/published", "ohlc")
    files.publish_by_load_date(feeds.news.where(day), f"{root}/published", "news")

    master = refresh_master_data(spark, feeds, f"{root}/master", run_date)
    tables: dict[str, DataFrame] = {}
    for table, df in master.items():
        export_dimension(df, root, table, run_date)
        tables[table] = write_version(warehouse_dimension(df, table), f"{root}/warehouse/{table}", "run_date", run_date)

    news_values = [c for c in schemas.ARTICLE_COLUMNS if c != "title"]
    tables["news"] = _merge_fact(
        spark, f"{root}/warehouse", "news", feeds.news, merge.merge_news_first_seen, ["title"], news_values, run_date
    )
    tables["ohlc"] = _merge_fact(
        spark,
        f"{root}/warehouse",
        "ohlc",
        feeds.bars,
        merge.backfill_bars,
        ["T", "t_time"],
        schemas.BAR_VALUE_COLUMNS,
        run_date,
    )
    return tables


def daily_warehouse_load(
    spark: SparkSession, folder: str, run_date: dt.date | str = DEFAULT_RUN_DATE, out: str | None = None
) -> DataFrame:
    """Daily warehouse load at ``run_date``; returns (table_name, rows)."""
    root = _root(spark, "warehouse-load", out)
    return _counts(load_warehouse(spark, load_feeds(spark, folder), root, run_date))


# -- the model refresh ---------------------------------------------------------------
MODEL_CHANGES = "model string, inserted long, updated long, removed long, total_rows long"


def write_merged(
    merged: DataFrame, root: str, model: str, run_date: str
) -> tuple[DataFrame, tuple[str, int | None, int | None, int | None, int]]:
    """Write a model merged by :func:`merge.merge_changes`; returns the table and its
    changes, counted while it is written."""
    seen = Observation()
    kinds = ["inserted", "updated", "removed", "kept"]
    counted = merged.observe(seen, *[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    rows = counted.where("change <> 'removed'").select("row.*")
    table = write_version(rows, f"{root}/{model}", "run_date", run_date)
    inserted, updated, removed, kept = (seen.get.get(k, 0) for k in kinds)
    return table, (model, inserted, updated, removed, inserted + updated + kept)


def _fresh_articles(news: DataFrame, known: DataFrame) -> DataFrame:
    """Article versions of newly landed ``news``; a title in ``known`` articles keeps its
    first load date."""
    first = known.groupBy("title").agg(F.min("date_key").alias("_first"))
    fresh = models.dim_news(news).join(first, "title", "left").withColumn("date_key", F.least("date_key", "_first"))
    return materialize(fresh.select(*models.DIM_NEWS_COLUMNS), "articles")


def write_models(
    spark: SparkSession, feeds: Feeds, root: str, run_date: dt.date | str = DEFAULT_RUN_DATE
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bring the nine staging models and six marts under ``root`` up to ``run_date``.

    The staging models and ``fact_news`` are merged by their unique key into the tables of
    the last finished refresh before that date: bars and articles from the rows landed
    since, the small dimensions from all listings and markets, with ids kept. The
    other marts are rebuilt from the written models. A refresh counts as finished once its
    changes are stored, so one that stopped midway is repeated from the same tables.
    Returns the tables by name and (model, inserted, updated, removed, total_rows).
    """
    run_date = str(run_date)
    before = previous_version(spark, f"{root}/changes", "run_date", run_date)
    master = f"{root}/master"
    w = Warehouse(spark, feeds, run_date, previous=previous_dimensions(spark, master, run_date), store=master)
    out: dict[str, DataFrame] = {}
    changes = []

    def landed(rows: DataFrame) -> DataFrame:
        return rows if before is None else rows.where(F.col("load_date") > F.lit(before).cast("date"))

    def old(model: str) -> DataFrame | None:
        return None if before is None else read_version(spark, f"{root}/{model}", "run_date", before)

    def merge_in(model: str, fresh: DataFrame, **how) -> None:
        known = old(model) if "old" not in how else how.pop("old")
        if known is None:
            merged = fresh.select(F.struct(*fresh.columns).alias("row"), F.lit("inserted").alias("change"))
        else:
            merged = merge.merge_changes(known, fresh, MODEL_KEYS[model], **how)
        out[model], change = write_merged(merged, root, model, run_date)
        changes.append(change)

    for model in ("dim_company", "dim_exchange", "dim_fama", "dim_industry", "dim_sic", "dim_region"):
        merge_in(model, getattr(w, model), stale=F.lit(True))
    bars = models.dim_ohlc(merge.backfill_bars(landed(w.feeds.bars)))
    merge_in("dim_ohlc", bars if before is None else materialize(bars, "bars"), first_col="inserted_at")
    if before is None:
        merge_in("dim_news", w.dim_news.select(*models.DIM_NEWS_COLUMNS))
        articles = out["dim_news"]
    else:
        articles = _fresh_articles(landed(w.feeds.news), old("dim_news"))
        merge_in("dim_news", articles)
    merge_in("dim_article", models.dim_article(articles))
    facts = old("fact_news")
    if facts is not None:  # an article delivered again may mention fewer tickers than before
        facts = facts.join(articles.select("article_id", F.lit(True).alias("_again")), "article_id", "left")
    merge_in("fact_news", marts.fact_news(articles), old=facts, stale=F.col("_again"))

    def rebuild(model: str, rows: DataFrame) -> DataFrame:
        seen = Observation()
        out[model] = write_version(rows.observe(seen, F.count(F.lit(1)).alias("n")), f"{root}/{model}", "run_date", run_date)
        changes.append((model, None, None, None, seen.get.get("n", 0)))
        return out[model]

    rebuild("fact_ticker", marts.fact_ticker(out["dim_company"], out["dim_ohlc"], w.calendar))
    performance = rebuild("daily_stock_performance", marts.daily_stock_performance(out["dim_ohlc"], out["dim_company"]))
    rebuild("industry_performance", marts.industry_performance(performance, out["dim_industry"]))
    sentiment = rebuild("company_sentiment", marts.company_sentiment(out["fact_news"], out["dim_company"]))
    rebuild("sentiment_price_impact", marts.sentiment_price_impact(performance, sentiment))
    report = spark.createDataFrame(changes, MODEL_CHANGES)
    return out, write_version(report.coalesce(1), f"{root}/changes", "run_date", run_date)


def refresh_models(
    spark: SparkSession, folder: str, run_date: dt.date | str = DEFAULT_RUN_DATE, out: str | None = None
) -> DataFrame:
    """Write the 15 models as of ``run_date``; returns (model, rows). With the same
    ``out``, a later run merges only what has landed since."""
    _, changes = write_models(spark, load_feeds(spark, folder), _root(spark, "models", out), run_date)
    return changes.select("model", F.col("total_rows").alias("rows"))


def incremental_model_refresh(
    spark: SparkSession, folder: str, run_date: dt.date | str | None = None, out: str | None = None
) -> DataFrame:
    """Bring the 15 models up to date for one run date (the newest load date unless given)
    and report per model how many rows were inserted, updated and removed.

    The day is merged into the models of the last refresh under ``out``. Where there is
    none, the models are first built from everything that landed before the day.
    """
    root = _root(spark, "models", out)
    feeds = load_feeds(spark, folder)
    if run_date is None:
        run_date = feeds.newest_load_date()
    if run_date is None:
        return spark.createDataFrame([], MODEL_CHANGES)
    day = dt.date.fromisoformat(str(run_date))
    if previous_version(spark, f"{root}/changes", "run_date", day) is None:
        write_models(spark, feeds, root, day - dt.timedelta(days=1))
    return write_models(spark, feeds, root, day)[1]


# -- materialising a model and querying the marts --------------------------------------
def materialize_model(df: DataFrame, root: str, view: str | None = None) -> DataFrame:
    """Replace the table at ``root`` with ``df`` in full and return it read back.

    The table is a folder of numbered versions; the new rows are written as the
    next version, which readers see only once its write has committed, so no
    reader ever sees a mix of old and new rows. With ``view``, the model is also
    registered as a temporary view of that name.
    """
    spark = df.sparkSession
    current = previous_version(spark, root, "version")
    version = 0 if current is None else int(current) + 1
    table = write_version(df, root, "version", version)
    if view:
        df.createOrReplaceTempView(view)
    return table


def read_materialized(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a table written by :func:`materialize_model`."""
    current = previous_version(spark, root, "version")
    return None if current is None else read_version(spark, root, "version", current)


def query_marts(spark: SparkSession, folder: str, sql: str = MART_QUERY, out: str | None = None) -> DataFrame:
    """Run ``sql`` over the marts of a model refresh registered under their names;
    column names of the result are lower-cased. A failing query raises."""
    root = _root(spark, "models", out)
    for name, df in write_models(spark, load_feeds(spark, folder), root)[0].items():
        df.createOrReplaceTempView(name)
    result = spark.sql(sql)
    return result.toDF(*[c.lower() for c in result.columns])


# -- a resumable backfill ----------------------------------------------------------------
def resumable_backfill(
    bars: DataFrame, root: str, dates_per_commit: int = 32, max_commits: int | None = None
) -> DataFrame | None:
    """Load every day of bars into the price table so that a stopped run can be
    started again with the same arguments.

    Each day's bars are first reduced to one row per key (the last in ``seq``
    order) and stored as partition ``load_date=<D>`` of ``root/daily``. Days are
    committed in date order, ``dates_per_commit`` at a time. The folders of several
    days appear one by one, so what is visible proves nothing: a day counts as loaded
    once ``root/loaded`` names it, and a restart loads every day that isn't named
    there, replacing what a stopped commit left. ``max_commits`` bounds the work of
    one run (None runs to the end). Returns the final price table, merged from
    the stored days exactly as :func:`marketlake.operators.merge.backfill_bars`
    merges the feed, or None when the run stopped before the last day.
    """
    spark = bars.sparkSession
    daily = f"{root.rstrip('/')}/daily"
    loaded = f"{root.rstrip('/')}/loaded"
    done = {r[0] for r in _loaded_days(spark, loaded)}
    days = [r[0] for r in bars.select("load_date").distinct().orderBy("load_date").collect() if r[0] not in done]
    chunks = [days[i : i + dates_per_commit] for i in range(0, len(days), dates_per_commit)]
    for n, chunk in enumerate(chunks):
        if max_commits is not None and n >= max_commits:
            return None
        rows = bars.where(F.col("load_date").isin(chunk))
        files.write_partitions(_reduce_day(rows), daily, ["load_date"])
        spark.createDataFrame([(day,) for day in chunk], "load_date date").coalesce(1).write.mode("append").parquet(loaded)
    stored = spark.read.schema(DAILY_BARS).parquet(daily)
    return merge.backfill_bars(stored)


def _loaded_days(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema("load_date date").parquet(path).distinct().collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


DAILY_BARS = T.StructType(
    [T.StructField("seq", T.LongType())] + schemas.BAR_FIELDS.fields + [T.StructField("load_date", T.DateType())]
)


def _reduce_day(rows: DataFrame) -> DataFrame:
    """One row per (load_date, T, t_time): the values of its last row by ``seq``."""
    last = merge.latest_per_key(rows, ["load_date", "T", "t_time"], ["seq"], ["seq"] + schemas.BAR_VALUE_COLUMNS)
    return last.select(*DAILY_BARS.fieldNames())


def restart_after_stop(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the resumable backfill over every day of bars, stop it after its first
    commit, start it again with the same arguments and return the final table."""
    root = _root(spark, "backfill", out)
    bars = read_feed(spark, folder, "bar_feed")
    resumable_backfill(bars, root, max_commits=1)
    return resumable_backfill(bars, root)


# -- from landed JSON to the marts -------------------------------------------------------
def feeds_from_payloads(payload_rows: DataFrame) -> Feeds:
    """The four feeds parsed from the newest version of each landed file.

    Within a day, each file is one request batch, numbered in file-name order,
    and its records keep their array position as ``seq``.
    """
    names = ["feed", "load_date", "file_name"]
    number = F.row_number().over(Window.partitionBy("feed", "load_date").orderBy("file_name"))
    batches = payload_rows.select(*names).distinct().withColumn("batch", number)  # names alone, not the files' text
    numbered = payloads.newest_versions(payload_rows).join(batches, names)
    keep = ["load_date", "batch"]
    listings = payloads.parse_listings(numbered, keep=keep).select(*schemas.LISTING_FEED.fieldNames())
    markets = payloads.parse_markets(numbered, keep=keep)
    markets = markets.withColumn("seq", F.col("seq") + (F.col("batch") - 1) * F.lit(1 << 32)).select(
        *schemas.MARKET_FEED.fieldNames()
    )
    bars = payloads.parse_bars(numbered, keep=keep)
    bars = bars.withColumn("seq", F.col("seq") + (F.col("batch") - 1) * F.lit(1 << 32)).select(
        *schemas.BAR_FEED.fieldNames()
    )
    news = payloads.parse_news(numbered, keep=keep).select(*schemas.NEWS_FEED.fieldNames())
    return Feeds(listings, markets, bars, news)


def daily_run_end_to_end(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """From the landed JSON files to the sentiment-versus-price mart: parse the
    newest file versions, load the warehouse, write the models, return the mart."""
    root = _root(spark, "end-to-end", out)
    landed = payloads.read_payloads(spark, folder)
    parsed = feeds_from_payloads(landed)
    # Parsed once: every model reads these tables, not the JSON text again.
    feeds = Feeds(*(materialize(getattr(parsed, f.name), f.name) for f in fields(Feeds)))
    newest = landed.agg(F.max("load_date")).first()[0]
    return write_models(spark, feeds, f"{root}/models", newest or DEFAULT_RUN_DATE)[0]["sentiment_price_impact"]
