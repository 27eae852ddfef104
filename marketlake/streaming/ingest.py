"""Structured Streaming ingestion that keeps warehouse tables current as feed
files land.

Each stream reads a folder of Parquet files (one or more per load date, in any
arrival order) and merges every micro-batch with ``foreachBatch``:

* the micro-batch is reduced to one row per key on the executors (last row in load
  order, earliest load date), so a hot key is pre-aggregated before the merge;
* the reduced rows are merged into the state table, which is cut into parts: bars by
  the week they were traded in, news by a hash of the title. The state of news holds no
  texts, only which landed row of a title holds. A micro-batch reads and
  rewrites only the parts its keys fall in. Micro-batch ``n`` reads what earlier ones
  left and writes version ``n + 1``, so replaying it after a failure gives the same
  rows from the same input and changes nothing;
* a key present in both takes the values that come later in load order and the
  earlier first-seen time, so a file older than one merged already neither
  overwrites newer values nor moves the first-seen time later.

The stream's checkpoint (the files already merged) lives under the session's
shared checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions.times import midnight
from marketlake.operators import marts, merge, models
from marketlake.sources.tables import COMPRESSION, materialize, previous_version, read_parts, read_version, write_parts, write_version

STATE_VERSION = "micro_batch"
#: Parts of the state tables: weeks since 1970 for bars, so that a day's file touches few.
TRADE_WEEK = "CAST(floor(t_time / 604800000) AS BIGINT)"
NEWS_PARTS = 64


def _reduce(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """One row per key: values and load position (``_order``) of the key's last row,
    and ``inserted_at``, the midnight of its earliest load date."""
    with_order = rows.withColumn("_order", F.struct(*[F.col(c) for c in order_cols]))
    last = merge.latest_per_key(
        with_order, key_cols, order_cols, list(value_cols) + ["_order"], first_col="load_date", first_alias="_first"
    )
    return last.select(*key_cols, *value_cols, "_order", midnight(F.col("_first")).alias("inserted_at"))


def merge_micro_batch(
    batch: DataFrame,
    batch_id: int,
    state_root: str,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    part: str,
) -> None:
    """Merge one micro-batch of feed rows into the state table, whose rows lie in the
    part that the SQL expression ``part`` gives for their key."""
    touched = [r[0] for r in batch.select(F.expr(part)).distinct().collect()]
    if not touched:
        return
    updates = _reduce(batch, key_cols, order_cols, value_cols)
    target = read_parts(batch.sparkSession, state_root, updates.schema, before=batch_id + 1, parts=touched)
    merged = merge.merge_into(target, updates, key_cols, value_cols, "inserted_at", "_order")
    write_parts(merged, state_root, F.expr(part), touched, batch_id + 1)


def run_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    files_per_trigger: int = 1,
) -> None:
    """Process every file under ``source`` that is not in ``checkpoint`` yet, at
    most ``files_per_trigger`` files per micro-batch, and stop when none is left."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- bars and news into the warehouse ---------------------------------------------------
def ingest_bars(spark: SparkSession, source: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Merge bar files landing under ``source`` into the price table at ``root``.

    The final table equals a backfill of the same rows: one row per (T, t_time),
    values of the last row in (load_date, seq) order with NaN stored as NULL, and
    ``inserted_at`` the midnight of the key's earliest load date.
    """
    state = f"{root}/state"
    values = schemas.BAR_VALUE_COLUMNS

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = batch.where("T IS NOT NULL AND t_time IS NOT NULL").select(
            "load_date",
            "seq",
            "T",
            "t_time",
            *[merge.nan_to_null(F.col(c)).alias(c) if c != "n" else F.col(c) for c in values],
        )
        merge_micro_batch(clean, batch_id, state, ["T", "t_time"], ["load_date", "seq"], values, TRADE_WEEK)

    run_file_stream(spark, source, schemas.BAR_FEED, f"{root}/checkpoint", handle, files_per_trigger)
    return read_parts(spark, state, schemas.OHLC).select(*schemas.PRICE_COLUMNS)


def ingest_news(
    spark: SparkSession, source: str, root: str, files_per_trigger: int = 1, parts: int = NEWS_PARTS
) -> DataFrame:
    """Merge news files landing under ``source`` into the news table at ``root`` by
    title. Rows without a title are set aside under ``root/set_aside``. ``parts`` must
    stay the same for the life of the table.

    Each row is stored once, under ``root/rows``. What a micro-batch merges is the state of
    its titles: when a title was first seen, and the load position of the row that holds now.
    """
    state, stored = f"{root}/state", f"{root}/rows"
    title_part = f"pmod(xxhash64(title), {parts})"
    position = ["load_date", "batch", "seq"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("title").isNull()).write.mode("overwrite").parquet(
            f"{root}/set_aside/{STATE_VERSION}={batch_id}"
        )
        keyed = batch.where(F.col("title").isNotNull())
        keyed.write.mode("overwrite").parquet(f"{stored}/{STATE_VERSION}={batch_id}", compression=COMPRESSION)
        merge_micro_batch(keyed.select("title", *position), batch_id, state, ["title"], position, [], title_part)

    run_file_stream(spark, source, schemas.NEWS_FEED, f"{root}/checkpoint", handle, files_per_trigger)
    order = T.StructType([schemas.NEWS_FEED[c] for c in position])
    titles = read_parts(spark, state, T.StructType([schemas.NEWS["title"], T.StructField("_order", order), schemas.NEWS["inserted_at"]]))
    if titles.isEmpty():  # nothing has landed yet
        return spark.createDataFrame([], schemas.NEWS)
    rows = spark.read.schema(schemas.NEWS_FEED).parquet(stored).withColumn("_order", F.struct(*position))
    values = [c for c in schemas.ARTICLE_COLUMNS if c != "title"]
    once = rows.groupBy("title", "_order").agg(F.first(F.struct(*values)).alias("_row"))  # a feed may repeat rows
    return once.join(titles, ["title", "_order"]).select("title", "_row.*", "inserted_at").select(*schemas.NEWS.fieldNames())


# -- per-company news sentiment ------------------------------------------------------
#: What company sentiment needs of the landed news.
SENTIMENT_ROWS = (
    "title string, load_date date, batch int, seq long, article_id string, authors array<string>, "
    "ticker_sentiment array<struct<ticker:string,relevance_score:string,ticker_sentiment_score:string,ticker_sentiment_label:string>>"
)


def _mentioned(rows: DataFrame) -> DataFrame:
    return rows.select("title", F.explode(F.array_distinct("ticker_sentiment.ticker")).alias("ticker"))


def sentiment_of_touched(stored: DataFrame, batch: DataFrame, company: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Company sentiment of the tickers a micro-batch touches, from all stored rows.

    A group (company, ticker, day) depends on every article version mentioning its
    ticker. The batch touches the tickers that any stored row of its titles
    mentions (a late file can move a title's first day, and so the groups of all
    its tickers); those groups are recomputed from every stored row of every title
    that mentions one of them. Returns (touched tickers, their sentiment rows).
    """
    titles = batch.select("title").distinct()
    touched = materialize(_mentioned(stored).join(titles, on="title", how="left_semi").select("ticker").distinct(), "touched")
    affected = _mentioned(stored).join(touched, on="ticker", how="left_semi").select("title").distinct()
    rows = stored.join(affected, on="title", how="left_semi")
    fact = marts.fact_news(models.current_articles(rows, models.MENTION_VALUES))
    return touched, marts.company_sentiment(fact, company.join(touched, on="ticker", how="left_semi"))


def stream_company_sentiment(
    spark: SparkSession, source: str, root: str, company: DataFrame, files_per_trigger: int = 1
) -> DataFrame:
    """Keep per-company daily news sentiment current as news files land.

    Of every micro-batch, article ids, authors and mentions are stored as
    ``root/rows/micro_batch=<n>``, without the articles' texts; the sentiment table
    (versions under ``root/state``) keeps the groups of untouched tickers and
    replaces those of touched ones. The company dimension is held fixed.
    """
    rows_root = f"{root}/rows"
    state = f"{root}/state"
    columns = T.StructType.fromDDL(SENTIMENT_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{rows_root}/{STATE_VERSION}={batch_id}"
        models.identified_rows(batch).select(*columns.names).write.mode("overwrite").parquet(path, compression=COMPRESSION)
        stored = spark.read.schema(f"{SENTIMENT_ROWS}, {STATE_VERSION} long").parquet(rows_root).where(F.col(STATE_VERSION) <= batch_id)
        stored, batch = stored.drop(STATE_VERSION), stored.where(F.col(STATE_VERSION) == batch_id)
        touched, fresh = sentiment_of_touched(stored, batch, company)
        before = previous_version(spark, state, STATE_VERSION, batch_id + 1)
        if before is not None:
            kept = read_version(spark, state, STATE_VERSION, before).join(touched, on="ticker", how="left_anti")
            fresh = fresh.unionByName(kept.select(*fresh.columns))
        write_version(fresh, state, STATE_VERSION, batch_id + 1)

    run_file_stream(spark, source, schemas.NEWS_FEED, f"{root}/checkpoint", handle, files_per_trigger)
    current = previous_version(spark, state, STATE_VERSION)
    if current is None:  # nothing has landed yet
        nothing = spark.createDataFrame([], columns)
        return sentiment_of_touched(nothing, nothing, company)[1]
    return read_version(spark, state, STATE_VERSION, current)
