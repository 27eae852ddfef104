"""Keyed merges: last-row-wins upserts and first-seen times.

A sequence of daily upserts ("insert or overwrite by key, in date order") has the
same result as one aggregation over the whole history: per key, the values of the
row that comes last in load order, and the earliest load date as the first-seen
time. ``max_by`` is a declarative aggregate, so Spark computes it partially on the
map side before the shuffle; a hot key (a generic headline, a ticker that trades
every day) is pre-reduced in every task instead of being collected in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.times import midnight


def nan_to_null(c: Column) -> Column:
    """NaN is not a value a price can have; store it as NULL."""
    return F.when(~F.isnan(c), c)


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    first_col: str | None = None,
    first_alias: str = "first_seen",
) -> DataFrame:
    """One row per key with ``value_cols`` of the row last in ``order_cols`` order.

    A NULL in the winning row overwrites earlier values. Rows tying on every order
    column must be copies of each other. With ``first_col``, also return the least
    value of that column per key as ``first_alias``.
    """
    key_cols = list(key_cols)
    value_cols = list(value_cols)
    aggs = [
        F.max_by(
            F.struct(*[F.col(c) for c in value_cols]),
            F.struct(*[F.col(c) for c in order_cols]),
        ).alias("_last")
    ]
    if first_col is not None:
        aggs.append(F.min(first_col).alias(first_alias))
    out = df.groupBy(*key_cols).agg(*aggs)
    cols = [F.col(c) for c in key_cols] + [F.col("_last").getField(c).alias(c) for c in value_cols]
    if first_col is not None:
        cols.append(F.col(first_alias))
    return out.select(*cols)


def first_copy_positions(
    df: DataFrame,
    tuple_cols: Sequence[str],
    date_col: str,
    position_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate tuples per load date, keeping the position of their first copy.

    Returns ``date_col``, ``tuple_cols`` and ``_pos`` (a struct of the least
    ``position_cols``). NULLs compare equal, as in a whole-row distinct.
    """
    return df.groupBy(date_col, *tuple_cols).agg(
        F.min(F.struct(*[F.col(c) for c in position_cols])).alias("_pos")
    )


def upsert_by_date(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    date_col: str = "load_date",
    position_cols: Sequence[str] = ("batch", "seq"),
) -> DataFrame:
    """Daily upsert of deduplicated tuples, replayed over the whole history.

    Each load date contributes its distinct (key, values) tuples; within a date the
    tuple whose first copy comes last wins, and a later date overwrites an earlier
    one. Returns key, values and ``first_seen``, the first date the key occurs.
    Rows with a NULL key must be removed beforehand.
    """
    tuples = first_copy_positions(df, list(key_cols) + list(value_cols), date_col, position_cols)
    return latest_per_key(
        tuples.withColumnRenamed(date_col, "_date"),
        key_cols,
        ["_date", "_pos"],
        value_cols,
        first_col="_date",
        first_alias="first_seen",
    )


def backfill_bars(bars: DataFrame) -> DataFrame:
    """Warehouse price table from every delivered bar, as daily merges in load order.

    One row per (T, t_time), rows without either left out, with the values of its last row
    in (load_date, seq) order, NaN stored as NULL, and ``inserted_at`` the midnight of the earliest load
    date of the key.
    """
    clean = bars.where("T IS NOT NULL AND t_time IS NOT NULL").select(
        "load_date",
        "seq",
        "T",
        "t_time",
        *[nan_to_null(F.col(c)).alias(c) if c != "n" else F.col(c) for c in schemas.BAR_VALUE_COLUMNS],
    )
    merged = latest_per_key(
        clean,
        ["T", "t_time"],
        ["load_date", "seq"],
        schemas.BAR_VALUE_COLUMNS,
        first_col="load_date",
        first_alias="_first",
    )
    return merged.withColumn("inserted_at", midnight(F.col("_first"))).select(*schemas.PRICE_COLUMNS)


def merge_news_first_seen(news: DataFrame) -> DataFrame:
    """Warehouse news table: one row per non-NULL title (exact text).

    Other columns come from the title's last row in (load_date, batch, seq) order;
    ``inserted_at`` is the midnight of its first load date.
    """
    keyed = news.where(F.col("title").isNotNull())
    values = [c for c in schemas.ARTICLE_COLUMNS if c != "title"]
    merged = latest_per_key(
        keyed,
        ["title"],
        ["load_date", "batch", "seq"],
        values,
        first_col="load_date",
        first_alias="_first",
    )
    return merged.select(*schemas.ARTICLE_COLUMNS, midnight(F.col("_first")).alias("inserted_at"))


def merge_into(
    target: DataFrame,
    updates: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    first_col: str,
    order_col: str,
) -> DataFrame:
    """Merge one batch of already-reduced ``updates`` into ``target``.

    Both frames hold keys, values, ``first_col`` (first-seen time) and ``order_col``
    (the load position of the values). A key present in both takes the values with
    the greater ``order_col`` and the lesser ``first_col``, so an older batch landing
    late neither overwrites newer values nor moves the first-seen time later, and
    applying a batch twice changes nothing. Keys are never removed.
    """
    key_cols = list(key_cols)
    t = target.select(
        *key_cols,
        F.struct(F.col(order_col).alias("o"), F.struct(*value_cols).alias("v")).alias("_t"),
        F.col(first_col).alias("_tf"),
    )
    u = updates.select(
        *key_cols,
        F.struct(F.col(order_col).alias("o"), F.struct(*value_cols).alias("v")).alias("_u"),
        F.col(first_col).alias("_uf"),
    )
    joined = t.join(u, on=key_cols, how="full_outer")
    winner = (
        F.when(F.col("_t").isNull(), F.col("_u"))
        .when(F.col("_u").isNull(), F.col("_t"))
        .when(F.col("_u").getField("o") >= F.col("_t").getField("o"), F.col("_u"))
        .otherwise(F.col("_t"))
    )
    return joined.select(
        *key_cols,
        *[winner.getField("v").getField(c).alias(c) for c in value_cols],
        F.least(F.col("_tf"), F.col("_uf")).alias(first_col),
        winner.getField("o").alias(order_col),
    )


def merge_changes(
    old: DataFrame, fresh: DataFrame, key: str | Sequence[str], stale: Column | None = None, first_col: str | None = None
) -> DataFrame:
    """Merge ``fresh`` rows into the table ``old`` by ``key`` (one column or several) and tell what became of each row.

    Returns (row, change): ``row`` is a struct of the columns of ``fresh``, ``change`` is
    inserted, updated, kept or removed. A key in both takes the fresh values, except that
    ``first_col`` keeps its old value; it counts as updated when any value differs, NULL
    equal to NULL. A key in ``old`` alone is kept, or removed where ``stale`` holds. Both tables
    are read more than once; where few keys are fresh, Spark sends those to the rows of ``old``
    instead of shuffling the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    row = F.struct(*fresh.columns)
    gone = F.lit(False) if stale is None else F.coalesce(stale, F.lit(False))
    again = fresh.select(*keys)
    absent = old.select(*keys, row.alias("row"), F.when(gone, "removed").otherwise("kept").alias("change")).join(again, on=keys, how="left_anti")
    matched = old.select(*keys, row.alias("_old")).join(again, on=keys, how="left_semi")
    pairs = fresh.select(*keys, row.alias("_new")).join(matched, on=keys, how="left")
    if first_col is not None:
        pairs = pairs.withColumn("_new", F.col("_new").withField(first_col, F.coalesce(F.col("_old")[first_col], F.col("_new")[first_col])))
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_old").eqNullSafe(F.col("_new")), "kept").otherwise("updated")
    return absent.select("row", "change").union(pairs.select(F.col("_new").alias("row"), change.alias("change")))


# The price table a backfill gives, stated in plain SQL over bar_feed (a test of
# backfill_bars): per (T, t_time) the last row in (load_date, seq) order, NaN as
# NULL, first load date as inserted_at.
PRICE_TABLE_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY "T", t_time ORDER BY load_date DESC, seq DESC) AS rn,
         min(load_date) OVER (PARTITION BY "T", t_time) AS first_load
  FROM bar_feed
)
SELECT "T", t_time,
       CASE WHEN isnan(v) THEN NULL ELSE v END AS v,
       CASE WHEN isnan(vw) THEN NULL ELSE vw END AS vw,
       CASE WHEN isnan(o) THEN NULL ELSE o END AS o,
       CASE WHEN isnan(c) THEN NULL ELSE c END AS c,
       CASE WHEN isnan(h) THEN NULL ELSE h END AS h,
       CASE WHEN isnan(l) THEN NULL ELSE l END AS l,
       n,
       CAST(first_load AS TIMESTAMP) AS inserted_at
FROM ranked
WHERE rn = 1
"""

# The news table the merge by title gives, in plain SQL over news_feed (a test of
# merge_news_first_seen).
NEWS_TABLE_SQL = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY title ORDER BY load_date DESC, batch DESC, seq DESC) AS rn,
         min(load_date) OVER (PARTITION BY title) AS first_load
  FROM news_feed
  WHERE title IS NOT NULL
)
SELECT title, url, time_published, authors, summary, banner_image, source,
       category_within_source, source_domain, topics, overall_sentiment_score,
       overall_sentiment_label, ticker_sentiment,
       CAST(first_load AS TIMESTAMP) AS inserted_at
FROM ranked
WHERE rn = 1
"""
