"""Record cleaning and slicing of the landed feeds.

The cleaning order matters and follows the refresh: blanks become NULL first, then
repeated records collapse, then records without keys are set aside.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.text import nullify_blanks
from marketlake.functions.times import MS_PER_DAY
from marketlake.operators.positions import positions


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every blank string (empty or only Unicode white space) becomes NULL."""
    return nullify_blanks(df)


def distinct_records(
    df: DataFrame,
    data_cols: Sequence[str] = tuple(schemas.LISTING_DATA_COLUMNS),
    position_cols: Sequence[str] = ("load_date", "batch", "seq"),
) -> DataFrame:
    """One row per distinct record over ``data_cols`` (NULL equal to NULL), with
    the position of its first copy as ``first_<col>`` columns."""
    firsts = df.groupBy(*data_cols).agg(F.min(F.struct(*position_cols)).alias("_first"))
    return firsts.select(
        *data_cols, *[F.col("_first").getField(c).alias(f"first_{c}") for c in position_cols]
    )


def drop_empty_records(df: DataFrame, data_cols: Sequence[str] = tuple(schemas.LISTING_DATA_COLUMNS)) -> DataFrame:
    """Drop rows NULL in every one of ``data_cols``."""
    return df.na.drop(how="all", subset=list(data_cols))


def require_keys(df: DataFrame, keys: Sequence[str] = ("cik", "ticker")) -> DataFrame:
    """Keep rows whose ``keys`` are all present."""
    return df.na.drop(how="any", subset=list(keys))


def listing_company_fields(listings: DataFrame) -> DataFrame:
    """The listing fields the company model needs, under the model's names."""
    return listings.select(
        "load_date",
        "batch",
        "seq",
        F.col("name").alias("company_name"),
        "ticker",
        "cik",
        "cusip",
        F.col("exchange").alias("exchange_name"),
        F.col("isDelisted").alias("isdelisted"),
        F.col("industry").alias("industry_name"),
        "location",
        "currency",
        "category",
        F.col("sic").alias("sic_code"),
    )


def previous_day_slice(bars: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Bars of trading day ``run_date - 1`` (UTC day of ``t_time``), whenever they
    were delivered. The day is turned into a millisecond range on ``t_time`` so the
    predicate reaches the Parquet reader as a plain range filter."""
    day = dt.date.fromisoformat(str(run_date)) - dt.timedelta(days=1)
    start = (day - dt.date(1970, 1, 1)).days * MS_PER_DAY
    cond = (F.col("t_time") >= F.lit(start)) & (F.col("t_time") < F.lit(start + MS_PER_DAY))
    return bars.where(cond)


def union_batches(news: DataFrame, block_rows: int = 1 << 16) -> DataFrame:
    """A day's request batches concatenated in batch order, numbered 1.. per day.

    Positions are gap-free per load date; one day can hold a large share of the
    rows, so the numbering is spread over blocks of ``block_rows`` sequence numbers
    (see :mod:`marketlake.operators.positions`).
    """
    blocked = news.select("load_date", "batch", "seq", "title", "url").withColumn(
        "_blk", F.floor(F.col("seq") / F.lit(block_rows)).cast("long")
    )
    numbered = positions(
        blocked,
        group_cols=["load_date"],
        block_cols=["batch", "_blk"],
        order_cols=["seq"],
        out_col="pos",
    )
    return numbered.select("load_date", "pos", "batch", "seq", "title", "url")


# Bars of trading day D - 1 (here D = 2025-06-03) by integer day arithmetic on the
# epoch milliseconds, in plain SQL over bar_feed (a test of previous_day_slice).
PREVIOUS_DAY_BARS_SQL = """
SELECT load_date, seq, "T", v, vw, o, c, h, l, t_time, n
FROM bar_feed
WHERE CAST(floor(t_time / 86400000) AS BIGINT) = (DATE '2025-06-02' - DATE '1970-01-01')
"""

# Each day's news batches concatenated in (batch, seq) order, in plain SQL over
# news_feed (a test of union_batches).
UNION_BATCHES_SQL = """
SELECT load_date,
       row_number() OVER (PARTITION BY load_date ORDER BY batch, seq) AS pos,
       batch, seq, title, url
FROM news_feed
"""
