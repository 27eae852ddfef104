"""Data-quality checks of the warehouse tables and quarantine of unloadable rows.

Each check is one aggregation per table: Spark scans a table once for all of its
checked columns and returns a few rows per column, never the data itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import parse_published


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _by_table(checks: Iterable[tuple]) -> dict[str, list[tuple]]:
    grouped: dict[str, list[tuple]] = {}
    for check in checks:
        grouped.setdefault(check[0], []).append(check)
    return grouped


def check_not_null(tables: Mapping[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per (table, column): the NULL count and whether it is zero."""
    frames = []
    for table, checks in _by_table(columns).items():
        counts = tables[table].agg(
            *[F.count_if(F.col(col).isNull()).alias(f"_c{i}") for i, (_, col) in enumerate(checks)]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(col).alias("column_name"),
                                F.col(f"_c{i}").cast("long").alias("null_count"),
                            )
                            for i, (_, col) in enumerate(checks)
                        ]
                    )
                ).alias("_r")
            ).select("_r.*")
        )
    return _union(frames).withColumn("passed", F.col("null_count") == 0)


def check_unique(tables: Mapping[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per checked column and repeated non-NULL value, with its count."""
    frames = []
    for table, col in columns:
        frames.append(
            tables[table]
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                "value",
                F.col("occurrences").cast("long").alias("occurrences"),
            )
        )
    return _union(frames)


def check_max_length(tables: Mapping[str, DataFrame], widths: Iterable[tuple[str, str, int]]) -> DataFrame:
    """One row per (table, column, width): values longer than the width, counted in
    characters (code points). NULL never violates."""
    frames = []
    for table, checks in _by_table(widths).items():
        counts = tables[table].agg(
            *[F.count_if(F.length(F.col(col)) > F.lit(n)).alias(f"_c{i}") for i, (_, col, n) in enumerate(checks)]
        )
        frames.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(col).alias("column_name"),
                                F.lit(n).cast("int").alias("max_length"),
                                F.col(f"_c{i}").cast("long").alias("violations"),
                            )
                            for i, (_, col, n) in enumerate(checks)
                        ]
                    )
                ).alias("_r")
            ).select("_r.*")
        )
    return _union(frames)


def quarantine_news(news_rows: DataFrame) -> DataFrame:
    """News rows the load cannot key (NULL title) or parse (bad publication time)."""
    null_title = news_rows.where(F.col("title").isNull()).select(
        "load_date", "batch", "seq", F.lit("null_title").alias("reason"), F.lit(None).cast("string").alias("value")
    )
    bad_time = news_rows.where(parse_published(F.col("time_published")).isNull()).select(
        "load_date", "batch", "seq", F.lit("bad_time").alias("reason"), F.col("time_published").alias("value")
    )
    return null_title.unionByName(bad_time).select(F.lit("news_feed").alias("table_name"), "*")


def quarantine_bars(bar_rows: DataFrame) -> DataFrame:
    """Bar rows without a key (NULL ticker or time)."""
    return bar_rows.where(F.col("T").isNull() | F.col("t_time").isNull()).select(
        F.lit("bar_feed").alias("table_name"),
        "load_date",
        F.lit(None).cast("int").alias("batch"),
        "seq",
        F.lit("null_key").alias("reason"),
        F.lit(None).cast("string").alias("value"),
    )


def quarantine_bad_rows(bar_rows: DataFrame, news_rows: DataFrame) -> DataFrame:
    """One row per (feed row, reason); copies of a row are reported once."""
    return quarantine_news(news_rows).unionByName(quarantine_bars(bar_rows)).distinct()


# Quarantined feed rows in plain SQL over bar_feed and news_feed (a test of
# quarantine_bad_rows).
QUARANTINE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'news_feed' AS table_name, load_date, batch, seq, 'null_title' AS reason,
         CAST(NULL AS VARCHAR) AS value
  FROM news_feed WHERE title IS NULL
  UNION ALL
  SELECT 'news_feed', load_date, batch, seq, 'bad_time', time_published
  FROM news_feed
  WHERE NOT coalesce(regexp_full_match(time_published, '[0-9]{8}T[0-9]{6}'), false)
     OR try_strptime(time_published, '%Y%m%dT%H%M%S') IS NULL
  UNION ALL
  SELECT 'bar_feed', load_date, CAST(NULL AS INTEGER), seq, 'null_key', CAST(NULL AS VARCHAR)
  FROM bar_feed WHERE "T" IS NULL OR t_time IS NULL
)
"""
