"""What every landed day changed in the warehouse tables.

Merging the days one after the other and comparing each table before and after gives, per
key, a chain of versions: the row that won each day on which the key came. All days'
winners are found in one aggregation, and each is compared with the key's version before
it. A key has one version a day at most, so no chain is longer than the history has days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.text import blank_to_null
from marketlake.operators import dimensions as dims
from marketlake.operators.merge import latest_per_key, nan_to_null
from marketlake.operators.snapshots import ATTRIBUTES, NATURAL_KEYS, dimension_versions

ARTICLE_VALUES = [c for c in schemas.ARTICLE_COLUMNS if c != "title"]


def daily_bars(bars: DataFrame) -> DataFrame:
    """Per load date and (T, t_time) the last delivered bar, NaN as NULL; bars without
    either key are set aside."""
    clean = bars.where("T IS NOT NULL AND t_time IS NOT NULL")
    clean = clean.withColumns({f.name: nan_to_null(F.col(f.name)) for f in schemas.BAR_FIELDS if f.dataType.typeName() == "double"})
    return latest_per_key(clean, ["load_date", "T", "t_time"], ["seq"], ["seq", *schemas.BAR_VALUE_COLUMNS])


def daily_articles(news: DataFrame) -> DataFrame:
    """Per load date and title the last delivered article; those without a title are set aside."""
    return latest_per_key(news.where("title IS NOT NULL"), ["load_date", "title"], ["batch", "seq"], ["batch", "seq", *ARTICLE_VALUES])


def _changes(table: str, winners: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    days = Window.partitionBy(*keys).orderBy("load_date")
    compared = winners.select(
        "load_date", F.row_number().over(days).alias("version"), F.lag(F.struct(*values)).over(days).eqNullSafe(F.struct(*values)).alias("same")
    )
    counts = {"inserted": F.col("version") == 1, "updated": (F.col("version") > 1) & ~F.col("same"), "unchanged": (F.col("version") > 1) & F.col("same")}
    return compared.groupBy("load_date", F.lit(table).alias("table_name")).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])


def change_log(
    days: DataFrame, listings: DataFrame, markets: DataFrame, bars: DataFrame, news: DataFrame, final: dims.Dimensions
) -> DataFrame:
    """Per load date of ``days`` and warehouse table how many keys were inserted, updated
    and left unchanged, and how many the table held afterwards.

    ``bars`` and ``news`` are the days' winners (:func:`daily_bars`, :func:`daily_articles`),
    ``final`` the dimensions built from all listings and markets. A table to which a day
    brought nothing has a row of zeros and its size.
    """
    winners = dimension_versions(listings, markets, final)
    fama = listings.select("load_date", blank_to_null(F.col("famaIndustry")).alias("fama_industry"), F.lit(None).cast("string").alias("fama_sector"))
    winners["fama_classification"] = fama.where("fama_industry IS NOT NULL").distinct()
    parts = [_changes(t, rows, NATURAL_KEYS[t], ATTRIBUTES[t]) for t, rows in winners.items()]
    parts += [_changes("news", news, ["title"], ARTICLE_VALUES), _changes("ohlc", bars, ["T", "t_time"], schemas.BAR_VALUE_COLUMNS)]
    tables = F.explode(F.array(*map(F.lit, [*winners, "news", "ohlc"])))
    every = days.select("load_date").distinct().withColumn("table_name", tables)
    log = every.join(reduce(DataFrame.unionByName, parts), ["load_date", "table_name"], "left").na.fill(0)
    so_far = Window.partitionBy("table_name").orderBy("load_date")
    return log.select("load_date", "table_name", "inserted", "updated", "unchanged", F.sum("inserted").over(so_far).alias("total_rows"))
