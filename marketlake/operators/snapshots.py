"""The six dimensions as they stood on many dates, in one plan.

A dimension on date D holds every key first seen on or before D, with the values
of the key's last version up to D, and the id the key has always had (ids never
change once given). So instead of one refresh per date, each key's daily versions
(the tuple that won the upsert of each load date) are computed once; a version is
valid from its load date until the key's next version, and each export date picks
the version valid on it.

The export dates are one row per distinct date, bounded by the number of calendar
days of the history, so they are numbered and broadcast; the output holds exactly one
row per exported dimension row. Keys have at most one version per day,
so the per-key window that finds the next version is bounded by days as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import hhmm_to_micros
from marketlake.operators import dimensions as dims
from marketlake.operators.days import next_listed_day
from marketlake.operators.merge import first_copy_positions, latest_per_key


def _daily_winners(
    rows: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str], position_cols: Sequence[str]
) -> DataFrame:
    """Per key and load date, the tuple whose first copy comes last that day."""
    tuples = first_copy_positions(rows, list(key_cols) + list(value_cols), "load_date", position_cols)
    return latest_per_key(tuples, list(key_cols) + ["load_date"], ["_pos"], value_cols)


def valid_on(versions: DataFrame, key_cols: Sequence[str], dates: DataFrame) -> DataFrame:
    """Each version of ``versions`` (keys, ``load_date``, values) once for every
    date of ``dates`` (one column ``snapshot_date``) on which it is the key's
    latest version.

    ``load_date`` stays that of the version. A version is first exported on the first date on or after its load date, and last
    before the key's next version is; what lies between are numbers of export dates.
    """
    listed = dates.select(F.col("snapshot_date").alias("day"))
    starts = next_listed_day(versions.select(F.col("load_date").alias("day")).distinct(), listed)
    numbers = next_listed_day(listed, listed).select(F.col("day").alias("snapshot_date"), "day_no")
    spans = versions.join(F.broadcast(starts.withColumnRenamed("day", "load_date")), "load_date")
    following = F.lead("day_no").over(Window.partitionBy(*key_cols).orderBy("load_date"))
    spans = spans.withColumn("_until", F.coalesce(following - 1, "last_no")).where("_until >= day_no")
    exported = spans.withColumn("day_no", F.explode(F.sequence("day_no", "_until")))
    return exported.join(F.broadcast(numbers), "day_no").drop("day_no", "last_no", "_until")


#: Per dimension its natural key, and its other columns in the order they are stored.
NATURAL_KEYS = {
    "fama_classification": ["fama_industry"],
    "industry": ["industry_name"],
    "region": ["region_name"],
    "sic_classification": ["sic_code"],
    "exchange": ["exchange_name"],
    "company": ["ticker", "cik"],
}
ATTRIBUTES = {
    "fama_classification": ["fama_sector"],
    "industry": ["sector_name"],
    "region": ["market_type", "local_open", "local_close"],
    "sic_classification": ["fama_id", "sic_industry", "sic_sector"],
    "exchange": ["region_id"],
    "company": dims.COMPANY_VALUE_COLUMNS,
}


def dimension_versions(listings: DataFrame, markets: DataFrame, final: dims.Dimensions) -> dict[str, DataFrame]:
    """Per warehouse table the daily versions of its keys: natural key, attributes and
    ``load_date``. ``final`` are the dimensions built from all these feed rows."""
    industry = _daily_winners(dims.industry_pairs(listings), ["industry_name"], ["sector_name"], ["batch", "seq"])
    region = _daily_winners(
        dims.region_tuples(markets), ["region_name"], ["market_type", "local_open", "local_close"], ["seq"]
    )
    for column in ("local_open", "local_close"):
        region = region.withColumn(column, hhmm_to_micros(F.col(column)))
    rows = dims.company_rows(listings, final.exchange, final.industry, final.sic)
    return {
        "fama_classification": final.fama.withColumnRenamed("first_seen", "load_date"),
        "industry": industry,
        "region": region,
        "sic_classification": latest_per_key(
            dims.sic_tuples(listings, final.fama), ["sic_code", "load_date"], ["_first"], ATTRIBUTES["sic_classification"]
        ),
        "exchange": dims.exchange_parts(markets, final.region)
        .groupBy("exchange_name", "load_date")
        .agg(F.max_by(F.col("region_id"), F.struct("seq", "part_pos")).alias("region_id")),
        "company": _daily_winners(rows, ["ticker", "cik"], dims.COMPANY_VALUE_COLUMNS, ["batch", "seq"]),
    }


def snapshots(
    listings: DataFrame, markets: DataFrame, final: dims.Dimensions, dates: DataFrame, columns: dict[str, list[str]]
) -> dict[str, DataFrame]:
    """Each dimension on every date of ``dates`` (column ``snapshot_date``).

    ``final`` are the dimensions built from all feed rows up to the last export
    date; they give the ids and the first-seen dates. Returns warehouse table name
    -> rows with the ``columns`` of that table and ``snapshot_date``.
    """
    out: dict[str, DataFrame] = {}
    for table, versions in dimension_versions(listings, markets, final).items():
        keys = NATURAL_KEYS[table]
        rows = valid_on(versions, keys, dates)
        own_id = columns[table][0]
        if own_id not in rows.columns:
            rows = rows.join(final.tables()[table].select(*keys, own_id), keys)
        out[table] = rows.select(*columns[table], "snapshot_date")
    return out


def snapshots_as_text(listings: DataFrame, markets: DataFrame, final: dims.Dimensions, dates: DataFrame) -> DataFrame:
    """All six dimensions on every date of ``dates``, in one table that needs no ids.

    Returns table_name, load_date (the export date), ``key`` and ``attributes`` (lists of
    text, ids of other dimensions replaced by the names they stand for) and
    ``valid_from``, the last load date until then that added the row or changed it.
    """
    names = {
        "fama_id": final.fama.select("fama_id", "fama_industry"),
        "region_id": final.region.select("region_id", "region_name"),
        "exchange_id": final.exchange.select("exchange_id", "exchange_name"),
        "industry_id": final.industry.select("industry_id", "industry_name"),
    }
    parts = []
    for table, versions in dimension_versions(listings, markets, final).items():
        shown = []
        for column in ATTRIBUTES[table]:
            if column in names:
                versions = versions.join(names[column], column, "left")
            shown.append(names[column].columns[1] if column in names else column)
        parts.append(
            versions.select(
                F.lit(table).alias("table_name"),
                F.array(*NATURAL_KEYS[table]).alias("key"),
                F.array(*[F.col(c).cast("string") for c in shown]).alias("attributes"),
                "load_date",
            )
        )
    keys = ["table_name", "key"]
    before = F.lag("attributes").over(Window.partitionBy(*keys).orderBy("load_date"))
    versions = reduce(DataFrame.unionAll, parts).withColumn("_same", before.eqNullSafe(F.col("attributes")))
    rows = valid_on(versions.where("NOT _same"), keys, dates)
    return rows.select("table_name", F.col("snapshot_date").alias("load_date"), "key", "attributes", F.col("load_date").alias("valid_from"))
