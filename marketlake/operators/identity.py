"""Stable integer ids for natural keys (a generated identity column).

Ids are unique and positive, and a key first seen on a later date always gets a
greater id than every key first seen earlier. Keys that already have an id keep it;
new keys are numbered after the greatest existing id.

Order of new keys: first-seen date, then a hash bucket of the key, then the key
itself. The bucket splits the keys of one day (the first load holds almost all of
them) over many tasks; see :mod:`marketlake.operators.positions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.keys import bucket_of
from marketlake.operators.positions import positions

DEFAULT_BUCKETS = 64


def assign_identity(
    keys: DataFrame,
    key_cols: Sequence[str],
    first_seen_col: str,
    id_col: str,
    existing: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return ``keys`` (one row per key, non-NULL keys) with ``id_col`` added.

    ``existing`` holds ``key_cols`` and ``id_col`` of keys numbered earlier; those
    keys keep their ids. Other keys get ids above the greatest existing one.
    """
    key_cols = list(key_cols)
    base = 0
    if existing is not None:
        known = existing.select(*key_cols, id_col)
        top = known.agg(F.max(id_col)).first()[0]
        base = int(top or 0)
        old = keys.join(known, on=key_cols, how="inner")
        fresh = keys.join(known.select(*key_cols), on=key_cols, how="left_anti")
    else:
        old = None
        fresh = keys
    bucketed = fresh.withColumn("_id_bucket", bucket_of(buckets, *[F.col(c) for c in key_cols]))
    numbered = positions(
        bucketed,
        group_cols=[],
        block_cols=[first_seen_col, "_id_bucket"],
        order_cols=key_cols,
        out_col=id_col,
    )
    numbered = numbered.withColumn(id_col, F.col(id_col) + F.lit(base)).drop("_id_bucket")
    columns = keys.columns + [id_col]
    numbered = numbered.select(*columns)
    if old is None:
        return numbered
    return old.select(*columns).unionByName(numbered)
