"""Shards of nearly equal size, by ranges whose borders come from a sample.

Documents are ordered by a hash of their text, so equal texts lie together. A sample in
which large documents are likelier gives borders between ranges of about equal work;
ranges that turn out overfull are sampled again and divided. Each range then numbers
its rows in a task of its own, and the sums of the ranges before it turn those numbers
into places in the whole order, where the shards are cut. Only keys and sizes are moved,
never texts.
"""

from __future__ import annotations

import json
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import materialize

SHARDS = 24
#: Bytes counted for every document besides its text.
ROW_BYTES = 8
#: Rows that one range holds at most, about; each range is numbered in one task.
RANGE_ROWS = 500_000
#: Sampled keys for each range to be made.
DRAWS = 32
#: Equal texts stay in one shard up to this share of its size; larger groups are divided.
WHOLE_GROUP = 0.05


def _constant(values: list, kind: str) -> Column:
    """A constant array, parsed once and not built from an expression per value."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _range_of(borders: list[tuple[int, int]]) -> Column:
    """Number of borders not above the row's key, by binary search."""
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    if not borders:
        return F.lit(0)
    known = _constant([{"text_hash": a, "row": b} for a, b in borders], "struct<text_hash:bigint,row:bigint>")
    key, n = F.struct("text_hash", "row"), len(borders)
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when((low + step <= n) & (F.get(known, low + step - 1) <= key), low + step).otherwise(low),
    )


def _borders(rows: DataFrame, total: int, count: int, ranges: int) -> list[tuple[int, int]]:
    """Keys that divide ``rows`` into about ``ranges`` ranges of equal work, which is
    half a row's share of all bytes and half its share of all rows."""
    work = F.col("size") / F.lit(2.0 * total) + F.lit(0.5 / count)
    chance = F.pmod(F.xxhash64("text_hash", "row"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    borders: list[tuple[int, int]] = []
    for _ in range(4):
        ranged = rows.select("text_hash", "row", work.alias("work"), _range_of(borders).alias("range"))
        full = {r[0]: r[1] for r in ranged.groupBy("range").agg(F.sum("work")).where(F.col("sum(work)") > 2 / ranges).collect()}
        if not full:
            break
        drawn = ranged.where(F.col("range").isin(list(full)) & (chance < F.col("work") * DRAWS * ranges))
        keys: dict[int, list[tuple[int, int]]] = {}
        for r in drawn.collect():
            keys.setdefault(r["range"], []).append((r["text_hash"], r["row"]))
        more = set()
        for number, own in keys.items():
            parts = math.ceil(full[number] * ranges)
            more |= {sorted(own)[len(own) * i // parts] for i in range(1, parts)}
        if more <= set(borders):
            break
        borders = sorted({*borders, *more})
    return borders


def _cuts(placed: DataFrame, total: int, count: int, shards: int, whole_group: float) -> list[int]:
    """The first row of each shard: where the middle of a row passes the next equal part
    of all bytes, moved to the edge of a small group of equal texts that lies across."""
    part = total / shards
    number = F.least(F.lit(shards - 1), F.floor((F.col("before") + F.col("size") / 2) / F.lit(part)))
    found = placed.groupBy(number.alias("shard")).agg(F.min_by(F.struct("place", "text_hash"), "place").alias("at")).collect()
    first = {r["shard"]: r["at"] for r in found}
    hashes = [at["text_hash"] for shard, at in first.items() if shard]
    groups = placed.where(F.col("text_hash").isin(hashes)).groupBy("text_hash").agg(
        F.min("place").alias("low"), F.max("place").alias("high"), F.sum("size").alias("size")
    )  # at most one group for each shard
    edges = {g["text_hash"]: g for g in groups.collect()} if hashes else {}
    cuts = [count] * shards
    for shard in reversed(range(shards)):
        if shard not in first:
            cuts[shard] = cuts[shard + 1] if shard + 1 < shards else count
            continue
        place, group = first[shard]["place"], edges.get(first[shard]["text_hash"])
        if shard and group and group["size"] <= whole_group * part:
            place = group["low"] if 2 * place <= group["low"] + group["high"] + 1 else group["high"] + 1
        cuts[shard] = place
    return [0, *cuts[1:]]


def shard_by_size(
    docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", whole_group: float = WHOLE_GROUP
) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    Returns the key, ``size`` (bytes of the text plus 8), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, without gaps from 0. A NULL text counts as
    empty. Repeated rows and keys are all placed; with fewer rows than shards some shards
    stay empty. Rows with equal texts stay in one shard if together they take no more than
    ``whole_group`` of a shard's bytes; a larger group goes on in the next shard where one is
    full. So shards differ by about one document or one such group.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(body) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-keys",
    )
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    total = total or 1
    borders = _borders(rows, total, max(count, 1), max(8 * shards, count // RANGE_ROWS))
    rows = rows.withColumn("range", _range_of(borders))
    sums = {r["range"]: r for r in rows.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    sizes, counts = ([sums[i][k] if i in sums else 0 for i in range(len(borders) + 1)] for k in ("size", "n"))
    bytes_before, rows_before = ([0, *accumulate(x)][:-1] for x in (sizes, counts))
    order = Window.partitionBy("range").orderBy("text_hash", "row")
    placed = materialize(
        rows.select(
            "key", "size", "text_crc32", "text_hash",
            (F.get(_constant(rows_before, "bigint"), F.col("range")) + F.row_number().over(order) - 1).alias("place"),
            (F.get(_constant(bytes_before, "bigint"), F.col("range"))
             + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"),
        ),
        "shard-places",
    )
    cuts = _cuts(placed, total, count, shards, whole_group)
    shard = sum(((F.col("place") >= F.lit(c)).cast("int") for c in cuts[1:]), F.lit(0))
    return placed.select(F.col("key").alias(key), "size", "text_crc32", shard.alias("shard"), "place").select(
        key, "size", "text_crc32", "shard", (F.col("place") - F.get(_constant(cuts, "bigint"), F.col("shard"))).alias("slot")
    )


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in ``folder``; shards are equal in bytes."""
    placed = shard_by_size(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
