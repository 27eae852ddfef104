"""The same company in listing records under changed or missing names, tickers and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import nullify_blanks
from marketlake.operators.graphs import connected_components
from marketlake.sources.tables import materialize

KNOWN_BY = ["name", "ticker", "cik", "cusip"]


def _same_value(nodes: DataFrame, column: str) -> DataFrame:
    """Every node with the least node that has the same value: one edge each, not all pairs."""
    least = nodes.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return nodes.join(least, column).select(F.col("id").alias("a"), "b")


def _same_beginning(nodes: DataFrame) -> DataFrame:
    """Nodes of one ticker of which one's name begins with the other's, ignoring case and
    white space.

    Each name is linked with the shortest one that it begins with. All names in a chain of
    beginnings share that one, so no further pair is needed to connect them.
    """
    plain = F.regexp_replace(F.lower("name"), r"\p{IsWhite_Space}+", "")
    names = nodes.select("ticker", plain.alias("plain"), "id").where("ticker IS NOT NULL AND plain IS NOT NULL")
    names = names.groupBy("ticker", "plain").agg(F.min("id").alias("least"), F.collect_set("id").alias("ids"))
    lengths = F.explode(F.sequence(F.lit(1), F.length("plain")))
    begins = names.select("ticker", F.col("plain").alias("whole"), "ids", lengths.alias("n"))
    begins = begins.select("ticker", "whole", "ids", F.xxhash64(F.substr("whole", F.lit(1), F.col("n"))).alias("hash"))
    known = names.select("ticker", "plain", "least", F.xxhash64("plain").alias("hash"))
    found = begins.join(known, ["ticker", "hash"]).where(F.startswith("whole", "plain"))
    shortest = found.groupBy("ticker", "whole").agg(F.min_by("least", F.length("plain")).alias("b"), F.first("ids").alias("ids"))
    return shortest.select(F.explode("ids").alias("a"), "b")


def company_identities(listings: DataFrame) -> DataFrame:
    """One row per company with everything it was known by: names, tickers, ciks, cusips
    (sorted lists), records, first_seen and last_seen.

    Two records belong together if they share a cik or a cusip, or share a ticker while one
    name begins with the other, and so do all that a chain of such records connects. Blank
    text counts as NULL, and NULL matches nothing. Records without ticker, cik and cusip are
    left out. ``listings``: load_date, batch, seq, name, ticker, cik, cusip.
    """
    rows = nullify_blanks(listings.select("load_date", "batch", "seq", *KNOWN_BY)).where("coalesce(ticker, cik, cusip) IS NOT NULL").distinct()
    nodes = rows.groupBy(*KNOWN_BY).agg(F.count("*").alias("records"), F.min("load_date").alias("first_seen"), F.max("load_date").alias("last_seen"))
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()), "identities")
    edges = _same_value(nodes, "cik").union(_same_value(nodes, "cusip")).union(_same_beginning(nodes))
    grouped = nodes.join(connected_components(edges), "id", "left").groupBy(F.coalesce("component", "id").alias("company"))
    known_by = [F.array_sort(F.collect_set(c)).alias(f"{c}s") for c in KNOWN_BY]
    return grouped.agg(*known_by, F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("company")
