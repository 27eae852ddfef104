"""URL filters by dated lists: was a page's host blocked on the day it was fetched?

Block lists change. Judging old captures by today's list drops pages that were fine when
fetched and keeps others that weren't. So each entry's dated changes become intervals in
which it held, and every capture is judged by the entries of its own day. The most
specific one decides: ``blog.example.com`` before ``example.com`` before ``com``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def validity(changes: DataFrame) -> DataFrame:
    """Intervals [since, until) in which an entry held, from its ``changes`` (entry, day,
    verdict: ``block``, ``allow`` or ``remove``). ``until`` is NULL for the last one. Of
    several changes on one day the first of allow, block and remove counts. Changes
    without an entry or a day are left out."""
    dated = changes.where("entry IS NOT NULL AND day IS NOT NULL").groupBy(F.lower("entry").alias("entry"), "day").agg(F.min("verdict").alias("verdict"))
    following = F.lead("day").over(Window.partitionBy("entry").orderBy("day"))
    return dated.select("entry", "verdict", F.col("day").alias("since"), following.alias("until")).where("verdict IN ('allow', 'block')")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, day) with host, the deciding entry and its verdict, and
    ``blocked``. Captures without a host or a day, or that no entry covers, aren't blocked.

    Each host is looked up once a day however many of its pages were fetched, so a host
    with a large share of all pages costs the join no more than others.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", HOST, 1), F.lit("")))
    pages = captures.select("page_id", "url", "day", host.alias("host"))
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = pages.where("host IS NOT NULL AND day IS NOT NULL").select("host", "day").distinct()
    asked = hosts.select("host", "day", F.explode(names).alias("entry"))
    held = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    found = asked.join(validity(changes), "entry").where(held).groupBy("host", "day").agg(
        F.max_by(F.struct("entry", "verdict"), F.length("entry")).alias("by")
    )
    return pages.join(found, ["host", "day"], "left").select(
        "page_id", "url", "day", "host", "by.entry", "by.verdict", F.coalesce(F.col("by.verdict") == "block", F.lit(False)).alias("blocked")
    )
