"""Deterministic text ids over several columns.

``stable_id`` is an MD5 over an unambiguous text encoding of the values: each value
is written as text with backslash and ``|`` escaped, NULL becomes ``\\N``, and the
parts are joined with ``|``. Equal tuples (NULL equal to NULL) give equal ids and,
because the encoding can be decoded again, different tuples give different text.
Doubles are written with Java's shortest round-trip notation (``1.0E-4``), which is
also injective.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
SEPARATOR = "|"


def text_of_double(c: Column) -> Column:
    """Exact text of a double (round-trips to an equal value; -0.0 is written as 0.0)."""
    return (c + F.lit(0.0)).cast("string")


def _escaped(c: Column) -> Column:
    text = F.replace(F.replace(c.cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.coalesce(text, F.lit(NULL_MARKER))


def stable_id(*cols: Column) -> Column:
    """32-character hex id of the tuple ``cols``."""
    return F.md5(F.concat_ws(SEPARATOR, *[_escaped(c) for c in cols]))


def bucket_of(buckets: int, *cols: Column) -> Column:
    """Bucket in ``[0, buckets)`` spread evenly by a hash of ``cols``.

    Used to split a large group (for example all keys first seen on one day) into
    many tasks while keeping a fixed, reproducible order of buckets.
    """
    head = F.conv(F.substring(stable_id(*cols), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")
