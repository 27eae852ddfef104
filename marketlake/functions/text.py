"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value that is empty or made only of characters with the Unicode White_Space
# property (space, tab, no-break space, ideographic space, line separators, ...).
BLANK_PATTERN = r"^\p{IsWhite_Space}*$"


def is_blank(c: Column) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return c.rlike(BLANK_PATTERN)


def blank_to_null(c: Column) -> Column:
    """NULL for blank text; every other value is kept byte for byte (no trimming)."""
    return F.when(~is_blank(c), c)


def nullify_blanks(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column (or to ``columns``).

    Non-string columns are untouched and the column order is kept.
    """
    wanted = None if columns is None else set(columns)
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and (wanted is None or field.name in wanted):
            exprs.append(blank_to_null(F.col(field.name)).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def split_part_trimmed(c: Column, delimiter: str, part: int) -> Column:
    """Part ``part`` (1-based) of ``c`` split on ``delimiter``, trimmed of spaces.

    A missing part gives ``''`` and NULL stays NULL.
    """
    return F.trim(F.split_part(c, F.lit(delimiter), F.lit(part)))
