"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MICROS_PER_SECOND = 1_000_000

# Publication times look like 20250102T093000 (yyyyMMdd'T'HHmmss).
PUBLISHED_PATTERN = r"^[0-9]{8}T[0-9]{6}\z"


def hhmm_to_micros(c: Column) -> Column:
    """Local time of day ``H:MM``, ``HH:MM`` or ``HH:MM:SS`` as microseconds after
    midnight; NULL for NULL or text that is not such a time."""
    parts = F.split(c, ":")
    n = F.size(parts)
    h = F.get(parts, 0).try_cast("int")
    m = F.get(parts, 1).try_cast("int")
    s = F.when(n == 3, F.get(parts, 2).try_cast("int")).otherwise(F.lit(0))
    valid = (
        n.isin(2, 3)
        & h.between(0, 23)
        & m.between(0, 59)
        & s.between(0, 59)
    )
    seconds = (h.cast("long") * 3600 + m * 60 + s).cast("long")
    return F.when(valid, seconds * F.lit(MICROS_PER_SECOND))


def micros_to_hms(c: Column) -> Column:
    """Microseconds after midnight as ``HH:mm:ss`` from whole seconds."""
    secs = F.floor(c / F.lit(MICROS_PER_SECOND)).cast("long")
    return F.when(
        c.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(secs / 3600).cast("int"),
            F.pmod(F.floor(secs / 60), F.lit(60)).cast("int"),
            F.pmod(secs, F.lit(60)).cast("int"),
        ),
    )


def parse_published(c: Column) -> Column:
    """``yyyyMMdd'T'HHmmss`` text as a timestamp without time zone; NULL when the
    text is not exactly a valid date-time of that shape."""
    ok = c.rlike(PUBLISHED_PATTERN)
    sec = F.substring(c, 14, 2).cast("int")
    ts = F.try_make_timestamp_ntz(
        F.substring(c, 1, 4).cast("int"),
        F.substring(c, 5, 2).cast("int"),
        F.substring(c, 7, 2).cast("int"),
        F.substring(c, 10, 2).cast("int"),
        F.substring(c, 12, 2).cast("int"),
        sec.cast("decimal(16,6)"),
    )
    return F.when(ok & (sec < 60), ts)


def epoch_ms_to_utc_date(c: Column) -> Column:
    """Calendar date (UTC) of epoch milliseconds, by integer arithmetic only."""
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))


def midnight(d: Column) -> Column:
    """Midnight of a date as a timestamp without time zone."""
    return d.cast("timestamp_ntz")


def epoch_ms_to_ntz(c: Column) -> Column:
    """UTC time of epoch milliseconds as a timestamp without time zone."""
    seconds = (c.cast("decimal(18,0)") / F.lit(1000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
