"""UTC time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_floor(ts: Column, seconds: int) -> Column:
    """``ts`` cut down to a whole multiple of ``seconds`` since the epoch."""
    secs = F.unix_micros(ts) / F.lit(1_000_000)
    return F.timestamp_seconds(F.floor(secs / seconds) * seconds)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")
