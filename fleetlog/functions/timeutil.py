"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """UTC timestamp from epoch seconds with a fraction, rounded to the microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("bigint"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def floor_to(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a whole multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("bigint") * F.lit(step))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a (possibly per-row) number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + (seconds * F.lit(1_000_000)).cast("bigint"))
