"""Column functions for wall-clock timestamps.

Timestamps hold local wall-clock time and are read in a UTC session, so the
date, weekday and time of day of a value are those of the site's own clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day_us(ts: str | Column) -> Column:
    """Microseconds since local midnight, fractions of a second kept."""
    return F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY))


def slot_time_us(text: str | Column) -> Column:
    """Schedule slot text 'HH:MM:SS' with an optional fraction, as microseconds since midnight."""
    parts = F.split(F.trim(_c(text)), ":")
    hours = parts.getItem(0).cast("bigint")
    minutes = parts.getItem(1).cast("bigint")
    seconds = parts.getItem(2).cast("decimal(12,6)")
    return (
        hours * F.lit(3600 * MICROS_PER_SECOND)
        + minutes * F.lit(60 * MICROS_PER_SECOND)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")
    )


def day_type(ts: str | Column) -> Column:
    """'Week' for Monday to Friday, 'WeekEnd' for Saturday and Sunday."""
    return F.when(F.weekday(_c(ts)) < 5, F.lit("Week")).otherwise(F.lit("WeekEnd"))


def cut_seconds(ts: str | Column) -> Column:
    """Drop fractions of a second (cut, not rounded)."""
    return F.date_trunc("second", _c(ts))


def ts_text(ts: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', fractions cut."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")


def epoch_ms(ts: str | Column) -> Column:
    """Milliseconds since 1970-01-01 reading the wall-clock value as UTC, fractions floored."""
    return F.unix_millis(_c(ts))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(float(MICROS_PER_SECOND))


def plus_seconds(ts: str | Column, seconds: int | float | Column) -> Column:
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_c(ts)) + (secs * F.lit(MICROS_PER_SECOND).cast("bigint")).cast("bigint"))


def time_bucket(ts: str | Column, width_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ts (buckets aligned to the epoch)."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(width_seconds * MICROS_PER_SECOND)).cast("bigint")
