"""Arithmetic on epoch times stored as 64-bit integers.

Device clocks can report arbitrary values, so these expressions handle times before 1970, do not
fail on overflow and never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# The first and last second of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    value = column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def saturating_add(time: Column | str, delta: int) -> Column:
    """Return ``time + delta``, clamped to the 64-bit range."""
    time = column(time)
    if delta >= 0:
        return F.when(time > LONG_MAX - delta, LONG_MAX).otherwise(time + delta)
    return F.when(time < LONG_MIN - delta, LONG_MIN).otherwise(time + delta)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start``, clamped to the 64-bit range, or null if either is null."""
    start, end = column(start), column(end)
    overflow = F.when(end > start, LONG_MAX).when(end < start, LONG_MIN)
    return F.coalesce(F.try_subtract(end, start), overflow)


def to_seconds(millis: Column | str) -> Column:
    return floor_div(millis, 1000)


def to_millis(seconds: Column | str) -> Column:
    """Convert seconds to milliseconds, returning null on 64-bit overflow."""
    return F.try_multiply(column(seconds), F.lit(1000))


def utc_day(seconds: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).try_cast("int"))


def utc_hour_of_day(seconds: Column | str) -> Column:
    return F.pmod(floor_div(seconds, SECONDS_PER_HOUR), F.lit(24))


def instant(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = column(seconds)
    return F.timestamp_seconds(
        F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def format_local_time(seconds: Column | str, zone: str = "UTC") -> Column:
    """Format epoch seconds as local time in ``zone``, e.g. ``2024-03-11 09:25:00``."""
    seconds = column(seconds)
    max_seconds = LONG_MAX // 1_000_000 - SECONDS_PER_DAY
    valid_seconds = F.when(seconds.between(-max_seconds, max_seconds), seconds)
    utc_time = F.timestamp_add("SECOND", valid_seconds, _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time).cast("string")


def local_time_to_epoch(local_time: Column, zone: str = "UTC") -> Column:
    """Convert a ``timestamp_ntz``, interpreted as local time in ``zone``, to epoch seconds."""
    return (F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time) - _epoch()).cast(
        "long"
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
