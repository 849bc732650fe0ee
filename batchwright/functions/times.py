"""UTC date and duration arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels, in epoch microseconds, for intervals with an unbounded start or end.
MIN_TIME_SENTINEL = -(2**62)
MAX_TIME_SENTINEL = 2**62


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from `start` to a later `end`."""
    return _floor_divide(micros_between(start, end), to_micros(timedelta(days=1)))


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket that contains `timestamp`."""
    return _floor_divide(F.unix_micros(timestamp), to_micros(bucket_size))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
