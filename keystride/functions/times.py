"""Time arithmetic in UTC microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, unix_micros

from keystride.functions.numbers import exact_sum, floor_div

HOURS_PER_WEEK = 168
# 1970-01-01 was a Thursday, 72 hours into its week.
_WEEK_HOUR_OF_EPOCH = 72


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return micros_between(start, end) / 1e6


def total_seconds(microseconds: Column) -> Column:
    """Aggregate function: sum microseconds and convert to seconds. The sum is exact, so row order cannot affect it."""
    return exact_sum(microseconds).cast("double") / 1e6


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-duration period containing a timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def week_hour(timestamp: Column | str) -> Column:
    """Return the hour of the week in UTC, from 0 (Monday 00:00) to 167."""
    epoch_hours = period_number(timestamp, timedelta(hours=1))
    return pmod(epoch_hours + _WEEK_HOUR_OF_EPOCH, lit(HOURS_PER_WEEK)).cast("int")
