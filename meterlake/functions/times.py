"""Date and time arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc``, ``timestamp_diff`` and ``unix_micros`` depend on the session time zone and give incorrect
results around DST transitions. These expressions use only dates and intervals, which are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    expr,
    floor,
    lit,
    make_dt_interval,
    trunc,
    when,
)

from meterlake.functions.numbers import as_column

DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MAX_EPOCH_MS = 253_402_300_799_999  # Last millisecond of year 9999


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return as_column(time).cast("date")


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(utc_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(utc_date(time), "month")


def day_of_week(time: Column | str) -> Column:
    """Return the day of the week as an index into ``DAY_NAMES`` (0 = Sunday, 6 = Saturday)."""
    return dayofweek(utc_date(time)) - 1


def interval(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end) * 1000).cast("long")


def epoch_millis(time: Column | str) -> Column:
    """Convert a timestamp to Unix epoch milliseconds, rounded down."""
    return millis_between(expr(_EPOCH), time)


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a timestamp, or null if outside the years 1970 to 9999."""
    return when(
        millis.between(0, _MAX_EPOCH_MS),
        expr(_EPOCH) + expr("INTERVAL 1 MILLISECOND") * millis,
    )


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp (start inclusive, end exclusive)."""
    return floor((as_column(time) - expr(_MIN_TIMESTAMP)).cast("long") / seconds)
