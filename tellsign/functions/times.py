"""Wall-clock time arithmetic on ``timestamp_ntz``.

Durations are computed by subtracting timestamps directly, because ``datediff`` counts calendar
days instead of elapsed days, and ``timestamp_diff`` and ``date_trunc`` apply the session time
zone's daylight saving.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellsign.functions.logic import ColumnOrName, as_column

# The resolution of timestamps. Adding it turns an exclusive bound into an inclusive one.
ONE_MICROSECOND = timedelta(microseconds=1)

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return seconds from start to end, exact to the microsecond. Dates are treated as midnight."""
    interval = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return interval.cast("decimal(18,6)")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from start to end."""
    return elapsed_seconds(start, end).cast("double") / 3600


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole 24-hour periods from start to end, rounded towards negative infinity."""
    return F.floor(elapsed_seconds(start, end) / 86400).cast("bigint")


def add_days(timestamp: ColumnOrName, days: int = 1) -> Column:
    """Add whole days to a timestamp, preserving its time of day."""
    return as_column(timestamp) + F.lit(timedelta(days=days))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date, without time zone conversion."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the calendar week."""
    return F.trunc(date_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date_of(timestamp), "month")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains the timestamp."""
    if width < timedelta(seconds=1) or width.microseconds:
        raise ValueError(
            f"a time cell lasts a positive number of whole seconds, not {width}"
        )
    seconds = (as_column(timestamp) - timestamp_ntz_literal(date.min)).cast("bigint")
    return F.floor(seconds / width.total_seconds())


def to_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch, without time zone conversion."""
    return (elapsed_seconds(timestamp_ntz_literal(_EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(ONE_MICROSECOND) * as_column(micros)
