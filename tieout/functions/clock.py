"""Arithmetic on timezone-naive timestamps.

All table timestamps are local times without a time zone. ``date_trunc``, ``timestamp_diff`` and datetime literals
convert through the session time zone and are affected by its DST gaps, so these helpers use interval arithmetic only.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, lit, weekday

from tieout.functions.ratios import rounded_ratio, integer_divide
from tieout.schemas import DATE, HOURS

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
MICROS_PER_HOUR = HOUR // MICROSECOND

# Midnight on a Monday before all timestamps, so periods align to hour, day and week boundaries and count from zero.
_ORIGIN = datetime(1, 1, 1)


def timestamp_sql(value: datetime) -> str:
    """Format a naive datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    if value.tzinfo is not None:
        raise ValueError(
            f"expected a local time without a zone, got {value.isoformat()}"
        )
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def timestamp_lit(value: datetime) -> Column:
    """Convert a naive datetime to a ``TIMESTAMP_NTZ`` literal column."""
    return expr(timestamp_sql(value))


def hours_interval(hours: Column | int) -> Column:
    """Convert a number of hours to an interval."""
    return lit(HOUR) * hours


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return integer_divide(end - start, lit(MICROSECOND))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours, rounded half away from zero to one decimal place."""
    return rounded_ratio(micros_between(start, end), lit(MICROS_PER_HOUR), HOURS)


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of length ``duration`` that contains ``timestamp``."""
    return integer_divide(timestamp - timestamp_lit(_ORIGIN), lit(duration))


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length ``duration`` that contains ``timestamp``."""
    return timestamp_lit(_ORIGIN) + lit(duration) * period_number(timestamp, duration)


def as_micros(timestamp: Column) -> Column:
    """Convert a timestamp column to microseconds since ``_ORIGIN``, for ordering and subtraction."""
    return period_number(timestamp, MICROSECOND)


def to_micros(timestamp: datetime) -> int:
    """Convert a Python datetime to microseconds since ``_ORIGIN``, matching ``as_micros``."""
    return (timestamp - _ORIGIN) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since ``_ORIGIN``, as returned by ``as_micros``, to a Python datetime."""
    return _ORIGIN + micros * MICROSECOND


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    date = day.cast(DATE)
    return date_sub(date, weekday(date))
