"""Durations and calendar attributes.

Timestamps are `TIMESTAMP_NTZ` values in UTC. Several Spark functions (`timestampdiff`,
`date_trunc`, `unix_micros`) would convert them using the session time zone; these helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def hours(count: Column | int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed fractional minutes from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed fractional hours from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def hour_floor(timestamp: Column) -> Column:
    """Round a timestamp down to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hours(F.hour(timestamp))


def hour_ceiling(timestamp: Column) -> Column:
    """Round a timestamp up to the hour, leaving exact hours unchanged."""
    return hour_floor(timestamp + F.expr("INTERVAL '3599.999999' SECOND"))


def month_start(date: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date.cast("date"), "month")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(date.cast("date"), "week")


def date_key(date: Column) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def iso_weekday(date: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return iso_weekday(date) >= 6
