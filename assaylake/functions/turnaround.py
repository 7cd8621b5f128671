"""Turnaround time, the lakehouse's primary metric: `completed_time` minus `collected_time`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assaylake.functions.times import MICROS_PER_MINUTE, micros_between


def micros() -> Column:
    """Return the exact signed turnaround in microseconds. Use this for comparisons and ranking."""
    return micros_between(F.col("collected_time"), F.col("completed_time"))


def minutes() -> Column:
    """Return the signed turnaround in fractional minutes, or null if either timestamp is null."""
    return micros() / MICROS_PER_MINUTE


def mean_minutes() -> Column:
    """Return the mean turnaround in minutes.

    Aggregates integer microseconds so that positive and negative values cancel exactly.
    """
    return F.avg(micros()) / MICROS_PER_MINUTE


def is_valid() -> Column:
    """Check that both timestamps are non-null and in order. A turnaround of zero is valid."""
    return F.col("completed_time") >= F.col("collected_time")


def is_negative() -> Column:
    """Check whether completion precedes collection. False, not null, if a timestamp is null."""
    return F.coalesce(F.col("completed_time") < F.col("collected_time"), F.lit(False))


def misses_target() -> Column:
    """Check whether the turnaround strictly exceeds the row's `target_minutes`."""
    return micros() > F.col("target_minutes").cast("bigint") * MICROS_PER_MINUTE
