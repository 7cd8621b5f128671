"""Detect distribution drift in test results, which row-level validation cannot catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times
from assaylake.operators.frames import union_by_name
from assaylake.operators.sequences import SkewAwareWindow
from assaylake.operators.skew import lookup
from assaylake.session import materialize

# Kolmogorov-Smirnov critical value coefficient for a significance level of 0.001 per group.
CRITICAL_COEFFICIENT = 1.95

_TEST_KEYS = ["test_type", "unit"]
_GROUP_KEYS = ["lab_site", *_TEST_KEYS, "month_start"]


def compute_value_drift(current_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov `distance` of each site's monthly values from baseline.

    The baseline for a test and unit is its history across all sites and dates. The largest CDF
    difference occurs at or just below a current value, so history is ranked once rather than per
    site and month. Non-finite values are excluded.
    """
    monthly_df = current_df.withColumn(
        "month_start", times.month_start(F.col("result_date"))
    )
    observed_df = materialize(_value_counts(monthly_df, _GROUP_KEYS, "equal"))
    baseline_df = union_by_name(
        [_value_counts(history_df, _TEST_KEYS, "earlier"), observed_df]
    )
    baseline_df = baseline_df.groupBy(*_TEST_KEYS, "value").agg(
        F.zeroifnull(F.sum("earlier")).alias("equal")
    )
    baseline_cdf_df = _empirical_cdf(
        materialize(baseline_df), _TEST_KEYS
    ).withColumnRenamed("shares", "baseline")
    joined_df = lookup(
        _empirical_cdf(observed_df, _GROUP_KEYS),
        baseline_cdf_df,
        [*_TEST_KEYS, "value"],
        spread_by=_GROUP_KEYS,
        null_safe=True,
        sample_from=observed_df,
    )
    cdf_diffs = (
        F.abs(F.col("shares")[bound] - F.col("baseline")[bound])
        for bound in ("below", "up_to")
    )
    stats_df = joined_df.groupBy(*_GROUP_KEYS).agg(
        F.max("shares.total").alias("tests"),
        F.max("baseline.total").alias("baseline_tests"),
        F.max(F.greatest(*cdf_diffs)).alias("distance"),
    )
    sample_size_factor = F.sqrt(
        1 / F.col("tests") + F.try_divide(F.lit(1), "baseline_tests")
    )
    has_drifted = F.col("distance") > CRITICAL_COEFFICIENT * sample_size_factor
    return stats_df.withColumn("drifted", F.coalesce(has_drifted, F.lit(False)))


def _value_counts(df: DataFrame, keys: list[str], count_column: str) -> DataFrame:
    value = F.col("result_value")
    valid_df = df.filter(F.isnotnull("test_type") & (F.abs(value) < float("inf")))
    return valid_df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias(count_column)
    )


def _empirical_cdf(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return a `shares` struct per value: the group `total` and the exclusive and inclusive CDF."""
    totals_df = materialize(counts_df.groupBy(*keys).agg(F.sum("equal").alias("total")))
    cumulative_df = (
        SkewAwareWindow.of(counts_df, keys, ["value"])
        .with_running_total("so_far", F.col("equal"))
        .rows
    )
    cdf = F.struct(
        "total",
        F.try_divide(F.col("so_far") - F.col("equal"), "total").alias("below"),
        F.try_divide("so_far", "total").alias("up_to"),
    )
    joined_df = lookup(
        cumulative_df,
        totals_df,
        keys,
        spread_by=["value"],
        null_safe=True,
        sample_from=counts_df,
    )
    return joined_df.select(*keys, "value", cdf.alias("shares"))
