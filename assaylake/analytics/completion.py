"""Completion rates at given turnaround thresholds, accounting for pending results.

The fact table contains only completed results, so it understates turnaround time. The Kaplan-Meier
estimate also includes pending results as right-censored observations.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times, turnaround
from assaylake.operators.dedup import keep_last
from assaylake.operators.sequences import SkewAwareWindow
from assaylake.silver.lab import VERSION_ORDER

WITHIN_MINUTES = (15, 30, 60, 120, 240, 480, 1_440, 10_080)

_GROUP_COLUMNS = ["test_type", "priority"]


def completion_curve(
    silver: DataFrame,
    as_of: datetime.datetime,
    within_minutes: Sequence[int] = WITHIN_MINUTES,
) -> DataFrame:
    """Estimate `completed_share` per test type and priority at each `within_minutes` threshold.

    Each result is deduplicated to its latest valid version. A result with no valid version is
    pending if it has an incomplete row collected before `as_of`, and is censored at that time.
    """
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_pending = F.isnull("completed_time") & (F.col("collected_time") < as_of_ts)
    eligible = silver.filter(
        F.isnotnull("lab_result_id") & (turnaround.is_valid() | is_pending)
    )
    duration = times.micros_between(
        F.col("collected_time"), F.coalesce("completed_time", as_of_ts)
    )
    counts = (
        keep_last(eligible, ["lab_result_id"], VERSION_ORDER)
        .groupBy(*_GROUP_COLUMNS, duration.alias("wait"))
        .agg(F.count("*").alias("tests"), F.count("completed_time").alias("completed"))
        .withColumn("longest_first", -F.col("wait"))
    )
    risk_table = SkewAwareWindow.of(
        counts, _GROUP_COLUMNS, ["longest_first"], sample_from=silver
    )
    risk_table = risk_table.with_running_total("waiting", F.col("tests")).rows

    def build_curve_point(minutes: int) -> Column:
        is_within = F.col("wait") <= minutes * times.MICROS_PER_MINUTE
        hazard = F.when(is_within, F.col("completed") / F.col("waiting")).otherwise(0.0)
        share = F.when(F.max(hazard) == 1, 1.0).otherwise(
            0 - F.expm1(F.sum(F.log1p(-hazard)))
        )
        return F.struct(
            F.lit(minutes).alias("within_minutes"), share.alias("completed_share")
        )

    curves = risk_table.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("tests").alias("tests"),
        F.sum(F.col("tests") - F.col("completed")).alias("pending_tests"),
        F.array(*map(build_curve_point, within_minutes)).alias("curve"),
    )
    return curves.select("*", F.inline("curve")).select(
        *_GROUP_COLUMNS, "within_minutes", "tests", "pending_tests", "completed_share"
    )
