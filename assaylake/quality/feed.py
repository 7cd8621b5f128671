"""Lab feed health metrics over time: column profiles, ingestion lag and delivery gaps."""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions import cells, times, turnaround
from assaylake.operators.frames import union_by_name
from assaylake.operators.profile import value_counts
from assaylake.operators.quantiles import percentiles
from assaylake.operators.skew import join_null_safe
from assaylake.schemas import LAB_RAW_COLUMNS
from assaylake.session import materialize, run_concurrently
from assaylake.silver.lab import COLUMN_PARSERS

LATE_AFTER_HOURS = 24
GAP_THRESHOLD_HOURS = 36


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute exact missing, unparseable and distinct counts per raw column and ingestion month.

    Values are counted first, so each distinct string is parsed and measured only once. Each column
    runs as a separate job so that a task holds only one column's values. `raw_df` should therefore
    be stored as Parquet to allow column pruning.
    """
    jobs = {
        name: functools.partial(materialize, _profile_column(raw_df, name))
        for name in LAB_RAW_COLUMNS
    }
    return union_by_name(run_concurrently(raw_df.sparkSession, jobs).values())


def _profile_column(raw_df: DataFrame, name: str) -> DataFrame:
    monthly_df = raw_df.select(
        times.month_start(F.col("landed_at")).alias("month_start"),
        cells.text(F.col(name)).alias(name),
    )
    value = F.col("value")
    counts_df = value_counts(monthly_df, [name], by=["month_start"])
    is_unparseable = (
        COLUMN_PARSERS[name](value).isNull() if name in COLUMN_PARSERS else F.lit(False)
    )
    # collect_set triggers hash aggregation; with `top_value` alone, Spark would sort by month.
    byte_lengths = F.collect_set(F.octet_length(value))

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    has_value = value.isNotNull()
    return counts_df.groupBy("month_start").agg(
        F.lit(name).alias("column_name"),
        F.sum("count").alias("row_count"),
        sum_counts_if(~has_value).alias("missing_count"),
        sum_counts_if(has_value & is_unparseable).alias("unreadable_count"),
        F.count(value).alias("distinct_count"),
        F.array_max(byte_lengths).cast("bigint").alias("max_bytes"),
        F.min_by(value, F.when(has_value, F.struct(-F.col("count"), value))).alias(
            "top_value"
        ),
        F.max(F.when(has_value, F.col("count")).otherwise(0)).alias("top_count"),
    )


def lag_by_week(silver_df: DataFrame) -> DataFrame:
    """Summarize the lag from result completion to Bronze, per lab site and ingestion week."""
    keys = ["lab_site", "week_start"]
    lag = F.col("lag")
    lags_df = materialize(
        silver_df.filter(F.col("completed_time").isNotNull()).select(
            "lab_site",
            times.week_start(F.col("landed_at")).alias("week_start"),
            times.micros_between(F.col("completed_time"), F.col("landed_at")).alias(
                "lag"
            ),
        )
    )
    quantiles = {
        "median_lag_minutes": 0.5,
        "p95_lag_minutes": 0.95,
        "max_lag_minutes": 1.0,
    }
    is_late = lag > LATE_AFTER_HOURS * times.MICROS_PER_HOUR
    late_counts_df = lags_df.groupBy(*keys).agg(
        F.count_if(is_late).alias("late_results")
    )
    return join_null_safe(
        percentiles(lags_df, keys, lag, quantiles), late_counts_df, keys
    ).select(
        *keys,
        F.col("size").alias("results"),
        *((F.col(name) / times.MICROS_PER_MINUTE).alias(name) for name in quantiles),
        "late_results",
    )


def delay_by_stage(silver_df: DataFrame) -> DataFrame:
    """Compare lab turnaround time with delivery time to Bronze, per site and priority.

    Only results with collection, completion and ingestion in chronological order are included.
    """
    lab_minutes = turnaround.minutes()
    delivery_minutes = times.minutes_between(
        F.col("completed_time"), F.col("landed_at")
    )
    return (
        silver_df.filter(
            turnaround.is_valid() & (F.col("landed_at") >= F.col("completed_time"))
        )
        .groupBy("lab_site", "priority")
        .agg(
            F.count("*").alias("results"),
            F.avg(lab_minutes).alias("avg_lab_minutes"),
            F.avg(delivery_minutes).alias("avg_delivery_minutes"),
            F.avg((delivery_minutes > lab_minutes).cast("int")).alias(
                "delivery_slower_share"
            ),
        )
    )


def find_delivery_gaps(typed_df: DataFrame) -> DataFrame:
    """Find gaps of over 36 hours between a site's deliveries, with each gap's catch-up row count.

    These gaps always cross a day boundary, so each day is pre-aggregated to its first and last
    ingestion. The window then processes one row per site and day, regardless of delivery frequency.
    """
    batches_df = (
        typed_df.filter(F.col("lab_site").isNotNull())
        .groupBy("lab_site", "landed_at")
        .count()
    )
    daily_df = batches_df.groupBy(
        "lab_site", F.col("landed_at").cast("date").alias("day")
    ).agg(
        F.min("landed_at").alias("gap_end"),
        F.min_by("count", "landed_at").alias("catch_up_rows"),
        F.max("landed_at").alias("last_landing"),
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    previous_landed_at = F.lag("last_landing").over(
        Window.partitionBy("lab_site").orderBy("day")
    )
    return (
        daily_df.withColumn("gap_start", previous_landed_at)
        .filter(end > start + times.hours(GAP_THRESHOLD_HOURS))
        .withColumn("gap_hours", times.hours_between(start, end))
        .select("lab_site", start, end, "gap_hours", "catch_up_rows")
    )
