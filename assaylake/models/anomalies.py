"""Daily anomaly detection for each lab site's feed.

Each metric gets a robust z-score from the site's own median and interquartile range, so past
incidents do not inflate the baseline. Low-volume days need a larger deviation to be flagged,
because they have more sampling noise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions import times, turnaround
from assaylake.operators.frames import repeat_rows
from assaylake.operators.skew import lookup
from assaylake.schemas import LAB_KEYS, LAB_TIMES
from assaylake.session import materialize

# Robust z-score above which a day is flagged.
THRESHOLD = 3.5

_IQR_PER_STDDEV = 1.349
_REQUIRED_COLUMNS = (*LAB_KEYS, "result_value", *LAB_TIMES)
_SITE_DAY_KEYS = ["lab_site", "day"]
_TEST_PRIORITY_KEYS = ["test_type", "priority"]


def compute_daily_site_metrics(typed_df: DataFrame) -> DataFrame:
    """Compute daily metrics per site from its first to last ingestion date, including empty days.

    Volume, missing rate and lag are grouped by ingestion date. Turnaround is grouped by collection
    date, regardless of when the results arrived. Durations are geometric means, which are robust
    to outliers such as a timestamp with the wrong year.
    """
    aggregates = materialize(_cells(typed_df))
    daily = _compute_ingestion_metrics(aggregates).join(
        _compute_turnaround_metrics(aggregates), _SITE_DAY_KEYS, "left"
    )
    return daily.fillna(0, ["row_count", "timed_rows"])


def _cells(typed_df: DataFrame) -> DataFrame:
    """Pre-aggregate the counts and log sums for all metrics, so the feed is scanned only once."""
    lag = times.minutes_between(F.col("completed_time"), F.col("landed_at"))
    log_lag = F.when(lag >= 0, F.log1p(lag))
    log_turnaround = F.when(turnaround.is_valid(), F.log1p(turnaround.minutes()))
    is_incomplete = F.greatest(*(F.col(name).isNull() for name in _REQUIRED_COLUMNS))
    landed_on = F.col("landed_at").cast("date").alias("landed_on")
    collected_on = F.col("collected_time").cast("date").alias("collected_on")
    return (
        typed_df.filter(F.col("lab_site").isNotNull())
        .groupBy("lab_site", *_TEST_PRIORITY_KEYS, landed_on, collected_on)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_incomplete).alias("incomplete"),
            F.count(log_lag).alias("lagged"),
            F.sum(log_lag).alias("log_lag"),
            F.count(log_turnaround).alias("timed"),
            F.sum(log_turnaround).alias("log_turnaround"),
        )
    )


def _compute_ingestion_metrics(aggregates: DataFrame) -> DataFrame:
    metrics = {
        "row_count": F.sum("rows"),
        "missing_rate": F.sum("incomplete") / F.sum("rows"),
        "lag_minutes": F.expm1(F.try_divide(F.sum("log_lag"), F.sum("lagged"))),
    }
    active_days = aggregates.groupBy("lab_site", F.col("landed_on").alias("day")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    next_day = F.lead("day").over(Window.partitionBy("lab_site").orderBy("day"))
    spans = active_days.withColumn(
        "span", F.coalesce(F.datediff(next_day, "day"), F.lit(1))
    )
    return repeat_rows(spans, F.col("span"), "later").select(
        "lab_site",
        F.date_add("day", "later").alias("day"),
        *(F.when(F.col("later") == 0, F.col(name)).alias(name) for name in metrics),
    )


def _compute_turnaround_metrics(aggregates: DataFrame) -> DataFrame:
    """Compute daily turnaround and `slowness`, its ratio to the test and priority mix baseline."""
    timed = aggregates.filter(F.col("timed") > 0).withColumnRenamed(
        "collected_on", "day"
    )
    mean = F.sum("log_turnaround") / F.sum("timed")
    expected = F.sum(F.col("timed") * F.col("usual")) / F.sum("timed")
    baselines = timed.groupBy(*_TEST_PRIORITY_KEYS).agg(mean.alias("usual"))
    return (
        lookup(
            timed,
            baselines,
            _TEST_PRIORITY_KEYS,
            spread_by=_SITE_DAY_KEYS,
            null_safe=True,
        )
        .groupBy(*_SITE_DAY_KEYS)
        .agg(
            F.sum("timed").alias("timed_rows"),
            F.expm1(mean).alias("turnaround_minutes"),
            F.exp(mean - expected).alias("slowness"),
        )
    )


def flag_anomalies(daily_metrics: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add per-metric scores, `is_anomaly` and `reasons` to `compute_daily_site_metrics` output.

    Volume is flagged in both directions; the other metrics only when high. Volume and turnaround
    use separate baselines for weekdays and weekends.
    """
    sqrt_landed, sqrt_timed = (
        F.sqrt(F.greatest(c, F.lit(1))) for c in ("row_count", "timed_rows")
    )
    is_weekend = times.is_weekend(F.col("day"))
    scores = {
        "volume_score": _robust_z_score(F.sqrt("row_count"), F.lit(0.5), is_weekend),
        "missing_score": _robust_z_score(
            F.asin(F.sqrt("missing_rate")), 0.5 / sqrt_landed
        ),
        "turnaround_score": _robust_z_score(
            F.log("slowness"), 0.7 / sqrt_timed, is_weekend
        ),
        "lag_score": _robust_z_score(F.log1p("lag_minutes"), 1.5 / sqrt_landed),
    }
    checks = {
        "low_volume": -F.col("volume_score"),
        "high_volume": F.col("volume_score"),
        "missing_data": F.col("missing_score"),
        "slow_turnaround": F.col("turnaround_score"),
        "late_delivery": F.col("lag_score"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(score > threshold, name) for name, score in checks.items())
    )
    flag_columns = {
        "is_anomaly": reasons != "",
        "reasons": F.nullif(reasons, F.lit("")),
    }
    return daily_metrics.withColumns(scores).withColumns(flag_columns)


def _robust_z_score(
    value: Column, standard_error: Column, *partition_cols: Column
) -> Column:
    """Return the median/IQR z-score per site. Window size is bounded by the number of days.

    `value` must be on a scale with symmetric noise. `standard_error` is the sampling noise floor.
    """
    window = Window.partitionBy("lab_site", *partition_cols)
    quartiles = F.percentile(value, [0.25, 0.5, 0.75]).over(window)
    scale = F.greatest((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, standard_error)
    return (value - quartiles[1]) / scale
