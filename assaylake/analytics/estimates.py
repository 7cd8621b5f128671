"""Approximate aggregations using fixed-size sketches.

Each scans the typed lab feed once and shuffles no input rows. Subtotals merge the sketches
instead of rescanning the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times, turnaround
from assaylake.silver.lab import filter_valid_times

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 8 KB.
_HLL_BITS = 14

# KLL sketches of this size have a rank error below 0.2%.
_KLL_K = 2_000

# A frequent-items sketch of this size overcounts by at most 0.022% of all rows.
_MAX_ITEMS_TRACKED = 10_000


def _shard_id() -> Column:
    """Assign input partitions to shards so that no single task merges every partition's sketch."""
    return (F.spark_partition_id() % 64).alias("shard")


def patient_sketches(typed_feed: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of distinct patients per site and day."""
    return (
        typed_feed.dropna(subset=["patient_id", "lab_site", "result_date"])
        .groupBy("lab_site", "result_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("patient_id", _HLL_BITS).alias("patients"),
        )
    )


def estimate_monthly_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per site and month from `patient_sketches`.

    Null keys mark subtotals.
    """
    return (
        sketches.withColumn("month_start", times.month_start(F.col("result_date")))
        .cube("lab_site", "month_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def estimate_turnaround_quantiles(typed_feed: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 turnaround per site and priority. Null keys mark subtotals."""
    keys = ["lab_site", "priority"]
    sketches = (
        filter_valid_times(typed_feed.dropna(subset=keys))
        .select("*", _shard_id())
        .groupBy(*keys, "shard")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_double(turnaround.minutes(), _KLL_K).alias("sketch"),
        )
    )
    merged = sketches.cube(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
    )
    quantiles = {
        f"p{percent}_minutes": F.kll_sketch_get_quantile_double(
            "sketch", F.lit(percent / 100)
        )
        for percent in (50, 90, 99)
    }
    return merged.withColumns(quantiles).drop("sketch")


def estimate_frequent_patients(
    typed_feed: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return patient IDs estimated to account for at least `min_share` of rows with an ID."""
    max_items = F.lit(_MAX_ITEMS_TRACKED)
    sketch = F.call_function("approx_top_k_accumulate", F.col("patient_id"), max_items)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(int(2 / min_share)))
    return (
        typed_feed.filter(F.col("patient_id").isNotNull())
        .select("patient_id", _shard_id())
        .groupBy("shard")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Without a grouping key, an empty partition would yield a sketch that Spark cannot merge.
        .groupBy(F.lit("all").alias("scope"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("patient_id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )
