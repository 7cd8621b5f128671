"""Exact order statistics of durations per group, for groups of any size.

Spark's `percentile` buffers all distinct values of a group in one task's memory. This module uses
a coarse histogram to locate the bins containing the target ranks, then sorts only those bins.
Both steps operate on counts, so the work per task is bounded by the value range rather than the
row count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.skew import join_null_safe

# Bins are 2**24 wide. For microsecond values that is 17 seconds, or two million bins per year.
_BIN_BITS = 24

RankFunction = Callable[[Column], Column]


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Mapping[str, RankFunction]
) -> DataFrame:
    """Return each group's `size` and the value at each rank, in a column named by its `ranks` key.

    `value` must be a non-null integer. Each rank is a function of the group size and is 1-based
    in ascending order, with ties counted separately. Null keys form their own groups.
    """
    value_counts = df.groupBy(*keys, value.alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    value_counts = value_counts.withColumn("_bin", F.shiftright("_value", _BIN_BITS))
    bin_key = [*keys, "_bin"]

    def cumulative_count(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, 0))

    def contains_rank(rank_fn: RankFunction) -> Column:
        last_rank = F.col("_through")
        return rank_fn(F.col("size")).between(last_rank - F.col("_rows") + 1, last_rank)

    target_bins = (
        value_counts.groupBy(*bin_key)
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_through", cumulative_count(keys, "_bin"))
        .withColumn("size", F.sum("_rows").over(Window.partitionBy(*keys)))
        .filter(F.array_contains(F.array(*map(contains_rank, ranks.values())), True))
        .select(*bin_key, "size", (F.col("_through") - F.col("_rows")).alias("_before"))
    )
    agg_exprs = [
        F.max(F.when(contains_rank(rank_fn), F.col("_value"))).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return (
        join_null_safe(value_counts, target_bins, bin_key)
        .withColumn("_through", F.col("_before") + cumulative_count(bin_key, "_value"))
        .groupBy(*keys, "size")
        .agg(*agg_exprs)
    )


def nearest_rank(fraction: float) -> RankFunction:
    """Return the rank function `ceil(fraction * size)`, for a percentile without interpolation."""
    return lambda size: F.greatest(F.ceil(size * fraction), F.lit(1))


def percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with its `size` and linearly interpolated percentiles."""
    ranks, percentile_cols = {}, []
    for name, fraction in fractions.items():
        ranks[f"_below_{name}"] = lambda size, q=fraction: F.floor((size - 1) * q) + 1
        ranks[f"_above_{name}"] = lambda size, q=fraction: F.ceil((size - 1) * q) + 1
        lower = F.col(f"_below_{name}")
        upper = F.col(f"_above_{name}")
        position = (F.col("size") - 1) * fraction
        percentile_cols.append(
            (lower + (position - F.floor(position)) * (upper - lower)).alias(name)
        )
    return values_at_ranks(df, keys, value, ranks).select(
        *keys, "size", *percentile_cols
    )
