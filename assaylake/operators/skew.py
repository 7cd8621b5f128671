"""Hot key detection and skew-aware joins that spread hot keys across tasks."""

import dataclasses
import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.session import materialize, shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.assaylake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SHARES_PER_PARTITION = 4
_SALTS_PER_SHARE = 4
_STREAM_SALTS = 256


@dataclasses.dataclass(frozen=True)
class HotKeys:
    """Expressions over the key columns: whether a key `is_hot`, and how many `salts` it needs."""

    is_hot: Column
    salts: Column


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys of `rows` that must be split across tasks, or None if there are none.

    A key is hot if it has at least `spark.assaylake.hotKeyRows` rows and would fill a quarter of
    an average shuffle partition, so there are at most four hot keys per partition.

    Key counts are estimated from a sample. They affect only how work is distributed, so a
    misclassified key still produces correct results. Streaming DataFrames cannot be sampled,
    so all their keys are treated as hot.
    """
    if rows.isStreaming:
        return HotKeys(F.lit(True), F.lit(_STREAM_SALTS))
    spark = rows.sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    max_hot_keys = _SHARES_PER_PARTITION * shuffle_partitions(spark)
    key_hash = F.xxhash64(*keys)
    sample = rows.select(*keys).sample(fraction, seed=0).select(key_hash.alias("key"))
    counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    rows_per_share = counts.pop(None, 0) / max_hot_keys
    min_count = max(rows_per_share, row_threshold * fraction)
    hot_counts = {key: count for key, count in counts.items() if count >= min_count}
    if not hot_counts:
        return None
    salt_counts = [
        math.ceil(_SALTS_PER_SHARE * count / rows_per_share)
        for count in hot_counts.values()
    ]
    salts_by_key = F.map_from_arrays(
        F.lit(list(hot_counts)).cast("array<bigint>"), F.lit(salt_counts)
    )
    is_hot = key_hash.isin(*hot_counts)
    return HotKeys(is_hot, F.when(is_hot, salts_by_key[key_hash]).otherwise(1))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the size of `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    plan = table._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*right_aliases.values())


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be heavily skewed, to a lookup `table` with few rows per key.

    Spark broadcasts the table if it is within the broadcast threshold. Otherwise hot keys are
    salted with the hash of `spread_by`, using more salts for larger keys, and only the lookup rows
    for those keys are replicated. The salt is deterministic, so a retried task sends its rows to
    the same partitions.

    `how` is inner, left, left_semi or left_anti. `sample_from` is a DataFrame with the same hot
    keys as `rows` that is cheaper to scan.
    """
    join_fn = join_null_safe if null_safe else lambda left, *args: left.join(*args)
    sample_source = rows if sample_from is None else sample_from
    hot_keys = None if fits_broadcast(table) else find_hot_keys(sample_source, keys)
    if hot_keys is None:
        return join_fn(rows, table, list(keys), how)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), hot_keys.salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.salts - 1))
    )
    return join_fn(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    A many-to-many key skews the output long before it skews the input. Each side is hashed into
    buckets of about `tile_rows` rows, and each pair of buckets (a tile) gets its own join key.
    Both sides are scanned twice and should share no column names other than the keys.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    grid_sizes = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / tile_rows).alias("_rows"),
        F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_columns"),
    )
    grid_sizes = materialize(grid_sizes.filter(F.col("_rows") * F.col("_columns") > 1))
    if grid_sizes.isEmpty():
        return left.join(right, list(keys))
    tile_keys = [*keys, "_rows", "_columns"]

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        with_grid = lookup(df, grid_sizes, keys, spread_by=df.columns).fillna(
            1, [bucket_col, replica_col]
        )
        bucketed = with_grid.withColumn(
            bucket_col, F.pmod(F.xxhash64(*df.columns), F.col(bucket_col))
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        # Tiles are small but expensive to join, so stop Spark from coalescing them by byte size.
        return replicated.repartition(shuffle_partitions(df.sparkSession), *tile_keys)

    joined = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), tile_keys
    )
    return joined.drop("_rows", "_columns")
