"""Dense surrogate keys without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.session import materialize, create_small_dataframe


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], key_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys from `after + 1`, ascending by the unique `order_by` columns.

    Rows are range-partitioned and numbered within each partition, then offset by the row count
    of the preceding partitions. Spark resamples the range bounds on every action, so the sorted
    rows are materialized before they are counted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    # Only one row per shuffle partition is collected and broadcast, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_key = [], after + 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_key - min_row_id))
        next_key += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(key_col)
    )
