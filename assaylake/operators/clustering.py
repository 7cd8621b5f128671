"""Cluster tables by key so that Parquet statistics enable data skipping on lookups."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.session import shuffle_partitions, create_small_dataframe

# Spark pads part file numbers to five digits; beyond that, names no longer sort in partition order.
_MAX_FILES = 100_000


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Sort `df` so that its output files, in name order, ascend by `keys` with nulls last.

    `split_by` adds secondary sort columns, so that a hot key spans several tasks and files.
    """
    sort_cols = [F.asc_nulls_last(name) for name in (*keys, *split_by)]
    if shuffle_partitions(df.sparkSession) <= _MAX_FILES:
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(_MAX_FILES, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def get_key_position_ranges(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first and last row position in a Parquet `scan`, in file name order.

    Positions are 1-based. A key is stored contiguously if its range spans exactly `row_count` rows.
    """
    positions = scan.select(*keys, "_metadata.file_name", "_metadata.row_index")
    row_counts = dict(sorted(positions.groupBy("file_name").count().collect()))
    offsets = zip(row_counts, itertools.accumulate(row_counts.values(), initial=1))
    file_offsets = create_small_dataframe(
        scan.sparkSession, list(offsets), "file_name string, start bigint"
    )
    file_ranges = positions.groupBy("file_name", *keys).agg(
        F.count("*").alias("rows"),
        F.min("row_index").alias("first"),
        F.max("row_index").alias("last"),
    )
    return (
        file_ranges.join(file_offsets, "file_name")
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(F.col("start") + F.col("first")).alias("first_position"),
            F.max(F.col("start") + F.col("last")).alias("last_position"),
        )
    )
