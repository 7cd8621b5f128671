"""Deduplication and top-N selection per key with an explicit sort order.

Spark plans a filter on `row_number` as a window group limit that also runs before the shuffle.
Each map task therefore emits at most `n` rows per key, however skewed that key is. Unlike
`max_by` over a struct, this form lets the optimizer prune unused columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.addresses import ADDRESS, RowAddressSet

Columns = Sequence[str | Column]


def top_per_key(
    rows: DataFrame, keys: Columns, order: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def keep_first(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`. Null keys form one group.

    Input from `with_row_addresses` is scanned twice so that only the keys, sort columns and
    addresses are shuffled. The address column is dropped from the result.
    """
    deduped = top_per_key(rows, keys, order, 1, "_place").drop("_place")
    return (
        RowAddressSet.of(deduped).inside(rows) if ADDRESS in rows.columns else deduped
    )


def keep_last(rows: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order`. Nulls sort lowest."""
    return keep_first(rows, keys, [F.desc_nulls_last(column) for column in order])
