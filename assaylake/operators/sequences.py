"""Window functions such as lag, lead and running totals, for keys too large for one task."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.operators.skew import find_hot_keys, join_null_safe
from assaylake.session import materialize, shuffle_partitions

_SLICE = "_slice"
_CARRY = "_carry"


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclasses.dataclass(frozen=True)
class SkewAwareWindow:
    """A per-key window in ascending order that splits hot keys across tasks.

    Non-hot keys use a regular window. Hot keys are range-partitioned into consecutive, evenly
    sized slices, each with its own window. State is passed between slices through a carry table
    with one row per slice. That table has at most one row per hot key plus one per range
    partition, so it can always be broadcast.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Create a window over `df` sorted by `order_by`, which must be unique within a key.

        `sample_from` is a DataFrame with the same hot keys that is cheaper to scan.
        """
        hot_keys = find_hot_keys(df if sample_from is None else sample_from, keys)
        if hot_keys is None:
            return cls(df, keys, order_by)
        num_partitions = 2 * shuffle_partitions(df.sparkSession)
        hot_df = df.filter(hot_keys.is_hot).repartitionByRange(
            num_partitions, *keys, *order_by
        )
        sliced_df = materialize(hot_df.withColumn(_SLICE, F.spark_partition_id() + 1))
        non_hot_df = df.filter(~hot_keys.is_hot).withColumn(_SLICE, F.lit(0))
        return cls(non_hot_df.unionByName(sliced_df), keys, order_by, sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.frame.drop(_SLICE)

    def with_previous(self, name: str, columns: Sequence[str]) -> SkewAwareWindow:
        """Add the previous row's `columns` as a struct; null on a key's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> SkewAwareWindow:
        """Add the next row's `columns` as a struct; null on a key's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_first(self, name: str, columns: Sequence[str]) -> SkewAwareWindow:
        """Add the `columns` of the key's first row as a struct."""
        value = F.struct(*columns)
        return self._extend(
            name,
            local=F.first(value).over(self._so_far),
            carry=F.first(F.min_by(value, F.struct(*self.order))).over(
                self._across_slices
            ),
            combine=lambda local, carry: F.coalesce(carry, local),
        )

    def with_last_before(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the last non-null `value` among the key's preceding rows."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._extend(
            name,
            local=F.last(value, ignorenulls=True).over(
                _preceding_rows(self._within_slice)
            ),
            carry=F.last(last_in_slice, ignorenulls=True).over(
                _preceding_rows(self._across_slices)
            ),
            combine=F.coalesce,
        )

    def with_running_total(self, name: str, amount: Column) -> SkewAwareWindow:
        """Add the per-key running total of the non-null `amount`, including the current row."""
        return self._extend(
            name,
            local=F.sum(amount).over(self._so_far),
            carry=F.sum(F.sum(amount)).over(_preceding_rows(self._across_slices)),
            combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
        )

    @property
    def _within_slice(self) -> WindowSpec:
        partition_by = [*self.keys, _SLICE] if self.sliced else self.keys
        return Window.partitionBy(*partition_by).orderBy(*self.order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> SkewAwareWindow:
        return self._extend(
            name,
            local=offset_fn(value).over(self._within_slice),
            carry=offset_fn(boundary_agg(value, F.struct(*self.order))).over(
                self._across_slices
            ),
            combine=F.coalesce,
        )

    def _extend(
        self, name: str, local: Column, carry: Column, combine: Callable
    ) -> SkewAwareWindow:
        df = self.frame.withColumn(name, local)
        if self.sliced:
            slice_key = [*self.keys, _SLICE]
            hot_df = self.frame.filter(F.col(_SLICE) > 0)
            carry_df = hot_df.groupBy(*slice_key).agg(carry.alias(_CARRY))
            df = join_null_safe(df, F.broadcast(carry_df), slice_key, "left")
            df = df.withColumn(name, combine(F.col(name), F.col(_CARRY))).drop(_CARRY)
        return dataclasses.replace(self, frame=df)
