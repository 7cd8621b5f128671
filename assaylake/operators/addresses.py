"""Filter Parquet rows by address (file and row index) to avoid shuffling full rows.

A join or window selects rows using only keys and addresses. The selection is stored as a bitmap,
about one bit per row regardless of row width, and applied as a filter on a second scan.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.session import materialize

ADDRESS = "_address"

# A bitmap block holds 32 64-bit words, one bit per consecutive row of a single file.
_WORDS_PER_BLOCK = 32
_ROW_INDEX = f"{ADDRESS}.row_index"
_WORD = f"int({_ROW_INDEX} div 64 % {_WORDS_PER_BLOCK})"
_BIT = f"int({_ROW_INDEX} % 64)"

# Broadcast threshold: about 60 MB, or up to 268 million rows. Larger bitmaps use a shuffle join.
BROADCAST_BLOCKS = 2**17


def with_row_addresses(scan: DataFrame) -> DataFrame:
    """Add each row's file and row index to a Parquet `scan`, which may only be filtered or projected.

    Files are identified by a 64-bit hash of the path, since the path is longer than most rows.
    """
    file_hash = F.xxhash64("_metadata.file_path").alias("file")
    return scan.withColumn(ADDRESS, F.struct(file_hash, "_metadata.row_index"))


def _block() -> dict[str, Column]:
    return {
        "_file": F.col(f"{ADDRESS}.file"),
        "_block": F.expr(f"{_ROW_INDEX} div {64 * _WORDS_PER_BLOCK}"),
    }


@dataclasses.dataclass(frozen=True)
class RowAddressSet:
    """A sparse bitmap of row addresses, with one row in `blocks` per non-empty block."""

    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> RowAddressSet:
        """Build the set from the row addresses in `df` and materialize it eagerly."""
        bits = df.withColumns(
            {
                **_block(),
                "_word": F.expr(_WORD),
                "_bit": F.expr(f"shiftleft(1L, {_BIT})"),
            }
        )
        words = (
            F.expr(f"bit_or(if(_word = {word}, _bit, 0L))")
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks = materialize(
            bits.groupBy("_file", "_block").agg(F.array(*words).alias("_words"))
        )
        return cls(
            F.broadcast(blocks) if blocks.count() <= BROADCAST_BLOCKS else blocks
        )

    def files(self, scan: DataFrame) -> DataFrame:
        """Return the `file_path` of each file in `scan` that contains a row in the set."""
        paths = scan.select("_metadata.file_path").distinct()
        return paths.join(
            self.blocks, F.xxhash64("file_path") == F.col("_file"), "left_semi"
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return rows whose address is in the set, dropping the address column."""
        return self._with_bit(df, 1)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return rows whose address is not in the set, dropping the address column."""
        return self._with_bit(df, 0)

    def _with_bit(self, df: DataFrame, expected_bit: int) -> DataFrame:
        joined = df.withColumns(_block()).join(self.blocks, ["_file", "_block"], "left")
        bit = F.expr(f"coalesce(getbit(_words[{_WORD}], {_BIT}), 0)")
        return joined.filter(bit == expected_bit).drop(ADDRESS, *self.blocks.columns)
