"""A size-bounded Bloom filter that prunes non-matching rows before a join with a table of hashes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27
_BITS_PER_HASH = 512


class HashFilter:
    """A single-hash Bloom filter built from a one-column DataFrame of 64-bit hashes.

    It has no false negatives. The bitmap is capped at `MOST_BITS`, so larger inputs produce more
    false positives, which the subsequent join removes.
    """

    def __init__(self, hashes: DataFrame):
        hashes = hashes.toDF("hash")
        bitmap = np.zeros(
            min(max(hashes.count(), 1) * _BITS_PER_HASH, MOST_BITS) // 64, np.int64
        )
        cell_index = F.pmod(F.shiftright("hash", 6), F.lit(len(bitmap)))
        cell_masks = hashes.groupBy(cell_index).agg(
            F.expr("bit_or(shiftleft(1L, int(hash & 63)))")
        )
        indices, masks = (column.to_numpy() for column in cell_masks.toArrow().columns)
        bitmap[indices] = masks
        self._cells = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed `hashes` that may be in the source DataFrame."""
        bitmap = self._cells.value
        return (bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63)) & 1 == 1
