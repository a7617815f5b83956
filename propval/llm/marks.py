"""A set of 64-bit identifiers as a table of bits, of one size however many they are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


class Marks:
    """Tells which identifiers may be in a set: all that are, and a few others.

    Tasks use it to drop rows early; what is left still needs an exact test.
    """

    def __init__(self, ids: DataFrame) -> None:
        """``ids`` has one column ``id``.  The bits are set in Spark; 8 MB of them come to the driver."""
        slot = F.pmod("id", F.lit(BITS)) + 1
        parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        self.bits = np.zeros(BITS // 8, np.uint8)
        for row in parts.toLocalIterator():
            part = np.frombuffer(row["bits"], np.uint8)
            self.bits[(row["part"] - 1) * len(part) :][: len(part)] = part

    def has(self, ids: np.ndarray) -> np.ndarray:
        slot = ids & np.uint64(BITS - 1)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
