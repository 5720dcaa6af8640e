"""A fixed-size bitmap of hashes, to leave out most rows that cannot find a partner."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Upper hash bits that a bitmap tells apart; it takes 2**BITS / 8 bytes whatever it holds.
BITS = 26


def upper_bits(hashes: np.ndarray) -> np.ndarray:
    """The part of 64-bit hashes that bitmaps look at."""
    return hashes.view(np.uint64) >> np.uint64(64 - BITS)


def bitmap(rows: DataFrame, hashed: Column) -> np.ndarray:
    """The upper bits of all hashes in ``rows``; only the bitmap passes through the driver."""
    number = F.shiftrightunsigned(hashed, 64 - BITS) + 1  # the functions below count from 1
    parts = rows.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    found = np.zeros((1 << BITS) // 32768, "V4096")
    for row in parts.toLocalIterator():
        found[row.part - 1] = bytes(row.bits)
    return found.view(np.uint8)


def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap; False is certain."""
    number = upper_bits(hashes)
    return (bits[number >> np.uint64(3)] >> (number & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
