"""Maps of one bit for each cell of a hash: a filter of fixed size that every task can hold.

A map has no false negatives. The more cells it holds, the more others share a bit with
them, so it only ever spares work and never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A map has ``2**MAP_BITS`` bits (16 MB).
MAP_BITS = 27


def cells(hashes: np.ndarray) -> np.ndarray:
    """32-bit cells of 64-bit hashes."""
    return (hashes >> np.uint64(32)).astype(np.int64)


def bit_map(listed: DataFrame) -> np.ndarray:
    """The map of all values of the column ``cell``, put together by the executors."""
    bit = F.shiftright("cell", 32 - MAP_BITS) + 1  # Spark numbers bits and blocks from 1
    blocks = listed.groupBy(F.bitmap_bucket_number(bit).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for block, bits in blocks.collect():  # at most the whole map
        out[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def in_map(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether each cell's bit is set."""
    bit = cell >> (32 - MAP_BITS)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
