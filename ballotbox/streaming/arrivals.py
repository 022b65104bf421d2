"""Keep the first arrival of every numbered record of a stream, with one bit of state per record.

Record numbers are taken in blocks, and the state of a block is a map with one bit for each
number, stored compressed: a block whose records have all arrived takes a few dozen bytes.
A log partition that holds nearly all records is spread over its blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: A block has ``2**BLOCK_BITS`` record numbers.
BLOCK_BITS = 16


def mark_new(seen: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which of ``numbers`` come for the first time; sets them in ``seen``, the flags of their block."""
    at = numbers & (len(seen) - 1)
    new = np.zeros(len(at), bool)
    new[np.unique(at, return_index=True)[1]] = True
    new &= ~seen[at]
    seen[at] = True
    return new


def first_arrivals(stream: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """One row for each distinct (``keys``, ``number``) of a stream, however late it or a copy comes.

    Rows that agree in these columns are copies of one record; ``number`` is a whole number.
    """

    def new_rows(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed = zlib.decompress(state.get[0]) if state.exists else bytes((1 << BLOCK_BITS) // 8)
        seen = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        for rows in batches:
            yield rows.loc[mark_new(seen, rows[number].to_numpy()), columns]
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    columns, blocked = stream.columns, stream.withColumn("_block", F.shiftright(number, BLOCK_BITS))
    return blocked.groupBy(*keys, "_block").applyInPandasWithState(new_rows, stream.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
