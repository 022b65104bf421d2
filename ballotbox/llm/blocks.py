"""Every query vector against every other vector, in blocks of bounded size.

Both sides are dealt to blocks by a hash of the id and copied only once per
block of the other side, so a task holds one block of each, whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of each side.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 8192
#: Queries of a block that are compared at once.
QUERIES_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of equal length as rows of a matrix of doubles."""
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks] or [np.zeros(0)]).astype(float).reshape(-1, width)


def best(scores: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``k`` highest finite scores of each line, ties to smaller ids."""
    floor = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    line, at = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
    order = np.lexsort((row_ids[at], -scores[line, at], line))
    line, at = line[order], at[order]
    keep = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[keep], at[keep]


def compared(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], tuple], score_type: str) -> DataFrame:
    """What ``compare`` finds in every pair of blocks: ``query_id``, ``vec_id``, ``score``.

    ``rows`` and ``queries`` have ``id`` and ``vector`` and may have more. ``compare``
    takes a block of each and returns arrays of query ids, row ids and scores. Only
    vectors of the same length are compared.
    """
    row_blocks, query_blocks = (-(-max(df.count(), 1) // size) for df, size in ((rows, BLOCK_ROWS), (queries, BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return df.withColumns({"width": F.size("vector"), own: place}).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        found = compare(left, right) if len(left) and len(right) else ([], [], [])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2])}).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())])
        )

    keys = ["width", "row_block", "query_block"]
    return (
        dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(keys)
        .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(keys))
        .applyInArrow(both, f"query_id long, vec_id long, score {score_type}")
    )


def search(rows: DataFrame, queries: DataFrame, compare: Callable[[pa.Table, pa.Table], tuple], k: int, order: Column, score_type: str) -> DataFrame:
    """The ``k`` best rows of each query over all blocks: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``order`` sorts what ``compare`` finds, best first.
    """
    ranked = compared(rows, queries, compare, score_type).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def one_each(queries: DataFrame) -> DataFrame:
    """One vector for each query id, the smallest where an id is repeated."""
    return queries.groupBy("id").agg(F.min("vector").alias("vector"))
