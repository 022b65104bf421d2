"""Exact top-k inner products from sorted lists that are only read from their best end.

For each component there is a list of the rows sorted by it. All lists are read
to the same depth; what a row has not shown yet lies between the list's worst
value and the value last read, which bounds its score from both sides. Reading
stops as soon as no row outside those seen can reach the k-th best lower bound.
Of the rows seen, those whose upper bound reaches it have their scores resolved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm import blocks

#: Share of the lists that is read first; each further reading doubles it.
FIRST_DEPTH = 1 / 128


def candidates(queries: np.ndarray, rows: np.ndarray, lists: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows seen, and a mask (queries x rows seen) of those that can be among the ``k`` highest inner products.

    ``lists`` has each component's values in rising order. ``allowed`` masks the
    rows (queries x rows) that a query may find.
    """
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    depth = FIRST_DEPTH
    while True:
        at = min(max(int(depth * len(rows)), 1), len(rows))
        high, low = lists[-at], lists[at - 1]  # last values read from the top and from the bottom
        seen = np.flatnonzero(((rows >= high) | (rows <= low)).any(axis=1))
        known, may = rows[seen], allowed[:, seen]
        read = (known >= high) | (known <= low)
        least, most = np.where(read, known, low), np.where(read, known, high)
        floor = np.full(len(queries), -np.inf)
        if len(seen) > k:
            lower = np.where(may, rising @ least.T + falling @ most.T, -np.inf)
            floor = np.partition(lower, -k, axis=1)[:, -k]
        outsider = rising @ high + falling @ low  # the most that a row not seen in any list can reach
        if len(seen) == len(rows) or (outsider < floor).all():
            return seen, may & (rising @ most.T + falling @ least.T >= floor[:, None])
        depth *= 2


def top_products(rows: DataFrame, is_query: Column, k: int, id_column: str, vector_column: str) -> DataFrame:
    """For every row that ``is_query`` picks, the ``k`` other rows of the highest inner product.

    Components must be whole numbers; scores are exact while they stay below 2**53.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    smaller ids, fewer rows where there are fewer candidates. Vectors that are
    null, empty or hold null or non-finite components take no part, and only
    vectors of the same length are compared. A repeated id is asked once and
    found as often as it is there, but never by itself.
    """
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    vectors = vectors.filter(blocks.usable(F.col("vector")) & F.col("id").isNotNull())

    def compare(asked: pa.Table, given: pa.Table) -> tuple:
        width = len(asked["vector"][0])
        queries, block = blocks.matrix(asked["vector"], width), blocks.matrix(given["vector"], width)
        query_ids, row_ids = asked["id"].to_numpy(), given["id"].to_numpy()
        lists = np.sort(block, axis=0)
        out = []
        for start in range(0, len(queries), blocks.QUERIES_AT_ONCE):
            part = slice(start, start + blocks.QUERIES_AT_ONCE)
            seen, alive = candidates(queries[part], block, lists, query_ids[part, None] != row_ids, k)
            left = alive.any(axis=0)
            open_rows = seen[left]
            scores = np.where(alive[:, left], queries[part] @ block[open_rows].T, -np.inf)
            line, at = blocks.best(scores, row_ids[open_rows], k)
            out.append((query_ids[part][line], row_ids[open_rows][at], scores[line, at].astype(np.int64)))
        return tuple(map(np.concatenate, zip(*out)))

    asked = blocks.one_each(vectors.filter("asked"))
    return blocks.search(vectors.drop("asked"), asked, compare, k, F.desc("score"), "long")
