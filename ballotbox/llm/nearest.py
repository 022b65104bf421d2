"""Approximate nearest neighbours from randomly rotated one-bit codes.

Vectors are centred, rotated at random and reduced to the signs of their
components. Signs, length and how well the signs fit the vector give an unbiased
estimate of the distance to any query, with an error bound. Vectors whose
lower bound stays above the k-th best distance found are passed over; the
others are measured on the original vectors.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.llm import blocks

#: Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 1.9
#: For each of the k results, so many of the best estimates are measured first to set the bar.
FIRST_MEASURED = 4
SEED = 20_260
_PAIRS_AT_ONCE = 100_000


@functools.lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, width)))[0]


def encode(vectors: np.ndarray, center: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the center, and cosine between a vector and its signs."""
    turned = (vectors - center) @ rotation(vectors.shape[1])
    length = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, fit, 1)


def estimate(queries: np.ndarray, center: np.ndarray, codes: np.ndarray, length: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated squared distances (queries x rows) and the most by which they may be too large."""
    width = queries.shape[1]
    turned = (queries - center) @ rotation(width)
    reach = np.linalg.norm(turned, axis=1)[:, None]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    product = (turned.astype(np.float32) @ signs.T) / np.sqrt(width) / fit
    slack = CONFIDENCE * reach * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(width - 1, 1))
    return length**2 + reach**2 - 2 * length * product, 2 * length * slack


def build_index(vectors: DataFrame) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Codes of all vectors (``id``, ``vector``), and the mean vector of each length, which the codes refer to."""
    means = vectors.select(F.size("vector").alias("width"), F.posexplode("vector")).groupBy("width", "pos").agg(F.avg("col").alias("mean"))
    centers: dict[int, np.ndarray] = {}
    for width, pos, mean in means.collect():
        centers.setdefault(width, np.zeros(width))[pos] = mean

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                code, length, fit = encode(blocks.matrix(pa.chunked_array([part.column("vector")]), width), centers[width])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(length), pa.array(fit)], ["id", "vector", "code", "length", "fit"])

    return vectors.mapInArrow(coded, "id long, vector array<double>, code binary, length double, fit double"), centers


def nearest(rows: DataFrame, is_query: Column, k: int, id_column: str, vector_column: str) -> DataFrame:
    """For every row that ``is_query`` picks, about the ``k`` nearest other rows by Euclidean distance.

    Every row is indexed. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the exact distance in double precision, ties to smaller ids.
    Vectors that are null, empty, all zero or hold null or non-finite components
    take no part, and only vectors of the same length are compared. A repeated id
    is asked once and found as often as it is there, but never by itself.
    """
    vectors = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    vectors = vectors.filter(blocks.usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    index, centers = build_index(vectors.select("id", "vector"))

    def compare(asked: pa.Table, given: pa.Table) -> tuple:
        width = len(asked["vector"][0])
        queries, block = blocks.matrix(asked["vector"], width), blocks.matrix(given["vector"], width)
        query_ids, row_ids = asked["id"].to_numpy(), given["id"].to_numpy()
        codes = np.frombuffer(b"".join(given["code"].to_pylist()), np.uint8).reshape(len(block), -1)
        length, fit = given["length"].to_numpy(), given["fit"].to_numpy()
        out = []
        for start in range(0, len(queries), blocks.QUERIES_AT_ONCE):
            part = slice(start, start + blocks.QUERIES_AT_ONCE)
            about, slack = estimate(queries[part], centers[width], codes, length, fit)
            about[query_ids[part, None] == row_ids] = np.inf
            exact = np.full(about.shape, np.inf)
            first = min(FIRST_MEASURED * k, len(block))
            _measure(exact, queries[part], block, np.argpartition(about, first - 1, axis=1)[:, :first] if first < len(block) else np.tile(np.arange(len(block)), (len(about), 1)), about)
            bar = np.partition(exact, min(k, len(block)) - 1, axis=1)[:, min(k, len(block)) - 1]
            line, at = np.nonzero((about - slack <= bar[:, None] ** 2) & np.isinf(exact) & np.isfinite(about))
            _measure_pairs(exact, queries[part], block, line, at)
            line, at = blocks.best(-exact, row_ids, k)
            out.append((query_ids[part][line], row_ids[at], exact[line, at]))
        return tuple(map(np.concatenate, zip(*out)))

    asked = blocks.one_each(vectors.filter("asked"))
    return blocks.search(index, asked, compare, k, F.asc("score"), "double")


def _measure(exact: np.ndarray, queries: np.ndarray, block: np.ndarray, chosen: np.ndarray, about: np.ndarray) -> None:
    """Fill in the distances of the chosen rows of each query, but for the query itself."""
    line, at = np.repeat(np.arange(len(chosen)), chosen.shape[1]), chosen.ravel()
    other = np.isfinite(about[line, at])
    _measure_pairs(exact, queries, block, line[other], at[other])


def _measure_pairs(exact: np.ndarray, queries: np.ndarray, block: np.ndarray, line: np.ndarray, at: np.ndarray) -> None:
    for start in range(0, len(line), _PAIRS_AT_ONCE):
        i, j = line[start : start + _PAIRS_AT_ONCE], at[start : start + _PAIRS_AT_ONCE]
        exact[i, j] = np.sqrt(((queries[i] - block[j]) ** 2).sum(axis=1))
