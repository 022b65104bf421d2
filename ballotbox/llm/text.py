"""Texts of an Arrow column as flat arrays: words, their hashes, runs of words and hashes of any span.

Everything works on the UTF-8 bytes of many texts at once, so the cost is a few
array operations per byte and memory is bounded by :data:`SLICE_BYTES` (or by
the one text that is longer). Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes.
SLICE_BYTES = 1 << 19
#: A batch sent to Python holds at most about this many bytes.
BATCH_BYTES = 4 << 20

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False
#: A-Z in lower case, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def bound_batches(spark, limit: int = BATCH_BYTES) -> None:
    """Limit the bytes of each batch that Spark sends to Python, so that long texts don't add up."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(limit))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, b, np.uint64))])
            for b in (_BASE, _UNBASE)
        )
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span: equal content, equal hash, wherever it stands."""
    powers, inverse = _base_powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (or binary values) of a column, and the offsets (one more than texts) at which each begins."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes together: their rows, bytes and offsets."""
    data, offsets = flat(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets at which each text's words begin among them."""
    inside = IS_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first], stops[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` (``count`` numbers) for each pair, joined."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, joined: int = 1) -> pa.Array:
    """Slices of ``data``, which may overlap, as binary values of ``joined`` slices each."""
    ends = np.concatenate([[0], np.cumsum(sizes)[joined - 1 :: joined]]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[ragged(starts, sizes)])])


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie within one text, and the offsets of each text's runs."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    starts = ragged(first[:-1], counts)
    return span_hashes(hashes, starts, starts + n), np.concatenate([[0], np.cumsum(counts)])
