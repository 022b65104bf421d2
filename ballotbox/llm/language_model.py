"""Stupid-backoff scores of texts under n-gram counts of a whole corpus.

Texts are taken in slices. A slice sends each of its distinct n-grams once, with
its count, to the part of the count table that the n-gram's hash names, and gets the
corpus count back, so the most frequent n-gram costs one entry per slice. The
slice then scores its texts. Words travel as numbers within the slice. There is a
count table for each length of n-grams, and a task works on one length at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.text import LOWER, bound_batches, mix, slices, span_hashes, words

#: Longest n-grams counted. Each further order sends nearly as many entries again as there are words.
ORDER = 3
#: Factor for every step back to a shorter n-gram.
BACKOFF = 0.4
#: An n-gram seen less often counts as unseen: its only occurrence is the text's own.
LEAST_SEEN = 2
#: Bytes of text in a slice, and bytes of text for each part of a count table.
SLICE, PART = 16 << 20, 16 << 20
#: Bits of an n-gram's hash that name it. Of ``n`` distinct n-grams, about ``n / 2**KEY_BITS`` share another's count.
KEY_BITS = 56
_TOTAL = np.zeros(1, np.uint64)  # stands for the number of all words
_ROW = "place long, slice long, size int, one binary, two binary, three binary, four binary"


def grams(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the keys of all n-grams, and the words at which they end; one length is open at a time."""
    reach = np.full(len(hashes), ORDER, np.uint8)  # length of the longest n-gram that ends at a word
    for n in range(1, ORDER):
        reach[first[:-1][np.diff(first) >= n] + n - 1] = n
    found = hashes
    for n in range(1, ORDER + 1):
        if n > 1:
            longer = found * np.uint64(0x9E3779B97F4A7C15)
            longer[1:], longer[:1] = longer[:-1], 0
            longer += hashes
            found = mix(longer)
            del longer
        ends = np.flatnonzero(reach >= n).astype(np.int32)  # a slice has fewer words
        yield n, found[ends] >> np.uint64(64 - KEY_BITS), ends


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of many texts, and the offsets at which each text's words begin; few bytes are open at a time."""
    hashes, counts = [], [np.zeros(1, np.int64)]
    for _, data, offsets in slices(column):
        starts, ends, first = words(data, offsets)
        hashes.append(span_hashes(LOWER[data], starts, ends))
        counts.append(np.diff(first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _planes(values: np.ndarray) -> bytes:
    """Bytes of all values by place, which compresses sorted or small numbers; their size goes first."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _rows(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    columns = list(zip(*rows)) or [[]] * 7
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in _ROW.split(", ")])


def _counted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and how often each is there; sorts ``found`` in place."""
    found.sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    return found[new], np.diff(np.flatnonzero(new), append=len(found))


def send(texts: DataFrame, parts: int) -> DataFrame:
    """For each slice of texts its n-gram counts by part of the tables, and the slice itself."""

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, _, _ in slices(batch.column(1), SLICE):
                number += 1
                hashes, first = word_hashes(batch.column(1)[rows])
                types, tokens = np.unique(hashes, return_inverse=True)
                common = np.argsort(-np.bincount(tokens), kind="stable")  # small numbers for frequent words
                types, tokens = types[common], np.argsort(common).astype(np.int32)[tokens]
                ids = batch.column(0)[rows].to_numpy(zero_copy_only=False).astype(np.int64)
                own = (-number, number, 0, _planes(tokens), _planes(np.diff(types, prepend=np.uint64(0))), first.astype(np.int64).tobytes(), ids.tobytes())
                yield from _rows([own]).to_batches()
                del types, tokens, common, own
                for n, found, _ in grams(hashes, first):
                    found, times = _counted(found)
                    if n == 1:
                        found, times = np.concatenate([_TOTAL, found]), np.concatenate([[len(hashes)], times])
                    bounds = np.searchsorted(found // np.uint64(-(-(1 << KEY_BITS) // parts)), np.arange(parts + 1))
                    sent = [(n * parts + part, number, n, _planes(np.diff(found[a:b], prepend=np.uint64(0))), _planes(times[a:b]), None, None) for part, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                    yield from _rows(sent).to_batches()

    return texts.mapInArrow(sliced, _ROW)


def count(asked: pa.Table) -> pa.Table:
    """Answer all slices that ask one part of a count table; a slice's own row passes on."""
    if asked["size"][0].as_py() == 0:
        return asked
    hashes = [np.cumsum(_unplanes(b, np.uint64), dtype=np.uint64) for b in asked["one"].to_pylist()]
    times = np.concatenate([_unplanes(b, np.int64) for b in asked["two"].to_pylist()])
    _, at = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(at, times).astype(np.int64)[at] if len(at) else times
    ends = np.cumsum([len(h) for h in hashes])
    keys = zip(*(asked[c].to_pylist() for c in ("place", "slice", "size")), [0, *ends], ends)
    return _rows([(*key, _planes(totals[a:b]), None, None, None) for *key, a, b in keys])


def score(answered: pa.Table) -> pa.Table:
    """Score the texts of one slice from the corpus counts of its n-grams."""
    own, *answers = sorted(answered.to_pylist(), key=lambda row: (row["size"], row["place"]))
    first, ids = (np.frombuffer(own[c], np.int64) for c in ("three", "four"))
    hashes = np.cumsum(_unplanes(own["two"], np.uint64), dtype=np.uint64)[_unplanes(own["one"], np.int32)]
    chance, before = np.ones(len(hashes)), None
    for n, found, ends in grams(hashes, first):
        times = np.concatenate([_unplanes(a["one"], np.int64) for a in answers if a["size"] == n])
        if n == 1:
            before, times = np.full(len(hashes), times[0]), times[1:]
        order = np.argsort(found).astype(np.int32)
        found = found[order]
        place = np.zeros(len(found), np.int32)  # of each n-gram's count among the answers, in order
        np.cumsum(found[1:] != found[:-1], out=place[1:])
        del found
        seen = np.empty(len(place), np.int64)
        seen[order] = times[place]
        del order, place, times
        context = before[ends - 1] if n > 1 else before
        chance[ends] = np.where((seen >= LEAST_SEEN) | (n == 1), seen / np.maximum(context, 1), BACKOFF * chance[ends])
        before = np.zeros(len(hashes), np.int64)
        before[ends] = seen
    sums = np.concatenate([[0.0], np.cumsum(np.log(chance))])[first]
    return pa.table({"id": ids, "n_words": np.diff(first), "log_score": np.diff(sums)})


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text under the n-grams of all texts of ``documents``.

    Returns the id, ``n_words``, ``log_score`` (sum of the natural logarithms of all words' scores) and
    ``mean_log_score`` (per word; null without words). Words are split at white space, A-Z in
    lower case. Null and empty texts have no words and a sum of 0. Repeated rows count and
    are scored each. Ids are whole numbers; other columns are not read.
    """
    spark = documents.sparkSession
    bound_batches(spark, SLICE)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(math.ceil(size / PART), int(spark.conf.get("spark.sql.shuffle.partitions")))
    scored = send(texts, parts).groupBy("place").applyInArrow(count, _ROW).groupBy("slice").applyInArrow(score, "id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))).withColumnRenamed("id", id_column)
