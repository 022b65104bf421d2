"""Remove passages that several documents share, keeping the first occurrence.

Texts are cut into sentences, and every run of several consecutive sentences is
hashed. A run that stands somewhere else first (by document id, then by place) is
removed. Long sentences are cut after the word with the smallest hash in each window
of a few words. Away from its edges a shared passage is thus cut alike whatever
surrounds it, and any passage of over 50 words holds a common run, however it is punctuated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from ballotbox.llm.tables import saved, unused
from ballotbox.llm.text import bound_batches, flat, slices, span_hashes, words

#: Sentences in a run, and the words it has at least; shorter runs go on until they do.
RUN_SENTENCES, RUN_WORDS = 3, 20
#: Words in a sentence at most. Two texts that share ``4 * LONGEST + RUN_WORDS - 2`` words share a run.
LONGEST = 8
ENDS = np.isin(np.arange(256), list(b".!?"))


def cut_long(closes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """``closes`` and, in each window of :data:`LONGEST` words without one, the word with the smallest hash.

    The last word of every text closes, so no window that reaches into another text adds a cut.
    """
    keys = np.where(closes, np.uint64(0), hashes)
    padded = np.pad(keys, LONGEST - 1)
    lowest = np.minimum.reduce([padded[i : len(padded) - LONGEST + 1 + i] for i in range(LONGEST)])
    return closes | (np.maximum.reduce([lowest[i : i + len(keys)] for i in range(LONGEST)]) == keys)


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte, end (where the next sentence begins) and hash of every run of sentences."""
    starts, ends, first = words(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = span_hashes(data, starts, ends)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    closes = ENDS[data[ends - 1]]
    closes[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    closes[first[1:][first[1:] > first[:-1]] - 1] = True
    stop = np.flatnonzero(cut_long(closes, hashes)) + 1  # word after each sentence
    begin = np.concatenate([[0], stop[:-1]])
    text = np.searchsorted(first, begin, "right") - 1
    last = np.maximum(np.arange(len(stop)) + RUN_SENTENCES - 1, np.searchsorted(stop, begin + RUN_WORDS))
    whole = np.flatnonzero(last < np.searchsorted(stop, first[1:], "right")[text])
    begin, end, text = begin[whole], stop[last[whole]], text[whole]
    following = np.append(starts, len(data))[end]
    return text, starts[begin], np.minimum(following, offsets[1:][text]), span_hashes(hashes, begin, end)


def find_runs(texts: DataFrame) -> DataFrame:
    """``run`` (hash), ``id`` and ``start`` of every run of sentences of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch.column(1)):
                text, start, _, run = runs(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), batch.column(0)[rows].take(pa.array(text)), pa.array((start - offsets[text]).astype(np.int32))], ["run", "id", "start"])

    return texts.mapInArrow(find, "run long, id long, start int")


@arrow_udf(StringType())
def cut(text: pa.Array, repeated: pa.Array) -> pa.Array:
    """Texts without the runs listed as ``start`` and ``run``; a text without a list stays as it is."""
    out = text.to_pylist()
    listed = np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False))
    data, offsets = flat(text.take(pa.array(listed)))
    of, start, end, run = runs(data, offsets)
    for i, row in enumerate(listed.tolist()):
        wanted = {(r["start"], r["run"]) for r in repeated[row].as_py()}
        keep = np.ones(offsets[i + 1] - offsets[i], bool)
        for k in range(*np.searchsorted(of, [i, i + 1])):
            if (int(start[k] - offsets[i]), int(run[k].astype(np.int64))) in wanted:
                keep[start[k] - offsets[i] : end[k] - offsets[i]] = False
        out[row] = data[offsets[i] : offsets[i + 1]][keep].tobytes().decode("utf-8")
    return pa.array(out, pa.string())


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with every passage removed from ``text_column`` that stands in an earlier place.

    All rows and columns stay; a text that repeats others throughout becomes
    empty, nulls and texts too short for a run stay as they are. Ids are whole numbers. Rows that
    repeat an id are one document: identical ones stay identical.
    """
    bound_batches(documents.sparkSession)
    found = find_runs(documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")))
    firsts = found.groupBy("run").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1").drop("times")
    # Written first, so that Spark can split a run that very many texts have when it joins.
    later = found.join(saved(firsts, "repeats"), "run").filter(F.struct("id", "start") != F.col("first"))
    key, repeated = unused(documents, "repeat_id", "repeated")
    listed = later.groupBy(F.col("id").alias(key)).agg(F.collect_set(F.struct("start", "run")).alias(repeated))
    return documents.join(listed, F.col(id_column) == F.col(key), "left").withColumn(text_column, cut(F.col(text_column), F.col(repeated))).select(*documents.columns)
