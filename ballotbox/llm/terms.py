"""Hashed terms of whole texts, and bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from ballotbox.llm.text import LOWER, bound_batches, slices, span_hashes, words

#: Bytes of the word beginnings that count as terms, so that word forms share a term.
STEM_BYTES = 4

#: From bytes and offsets of some texts, the text and the term of each occurrence.
Terms = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words without outer punctuation's last byte, and word beginnings, as 64-bit hashes."""
    lower = LOWER[data]
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    letter = (lower > 127) | ((lower >= 97) & (lower <= 122))
    before = np.concatenate([[0], np.cumsum(letter)])
    # Cut punctuation at the end: the word ends after its last letter if only a few other bytes follow.
    for _ in range(3):
        ends = np.where((ends - starts > 1) & (before[ends] == before[ends - 1]), ends - 1, ends)
    stems = span_hashes(lower, starts, np.minimum(starts + STEM_BYTES, ends)) ^ np.uint64(1)
    return np.concatenate([text, text]), np.concatenate([span_hashes(lower, starts, ends), stems])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int, text_terms: Terms, buckets: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Terms (distinct bucket numbers and how often each occurs) and labels of at most ``rows`` documents of either label.

    Rows of ``labels`` for which ``learn`` holds are taken in the order of a hash of their id, up
    to ``rows`` of label 0 and as many of label 1; only their texts reach Python, and
    only their distinct terms reach the driver, however long they are.
    """
    bound_batches(documents.sparkSession)
    known = labels.filter(learn).select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows) for value in (0, 1)]
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen[0].union(chosen[1])), "id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch.column(0)):
                text, terms = text_terms(data, offsets)
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(len(offsets)))
                numbers = (terms % np.uint64(buckets)).astype(np.int32)[order]
                counted = [np.concatenate(np.unique(numbers[a:b], return_counts=True)).astype(np.int32).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(counted, pa.binary()), *(batch.column(i)[part] for i in (1, 2))], ["terms", "id", "label"])

    found = texts.select("text", F.col("id").cast("long"), "label").mapInArrow(collect, "terms binary, id long, label int").toArrow().sort_by("id")
    return [tuple(np.frombuffer(t, np.int32).reshape(2, -1)) for t in found["terms"].to_pylist()], found["label"].to_numpy()


def text_scorer(spark: SparkSession, score: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    """A function of a text column, from one that scores bytes and offsets of some texts."""
    bound_batches(spark)

    @arrow_udf(DoubleType())
    def scored(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(score(data, offsets) for _, data, offsets in slices(text))]), pa.float64())

    return scored
