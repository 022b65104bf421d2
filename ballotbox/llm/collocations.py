"""Phrases whose words stand together more often than chance, per language.

Phrases form a weighted graph: an edge is a phrase of :data:`LONGEST` words and leads from the
node of its first words to that of its last. Only edges are counted in the texts, one from each word
on; near the end of a piece they are shorter. A node's count is what flows
out of it over longer phrases plus what ended with it, so counts of
all shorter phrases come from the counted edges. A node that passes all its
weight on to one neighbour lies inside a path and is no phrase of its own.

Most edges are rare. A phrase is at most as frequent as its words and word pairs,
so edges end where a pair is rarer than a phrase must be; maps of fixed size tell which may not be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.llm.maps import bit_map, cells, in_map
from ballotbox.llm.tables import saved
from ballotbox.llm.text import LOWER, bound_batches, gather, mix, ragged, slices, span_hashes

#: Words in a phrase at most, its least count, and the phrases returned for each language.
LONGEST, LEAST, TOP = 5, 100, 2000
#: Language of texts that have none.
UNKNOWN = "und"
#: Bytes of text handled at once.
SLICE = 2 << 20

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BLANKS = np.isin(np.arange(256), list(b" \t"))


class Words(NamedTuple):
    """Words of a slice of texts, in order: bytes, bounds, text, hash (which depends on the language), and whether the next word is in the same piece."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    joined: np.ndarray


def read_words(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray) -> Words:
    """Split texts at punctuation and line ends into pieces and those at blanks into words, A-Z in lower case."""
    cut = _BREAKS[data]
    inside = ~(cut | _BLANKS[data])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])[: len(data)]))
    end = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)[: len(data)])) + 1
    text, piece = np.searchsorted(offsets, start, "right") - 1, np.cumsum(cut)[start]
    joined = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)[: len(start)]
    data = LOWER[data]
    return Words(data, start, end, text, mix(span_hashes(data, start, end) ^ languages[text]), joined)


def phrases(words: Words, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """``size`` words from each ``first`` on, with one space between them."""
    wide = words.end - words.start + 1
    data = np.append(words.data, np.uint8(32))[ragged(words.start, wide)]
    stops = np.concatenate([[0], np.cumsum(wide)])
    data[stops[1:] - 1] = 32
    return gather(data, stops[first], stops[first + size] - stops[first] - 1).cast(pa.string())


def counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct hash, and how often it is there."""
    _, place, times = np.unique(hashes, return_index=True, return_counts=True)
    return place, times


def by_slice(texts: DataFrame, count: Callable[[Words, pa.Array], list], schema: str) -> DataFrame:
    """What ``count`` returns for the words of each slice of texts and their languages."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch.column("text"), SLICE):
                words = read_words(data, offsets, batch.column("mark")[rows].to_numpy().view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in count(words, batch.column("lang")[rows])], [c.split()[0] for c in schema.split(", ")])

    return texts.mapInArrow(read, schema)


def count_words(words: Words, lang: pa.Array) -> list:
    """Every distinct word with its language, cell and count."""
    place, times = counted(words.hash)
    return [lang.take(pa.array(words.text[place])), phrases(words, place, np.ones(len(place), np.int64)), cells(words.hash[place]), times]


def pairs(words: Words, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each pair of neighbours in one piece that may both be frequent."""
    known = in_map(frequent, cells(words.hash))
    first = np.flatnonzero(words.joined & known & np.append(known[1:], False)[: len(known)])
    return first, span_hashes(words.hash, first, first + 2)


def count_pairs(words: Words, frequent: np.ndarray) -> list:
    """Cell and count of every pair."""
    hashes = pairs(words, frequent)[1]
    place, times = counted(hashes)
    return [cells(hashes[place]), times]


def count_edges(words: Words, lang: pa.Array, frequent: np.ndarray, frequent_pairs: np.ndarray) -> list:
    """Every distinct edge, with its number of words and its count: from each word on, as many words as pairs are frequent."""
    first, hashes = pairs(words, frequent)
    goes_on = np.zeros(len(words.start) + LONGEST, bool)
    goes_on[first] = in_map(frequent_pairs, cells(hashes))
    first = np.flatnonzero(goes_on)
    size = 1 + np.logical_and.accumulate([goes_on[first + i] for i in range(LONGEST - 1)]).sum(axis=0)
    place, times = counted(span_hashes(words.hash, first, first + size) + size.astype(np.uint64))
    first, size = first[place], size[place]
    return [lang.take(pa.array(words.text[first])), phrases(words, first, size), size.astype(np.int32), times]


def total(rows: DataFrame, *keys: str) -> DataFrame:
    """``times`` summed for each combination of keys."""
    return rows.groupBy(*keys).agg(F.sum("times").alias("times"))


def node_counts(edges: DataFrame) -> DataFrame:
    """Counts of all phrases of 2 words and more from those of the edges: outflow and what ended there."""
    found = flow = edges.filter(F.col("words") == LONGEST)
    for size in range(LONGEST - 1, 1, -1):
        passed_on = flow.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "times")
        ended = edges.filter(F.col("words") == size).select("lang", "phrase", "times")
        flow = saved(total(passed_on.union(ended), "lang", "phrase").withColumn("words", F.lit(size)), "collocations")
        found = found.unionByName(flow)
    return found


def inside_paths(phrases: DataFrame) -> DataFrame:
    """Largest count of the phrases one word longer that begin or end with each phrase, as ``longer``."""
    size = F.col("words") - 1
    parts = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    return phrases.filter(size > 1).select("lang", F.explode(parts).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more frequent they are than their parts suggest.

    Returns ``lang, rank, phrase, a, l, r, n, score``: of all ways to cut the phrase in two, the
    one with the lowest score ``1000 * a * n / (l * r)``, where ``a``, ``l`` and ``r`` count the phrase and
    its two parts and ``n`` all words. Phrases come at least ``least`` times and never always
    within the same longer phrase. Nulls count as empty texts and as language ``und``;
    repeated rows count each time.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(F.coalesce(F.col(lang_column), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("mark", F.xxhash64("lang"))
    words = saved(total(by_slice(texts, count_words, "lang string, phrase string, cell long, times long"), "lang", "phrase", "cell"), "collocations")
    often = words.filter(F.col("times") >= least)
    frequent = spark.sparkContext.broadcast(bit_map(often))
    paired = by_slice(texts, lambda w, _: count_pairs(w, frequent.value), "cell long, times long")
    frequent_pairs = spark.sparkContext.broadcast(bit_map(total(paired, "cell").filter(F.col("times") >= least)))
    edges = by_slice(texts, lambda w, lang: count_edges(w, lang, frequent.value, frequent_pairs.value), "lang string, phrase string, words int, times long")
    counts = saved(node_counts(saved(total(edges, "lang", "phrase", "words"), "collocations")).filter(F.col("times") >= least), "collocations")

    kept = counts.join(inside_paths(counts), ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (F.col("longer") < F.col("times")))
    cuts = kept.select("lang", "phrase", F.col("times").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"), "words").select(
        "lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"), F.expr("substring_index(phrase, ' ', cut - words)").alias("right")
    )
    parts = counts.select("lang", "phrase", "times").union(often.select("lang", "phrase", "times"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.toDF("lang", side, name), ["lang", side])
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.join(sizes, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")
