"""Groups of near-duplicate texts: all pairs whose shingle sets have a high Jaccard similarity.

Two sets that similar share at least ``l`` of their first ``n - need + l`` shingles in
any common order, where ``need`` is the least possible overlap. Shingles that many texts
have come last in the order, so few texts meet there; a text whose prefix
still holds common ones gets a longer prefix and must share more of it.

Texts with the same set are one node. A first pass links every node to the one
it shares most prefix shingles with, which joins large groups of near copies by
one link each; a second pass tests the remaining candidates between
different groups, so no link that joins two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from ballotbox.llm.components import components
from ballotbox.llm.tables import saved, small, unused
from ballotbox.llm.text import LOWER, bound_batches, ngrams, slices, span_hashes, words

WORDS = 5
#: Least similarity in hundredths.
PERCENT = 75
#: The most frequent shingles that the common order puts last. Others keep the order of their hash, which costs only time.
COMMON_SHINGLES = 200_000
#: A shingle counts as common from so many texts on.
COMMON_TEXTS = 8
#: Most shared shingles asked of a prefix.
MOST_SHARED = 8
MAP_WORDS = 8


_MAPS = [f"map{i}" for i in range(MAP_WORDS)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than :data:`WORDS` words make one shingle."""
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(LOWER[data], starts, ends)
    runs, bounds = ngrams(hashes, first, WORDS)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    whole = dict(zip(short.tolist(), span_hashes(hashes, first[short], first[short + 1])))
    runs = runs.view(np.int64)
    return [np.array([whole[i]]).view(np.int64) if i in whole else np.unique(runs[a:b]) for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()))]


def least_overlap(size: int) -> int:
    """Shingles that a set of this size shares with any set similar enough."""
    return -(-PERCENT * size // 100)


def prefix(shingles: np.ndarray, common: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, int]:
    """First shingles of a set in the common order, and how many of them a similar set must share.

    ``common`` holds the common shingles (sorted) and ``texts`` how many texts have each. A prefix that
    reaches the common ones goes on while the next would bring at most twice as many candidates.
    """
    need = least_overlap(len(shingles))
    spare = len(shingles) - need
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    is_common = common[at] == shingles if len(common) else np.zeros(len(shingles), bool)
    rare = shingles[~is_common]
    if len(rare) > spare:
        return rare[: spare + 1], 1
    cost = texts[at[is_common]]
    order = np.argsort(cost, kind="stable")
    last = spare - len(rare)
    cheap = int((cost[order][last + 1 :] <= 2 * cost[order][last]).sum())
    shared = min(need, MOST_SHARED, 1 + cheap)
    return np.concatenate([rare, shingles[is_common][order]])[: spare + shared], shared


def parity_maps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set :data:`MAP_WORDS` 64-bit words whose bits tell if an odd number of shingles falls on them.

    Two maps differ in at most as many bits as the sets differ in shingles.
    """
    bits = MAP_WORDS * 64
    counts = np.stack([np.bincount(s & (bits - 1), minlength=bits) for s in sets])
    return np.packbits((counts & 1).astype(bool), axis=1).view(np.int64)


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, sorted, with their numbers of texts.

    Shingles are counted in each batch of texts; those that a batch has once only are not passed on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.concatenate(shingle_sets(data, offsets)) for _, data, offsets in slices(batch.column(0))]
            if sets:
                found, times = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[times > 1]), pa.array(times[times > 1])], ["shingle", "texts"])

    counted = texts.select("text").mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    top = counted.filter(F.col("texts") >= COMMON_TEXTS).orderBy(F.desc("texts"), "shingle").limit(COMMON_SHINGLES).toArrow().sort_by("shingle")
    return top["shingle"].to_numpy(), top["texts"].to_numpy()


def text_prefixes(texts: DataFrame) -> DataFrame:
    """``id``, ``size`` and ``signature`` of each text's set, its ``prefix`` and the ``shared`` shingles asked of it."""
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets)
                sizes = np.array([len(s) for s in sets])
                ends = np.cumsum(sizes)
                joined = np.concatenate(sets).view(np.uint64)
                signatures = span_hashes(joined, ends - sizes, ends).view(np.int64)
                firsts = [prefix(s, *common.value) if len(s) else (s, 0) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[rows], pa.array(sizes), pa.array(signatures), pa.array([p for p, _ in firsts], pa.list_(pa.int64())),
                        pa.array([n for _, n in firsts], pa.int32()), *(pa.array(m) for m in parity_maps(sets).T),
                    ],
                    ["id", "size", "signature", "prefix", "shared", *_MAPS],
                )

    return texts.mapInArrow(take, "id long, size long, signature long, prefix array<long>, shared int, " + ", ".join(f"{m} long" for m in _MAPS))


@arrow_udf(BooleanType())
def similar(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether the whole shingle sets of two texts are similar enough."""
    out = []
    for (rows, *ones) in slices(one):
        sets = shingle_sets(*ones)
        for (_, *others), start in zip(slices(other[rows], 1), range(len(sets))):
            both = np.concatenate([sets[start], *shingle_sets(*others)])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= PERCENT * (len(both) - shared))
    return pa.array(out, pa.bool_())


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole shingle sets are similar enough.

    Texts travel rather than their sets, which are larger; few pairs are sent to
    the texts, many are joined.
    """
    pairs = saved(pairs.select("a", "b"), "jaccard")
    others = saved(pairs.select("b").distinct(), "jaccard")
    one = texts.join(small(pairs), F.col("id") == F.col("a")).select("a", "b", F.col("text").alias("one"))
    other = texts.join(small(others), F.col("id") == F.col("b")).select("b", F.col("text").alias("other"))
    return saved(one.join(other, "b").filter(similar("one", "other")).select("a", "b"), "jaccard")


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, ``times`` they meet in their prefixes) that can still be similar enough.

    Of the set whose prefix ends first, only the ``rest`` can hold more shared shingles than those counted.
    """
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(c if c == "node" else f"{c}_{side}") for c in sets.columns)).withColumnRenamed("node", side), side)
    most = F.col("times") + F.greatest("rest_a", "rest_b")
    enough = (100 + PERCENT) * most >= PERCENT * (F.col("size_a") + F.col("size_b"))
    return pairs.filter(enough & (F.col("times") >= F.least("shared_a", "shared_b"))).select("a", "b")


def closest_links(index: DataFrame, sets: DataFrame) -> DataFrame:
    """For each node, the smallest-numbered partner of its prefix shingles that it meets most often, if often enough."""
    pairs = index.filter("node <> hub").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
    best = pairs.groupBy("node").agg(F.max(F.struct("times", F.negate("hub").alias("hub"))).alias("best"))
    return _possible(best.select(F.col("node").alias("a"), F.negate("best.hub").alias("b"), "best.times"), sets)


def links_between(index: DataFrame, groups: DataFrame, sets: DataFrame, maps: DataFrame) -> DataFrame:
    """Candidate pairs of nodes in different groups that share enough of their prefixes.

    For each shingle the largest group's nodes are only compared with nodes of
    other groups, so near copies that are joined already are never paired again; ``maps`` has
    each node's ``size`` and parity map, which rule out most pairs that differ too much.
    """
    placed = saved(index.drop("hub").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "jaccard")
    counts = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("nodes"))
    largest = counts.groupBy("shingle").agg(F.max(F.struct("nodes", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
    mixed = placed.join(largest.filter("groups > 1").select("shingle", F.col("top.component").alias("main")), "shingle")
    mixed = saved(mixed.join(maps, "node"), "jaccard")
    apart, others = mixed.filter("component <> main"), mixed.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "component", *_MAPS)))
    differing = reduce(add, (F.bit_count(F.col(m).bitwiseXOR(F.col(f"other_{m}"))) for m in _MAPS))
    fits = (
        (F.col("component") != F.col("other_component"))
        & ((F.col("other_component") == F.col("main")) | (F.col("node") < F.col("other_node")))
        & (100 * F.least("size", "other_size") >= PERCENT * F.greatest("size", "other_size"))
        & ((100 + PERCENT) * differing <= (100 - PERCENT) * (F.col("size") + F.col("other_size")))
    )
    pairs = apart.join(others, "shingle").filter(fits).select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
    return _possible(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times")), sets)


def grouped_texts(texts: DataFrame) -> DataFrame:
    """``node``, ``size`` of its set and ``component`` (the smallest node reachable by links) for each text.

    ``texts`` has ``id``, a whole number that no two rows share, and ``text``.
    """
    bound_batches(texts.sparkSession)
    prefixes = saved(text_prefixes(texts), "jaccard")
    nodes = saved(prefixes.filter("size > 0").groupBy("signature").agg(F.min("id").alias("node")), "jaccard")
    copies = saved(prefixes.select("id", "signature").join(nodes, "signature").filter("id <> node").select("id"), "jaccard")
    entries = prefixes.join(small(copies), "id", "left_anti").select(F.explode("prefix").alias("shingle"), F.col("id").alias("node"))
    met = entries.groupBy("shingle").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("nodes")).filter("nodes > 1").drop("nodes")
    index = saved(entries.join(met, "shingle"), "jaccard")
    sets = prefixes.select(F.col("id").alias("node"), "size", (F.col("size") - F.size("prefix")).alias("rest"), "shared")
    first = verified(closest_links(index, sets), texts)
    second = verified(links_between(index, components(first), sets, prefixes.select(F.col("id").alias("node"), "size", *_MAPS)), texts)
    groups = components(first.union(second))
    placed = nodes.join(groups, "node", "left").select("signature", F.coalesce("component", "node").alias("component"))
    return (
        prefixes.select("id", "size", F.when(F.col("size") > 0, F.col("signature")).alias("signature"))
        .join(placed, "signature", "left")
        .select(F.col("id").alias("node"), "size", F.coalesce("component", "id").alias("component"))
    )


def repeated_ids(ids: DataFrame) -> DataFrame:
    """Each ``id`` that several rows have, and null if any row has it."""
    return saved(ids.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1 OR id IS NULL").select("id"), "jaccard")


def _text_key(id_column: Column, text_column: Column) -> Column:
    """A number for a text whose id other rows have too."""
    return F.xxhash64(id_column, text_column)


def group_members(documents: DataFrame, id_column: str, text_column: str, again: DataFrame) -> DataFrame:
    """``id``, ``node``, ``size`` and ``component_id`` of each distinct id and text.

    ``again`` has the :func:`repeated_ids`; their texts are told apart by a hash (``repeated`` is true), all others by
    their id. ``is_first`` marks the text with the smallest id of each group.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    again = small(again.select(F.col("id").alias("again")))
    same = F.col("id").eqNullSafe(F.col("again"))
    keyed = rows.join(again, same, "left_semi").withColumn("node", _text_key(F.col("id"), F.col("text")))
    keyed = saved(keyed.groupBy("node").agg(F.first("id").alias("known"), F.first("text").alias("text")), "jaccard")
    texts = rows.join(again, same, "left_anti").union(keyed.select("node", "text"))
    names = small(keyed.select("node", "known", F.lit(True).alias("repeated")))
    grouped = grouped_texts(texts).join(names, "node", "left")
    members = saved(grouped.select(F.when(F.col("repeated"), F.col("known")).otherwise(F.col("node")).alias("id"), "node", "size", "component", F.coalesce("repeated", F.lit(False)).alias("repeated")), "jaccard")
    least = members.groupBy("component").agg(F.min("id").alias("component_id"), F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    return members.join(least, "component").select("id", "node", "size", "component_id", "repeated", (F.col("first.node") == F.col("node")).alias("is_first"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Texts are linked when their sets of 5-word shingles (A-Z in lower case) have
    a Jaccard similarity of 0.75 or more; ``component_id`` is the smallest id reachable by
    links. Null and empty texts have no shingles and no links. Ids are whole numbers;
    rows that repeat an id are each returned, and different texts under one id are
    grouped each on its own. Other columns are not read.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    again = repeated_ids(rows.select("id"))
    members = saved(group_members(documents, id_column, text_column, again), "jaccard")
    several = rows.join(small(again.select(F.col("id").alias("again"))), F.col("id").eqNullSafe(F.col("again")), "left_semi")
    several = several.select(_text_key(F.col("id"), F.col("text")).alias("node")).join(small(members.filter("repeated")), "node")
    found = members.filter("NOT repeated").unionByName(several)
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the smallest id.

    Rows that share id and text count as one, whatever their other columns hold. Different
    texts under one id stay unless another text stands for them. Texts without words stay.
    """
    again = repeated_ids(documents.select(F.col(id_column).cast("long").alias("id")))
    gone = saved(group_members(documents, id_column, text_column, again).filter(~F.col("is_first")).select("node"), "jaccard")
    repeated, node, other = unused(documents, "repeated_id", "text_node", "gone_node")
    again = small(again.select(F.col("id").alias(repeated)))
    number = F.col(id_column).cast("long")
    same = number.eqNullSafe(F.col(repeated))
    single = documents.join(again, same, "left_anti").withColumn(node, number)
    several = documents.join(again, same, "left_semi").withColumn(node, _text_key(number, F.col(text_column))).dropDuplicates([node])
    gone = small(gone).toDF(other)
    return single.union(several).join(gone, F.col(node) == F.col(other), "left_anti").select(*documents.columns)
