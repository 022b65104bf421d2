"""Hard negatives: rows of other labels that score close to an anchor's own positives.

All rows that reach a threshold with an anchor are found by a join on an inverted index.
Components are ordered so that the last ones carry little weight. The index leaves out those
of a row's last components that can't reach a threshold alone: the norms of what is left bound
their part of any product. Partial scores are added up component by component, pairs
that can't reach the threshold any more are dropped, and the rest is scored exactly. Thresholds start high and
are lowered for the anchors that have not found enough rows yet.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.llm import blocks
from ballotbox.llm.tables import saved

#: Components that are added up before the first comparison with the threshold.
STEP = 8
#: Once so small a share of the pairs is left, they are scored one by one.
FEW = 1 / 32
#: Anchors that are compared at once with the rows of their labels; few, so that they have few labels.
OF_LABELS_AT_ONCE = 64
_PAIRS_AT_ONCE = 1 << 16
_ROUNDING = 1e-9


def tails(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's components from every :data:`STEP`-th one on, and 0 for none."""
    steps = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.cumsum(np.pad(steps, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1])


class Index:
    """Rows of a block whose products with anchors can be compared with thresholds."""

    def __init__(self, rows: np.ndarray):
        """``rows`` are vectors of whole numbers."""
        self.order = np.argsort(-(rows.astype(float) ** 2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.floats, self.tails = self.rows.astype(float), tails(self.rows.astype(float))

    def reaching(self, anchors: np.ndarray, least: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and product of every allowed pair whose product is at least the anchor's ``least``."""
        anchors = anchors[:, self.order]
        floats, ends = anchors.astype(float), tails(anchors.astype(float))
        norm = ends[:, 0]
        least_of = least - _ROUNDING * norm * self.tails[:, 0].max(initial=0)
        # The anchor that is easiest to reach decides from which component on a row needs no entries.
        needed = np.where(least_of > 0, least_of / np.maximum(norm, 1e-300), -np.inf).min()
        entries = (self.tails[:, :-1] >= needed).sum(axis=1) if needed > 0 else np.full(len(self.rows), self.tails.shape[1] - 1)
        by_entries = np.argsort(-entries, kind="stable")[: np.count_nonzero(entries)]
        entries, rows, row_tails = entries[by_entries], self.floats[by_entries], self.tails[by_entries]
        partial, alive = np.zeros((len(anchors), len(rows))), allowed[:, by_entries]
        step, last = 0, self.tails.shape[1] - 1
        while step < entries.max(initial=0):
            # A comparison takes longer than adding up a few components, so there are twice as many before each.
            read = min(max(2 * step, 1), last)
            listed = int(np.searchsorted(-entries, -step, "left"))  # rows with entries for these components
            at = slice(step * STEP, read * STEP)
            partial[:, :listed] += floats[:, at] @ rows[:listed, at].T
            highest = np.outer(ends[:, read], row_tails[:listed, read])
            highest += partial[:, :listed]
            alive[:, :listed] &= highest >= least_of[:, None]
            if alive.sum() <= FEW * alive.size:
                break
            step = read
        anchor, row = np.nonzero(alive)
        row = by_entries[row]
        product = np.concatenate(
            [np.zeros(0, np.int64)]
            + [(anchors[anchor[i : i + _PAIRS_AT_ONCE]] * self.rows[row[i : i + _PAIRS_AT_ONCE]]).sum(axis=1) for i in range(0, len(row), _PAIRS_AT_ONCE)]
        )
        kept = product >= least[anchor]
        return anchor[kept], row[kept], product[kept]

    def lowered(self, anchors: np.ndarray, allowed: np.ndarray, start: np.ndarray, enough: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of each anchor above the first threshold, from ``start`` downwards, at which it has ``enough``.

        ``enough(open, least, anchor, product)`` tells for each open anchor whether the
        pairs found suffice (``anchor`` counts within ``open``).
        """
        bound = np.sqrt((anchors.astype(float) ** 2).sum(axis=1)) * self.tails[:, 0].max(initial=0) + 1
        least, gap, open_, found = start.astype(float), bound / 8, np.arange(len(anchors)), []
        while len(open_):
            anchor, row, product = self.reaching(anchors[open_], least[open_], allowed[open_])
            done = enough(open_, least[open_], anchor, product) | (least[open_] < -bound[open_])
            found.append((open_[anchor[done[anchor]]], row[done[anchor]], product[done[anchor]]))
            open_ = open_[~done]
            least[open_] -= gap[open_]
            gap *= 2
        return tuple(map(np.concatenate, zip(*found)))


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` of each group: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) < k]


def _whole(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).astype(np.int64).reshape(-1, width)


def _block(compare: Callable) -> Callable[[pa.Table, pa.Table], tuple]:
    """Compare two blocks, some anchors at once: ``compare(index, anchors, vectors, ids, same_label, other)``."""

    def both(anchors: pa.Table, rows: pa.Table) -> tuple:
        width, ids, label = rows["width"][0].as_py(), rows["id"].to_numpy(), rows["label"].to_numpy()
        index, out = Index(_whole(rows["vector"], width)), []
        for at in range(0, len(anchors), blocks.QUERIES_AT_ONCE):
            part = anchors.slice(at, blocks.QUERIES_AT_ONCE)
            own = part["id"].to_numpy()
            same = part["label"].to_numpy()[:, None] == label
            anchor, row, product = compare(index, part, _whole(part["vector"], width), ids, same, own[:, None] != ids)
            out.append((own[anchor], ids[row], product))
        return tuple(map(np.concatenate, zip(*out)))

    return both


def _by_label(both: Callable[[pa.Table, pa.Table], tuple]) -> Callable[[pa.Table, pa.Table], tuple]:
    """``both`` for pairs that must share their label: some anchors of equal or neighbouring labels at a time, with the rows of these labels only."""

    def each(anchors: pa.Table, rows: pa.Table) -> tuple:
        anchors, found = anchors.sort_by("label"), [(np.zeros(0, np.int64),) * 3]
        for at in range(0, len(anchors), OF_LABELS_AT_ONCE):
            part = anchors.slice(at, OF_LABELS_AT_ONCE)
            same = rows.filter(pc.is_in(rows["label"], value_set=part["label"]))
            if len(same):
                found.append(both(part, same))
        return tuple(map(np.concatenate, zip(*found)))

    return each


def positives(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of each anchor's own label that score highest with it, as ``blocks.search`` returns them."""

    def compare(index: Index, part: pa.Table, vectors: np.ndarray, ids: np.ndarray, same: np.ndarray, other: np.ndarray) -> tuple:
        start = np.sqrt((vectors.astype(float) ** 2).sum(axis=1)) * np.median(index.tails[:, 0]) / 2
        anchor, row, product = index.lowered(vectors, same & other, start, lambda open_, least, anchor, _: np.bincount(anchor, minlength=len(open_)) >= k)
        best = first_of_each(anchor, product, ids[row], k)
        return anchor[best], row[best], product[best]

    return blocks.search(rows, anchors, _by_label(_block(compare)), k, F.desc("score"), "long")


def near_scores(rows: DataFrame, anchors: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """For each positive score of each anchor (``scores``), the first ``k`` rows of other labels between ``low`` and ``high`` percent of it."""

    def compare(index: Index, part: pa.Table, vectors: np.ndarray, ids: np.ndarray, same: np.ndarray, other: np.ndarray) -> tuple:
        scores = part["scores"].to_pylist()
        wide = max(map(len, scores))
        # Missing scores get a window that nothing fits.
        windows = np.array([[(-(-low * s // 100), high * s // 100) for s in x] + [(0, -1)] * (wide - len(x)) for x in scores], np.int64).reshape(-1, wide, 2)
        least, most = windows[..., 0], windows[..., 1]

        def enough(open_: np.ndarray, reached: np.ndarray, anchor: np.ndarray, product: np.ndarray) -> np.ndarray:
            full = (least[open_] > most[open_]) | (reached[:, None] <= least[open_])
            for w in range(wide):
                inside = (product >= least[open_][anchor, w]) & (product <= most[open_][anchor, w])
                full[:, w] |= np.bincount(anchor[inside], minlength=len(open_)) >= k
            return full.all(axis=1)

        start = np.where(least <= most, most, np.iinfo(np.int64).max).min(axis=1)
        anchor, row, product = index.lowered(vectors, ~same & other, start, enough)
        chosen = [np.zeros(0, np.int64)]
        for w in range(wide):
            inside = np.flatnonzero((product >= least[anchor, w]) & (product <= most[anchor, w]))
            chosen.append(inside[first_of_each(anchor[inside], product[inside], ids[row[inside]], k)])
        best = np.unique(np.concatenate(chosen))
        return anchor[best], row[best], product[best]

    return blocks.compared(rows, anchors, _block(compare), "long")


def hard_negatives(vectors: DataFrame, asked, of_each: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its best positives, the negatives that come closest from below.

    ``vectors`` has ``id``, ``label`` and ``vector`` (whole numbers); rows with nulls in
    them take no part, and vectors are only compared with those of the same length. Anchors are the rows
    for which ``asked`` holds. Their positives are the ``of_each`` other rows of the same label with the highest
    inner products, their negatives rows of other labels whose product is ``low`` to ``high``
    percent of the positive's. Ties go to smaller ids. An anchor that repeats an id counts once; other
    rows that repeat an id count each time. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; positives without any negative have no rows.
    """
    rows = vectors.select("id", "label", "vector").filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()))
    anchors = rows.filter(asked).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")
    chosen = positives(rows, anchors, of_each).select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = saved(chosen, "negatives")
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    found = near_scores(rows, saved(anchors.join(scores, "id"), "negatives"), negatives, low, high)
    paired = found.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(chosen, "anchor_id")
    fits = paired.filter((F.col("positive_score") * low <= F.col("negative_score") * 100) & (F.col("negative_score") * 100 <= F.col("positive_score") * high))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return fits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
