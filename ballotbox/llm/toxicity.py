"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for each term, whose
products weigh pairs of terms: an insult together with a group's name can
count although neither does alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from ballotbox.llm.terms import labelled_sample, text_scorer, word_terms

#: At most so many labelled documents of each label are learnt from.
SAMPLE_ROWS = 8_000
BUCKETS = 1 << 20
#: Terms that tell the labels apart best and enter the model.
MODEL_TERMS = 1_024
#: Standard deviations by which a term must differ between the labels.
CLEAR_GAP = 5
#: So many of the best terms enter even if a small sample shows no clear difference.
LEAST_TERMS = 32
#: Terms that most documents of the sample have; they enter whatever they tell alone, since pairs may count.
COMMON_TERMS = 1_024
FACTORS = 8
#: Batches of documents that the model is fitted on; many more would learn the sample by heart.
BATCHES, BATCH_ROWS = 240, 256
STEP, DECAY, SEED = 0.02, 1e-4, 5


@dataclass
class Machine:
    """Bias, weight and factors of the chosen terms; ``place`` gives a bucket's row or -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, text: np.ndarray, terms: np.ndarray, texts: int) -> np.ndarray:
        """Chance of label 1 for each text; every term counts once however often it occurs."""
        row = self.place[terms]
        pairs = np.unique(text[row >= 0] * len(self.weights) + row[row >= 0])
        text, row = np.divmod(pairs, max(len(self.weights), 1))
        sums = np.zeros((texts, FACTORS))
        squares, linear = np.zeros(texts), np.bincount(text, self.weights[row], texts)
        np.add.at(sums, text, self.factors[row])
        squares += np.bincount(text, (self.factors[row] ** 2).sum(axis=1), texts)
        return _chance(self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def choose_terms(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Buckets whose share of documents differs most between the labels, in standard deviations, and the most common ones."""
    seen = [np.bincount(np.concatenate([d for (d, _), y in zip(documents, labels) if y == value] or [np.zeros(0, np.int64)]), minlength=BUCKETS) for value in (0, 1)]
    sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    spread = np.sqrt((seen[0] + seen[1] + 1) * (1 / sizes[0] + 1 / sizes[1]) / sizes.sum())
    gap = np.abs(seen[1] / sizes[1] - seen[0] / sizes[0]) / spread
    best = np.argsort(-gap, kind="stable")[:MODEL_TERMS]
    telling = best[(gap[best] > CLEAR_GAP) | (np.arange(len(best)) < LEAST_TERMS)]
    common = np.argsort(-(seen[0] + seen[1]), kind="stable")[:COMMON_TERMS]
    return np.union1d(telling, common[(seen[0] + seen[1])[common] > 1])


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Machine:
    """Fit by Adam on log loss. Without documents of both labels the score is the share of label 1 (0.5 without any)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    terms = choose_terms(documents, labels) if 0 < labels.sum() < len(labels) else np.zeros(0, np.int64)
    place = np.full(BUCKETS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    random = np.random.default_rng(SEED)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), FACTORS))]
    if not len(terms):
        return Machine(place, float(values[0][0]), values[1], values[2])
    present = np.zeros((len(documents), len(terms)), bool)
    for i, (document, _) in enumerate(documents):
        rows = place[document]
        present[i, rows[rows >= 0]] = True
    means, squares, steps = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    parts = max(1, len(labels) // BATCH_ROWS)
    for _ in range(-(-BATCHES // parts)):
        for batch in np.array_split(random.permutation(len(labels)), parts):
            x = present[batch].astype(np.float32)
            bias, weights, factors = values
            sums = x @ factors
            score = bias + x @ weights + ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1)) / 2
            error = (_chance(score) - labels[batch]) / len(batch)
            seen = x.T @ error
            gradients = [error.sum(keepdims=True), seen + DECAY * weights, x.T @ (error[:, None] * sums) - seen[:, None] * factors + DECAY * factors]
            steps += 1
            for value, gradient, mean, square in zip(values, gradients, means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= STEP * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return Machine(place, float(values[0][0]), values[1], values[2])


def toxicity_scorer(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic") -> Callable[[Column], Column]:
    """Learn from ``documents`` and return a function that gives a text column's chances of label 1.

    It learns from rows of ``labels`` (``doc_id`` and ``label``) for which ``learn`` holds, at most
    :data:`SAMPLE_ROWS` of each label. Only texts are inputs. Null and empty texts get the score of a
    text without known terms. Other columns than ``doc_id`` and ``text`` are not read.
    """
    machine = fit(*labelled_sample(documents, labels, label, learn, SAMPLE_ROWS, word_terms, BUCKETS))
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, terms = word_terms(data, offsets)
        return shared.value.chances(text, (terms % np.uint64(BUCKETS)).astype(np.int64), len(offsets) - 1)

    return text_scorer(documents.sparkSession, score)
