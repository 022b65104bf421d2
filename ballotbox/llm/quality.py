"""Quality scores by the votes of the nearest labelled documents in a latent space.

Terms are words and the shapes of neighbouring characters and words (capitals, digits, each
punctuation mark, a word repeated). Term counts of the labelled sample are weighted and reduced to
their strongest directions; every document is projected there and
compared with all sample documents, in blocks, by cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from ballotbox.llm.terms import labelled_sample, text_scorer
from ballotbox.llm.text import span_hashes, words

#: At most so many labelled documents of each label are learnt from.
SAMPLE_ROWS = 2_000
BUCKETS = 1 << 12
DIRECTIONS = 48
NEIGHBOURS = 15
#: Directions kept besides while the strongest are sought, and how often the sample is passed over for them.
SPARE, PASSES = 16, 12
SEED = 13
_BLOCK = 256

#: Every byte's shape: capital, small letter (or part of another script), digit, space; other marks stand for themselves.
SHAPE = np.arange(256, dtype=np.uint8)
for _bytes, _shape in ((range(65, 91), b"A"), (range(97, 123), b"a"), (range(128, 256), b"a"), (range(48, 58), b"0"), (b" \t\x0b\x0c\r", b" ")):
    SHAPE[list(_bytes)] = _shape[0]


def shape_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words, of the shapes of three neighbouring bytes, of repeated words, and of the text's length."""
    shape = SHAPE[data].astype(np.uint64)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    triples = shape[:-2] | shape[1:-1] << np.uint64(8) | shape[2:] << np.uint64(16)
    within = np.flatnonzero((text_of[:-2] == text_of[2:]) & (triples != _PLAIN)) if len(data) > 2 else np.zeros(0, np.int64)
    starts, ends, first = words(data, offsets)
    word = span_hashes(data, starts, ends)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    again = np.flatnonzero((word[1:] == word[:-1]) & (of[1:] == of[:-1])) + 1
    length = np.log2(np.diff(first) + 1).astype(np.uint64)
    text = np.concatenate([text_of[within], of, of[again], np.arange(len(length))])
    return text, np.concatenate([triples[within] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20), word, np.full(len(again), 7, np.uint64), length + np.uint64(100)])


#: Three small letters in a row say nothing of a text's shape.
_PLAIN = np.uint64(0x616161)


@dataclass
class Neighbours:
    """Term weights and directions, and the sample's vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    shares: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit((_dampen(counts) * self.weights) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest sample documents, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = min(NEIGHBOURS, len(self.labels))
        cosines = self.project(counts) @ self.vectors.T
        chosen = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        votes = np.maximum(np.take_along_axis(cosines, chosen, axis=1), 1e-6) ** 4 * self.shares[self.labels[chosen]]
        return (votes * self.labels[chosen]).sum(axis=1) / votes.sum(axis=1)


def _dampen(counts: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(counts, dtype=np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _count_blocks(documents: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """Counts of every bucket for a few documents at a time."""
    for start in range(0, len(documents), _BLOCK):
        part = documents[start : start + _BLOCK]
        counts = np.zeros((len(part), BUCKETS), np.float32)
        for row, (terms, times) in zip(counts, part):
            row[terms] = times
        yield counts


def fit(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Neighbours:
    """Latent directions of the sample's weighted term counts. Without a sample every score is 0.5.

    The strongest directions are found by passing over the sample a few times (subspace iteration), so
    neither all counts nor a matrix of all pairs of terms is ever held.
    """
    seen = np.bincount(np.concatenate([np.zeros(0, np.int32), *(terms for terms, _ in documents)]), minlength=BUCKETS)
    weights = np.log((len(documents) + 1) / (seen + 1)).astype(np.float32) + np.float32(0.1)
    start = np.random.default_rng(SEED).standard_normal((BUCKETS, DIRECTIONS + SPARE)).astype(np.float32)
    directions = np.linalg.qr(start)[0]
    for _ in range(PASSES if documents else 0):
        passed = np.zeros_like(directions)
        for counts in _count_blocks(documents):
            weighted = _dampen(counts) * weights
            passed += weighted.T @ (weighted @ directions)
        directions = np.linalg.svd(passed, full_matrices=False)[0]
    model = Neighbours(weights, np.ascontiguousarray(directions[:, :DIRECTIONS]), np.zeros((0, DIRECTIONS)), labels, np.ones(2))
    model.vectors = np.concatenate([model.vectors, *(model.project(counts) for counts in _count_blocks(documents))]).astype(np.float32)
    return model


def quality_scorer(documents: DataFrame, labels: DataFrame, learn: Column, label: str = "quality") -> Callable[[Column], Column]:
    """Learn from ``documents`` and return a function that scores a text column (0 to 1, higher: label 1 likelier).

    It learns from rows of ``labels`` (``doc_id`` and ``label``) for which ``learn`` holds, at most
    :data:`SAMPLE_ROWS` of each label. Only texts are inputs. Null and empty texts are compared by their length
    alone. Other columns than ``doc_id`` and ``text`` are not read.
    """
    model = fit(*labelled_sample(documents, labels, label, learn, SAMPLE_ROWS, shape_terms, BUCKETS))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, terms = shape_terms(data, offsets)
        order = np.argsort(text, kind="stable")
        text, terms = text[order], (terms % np.uint64(BUCKETS)).astype(np.int64)[order]
        out = []
        for start in range(0, len(offsets) - 1, _BLOCK):
            stop = min(start + _BLOCK, len(offsets) - 1)
            part = slice(*np.searchsorted(text, [start, stop]))
            counts = np.bincount((text[part] - start) * BUCKETS + terms[part], minlength=(stop - start) * BUCKETS)
            out.append(shared.value.score(counts.reshape(-1, BUCKETS).astype(np.float32)))
        return np.concatenate(out)

    return text_scorer(documents.sparkSession, score)
