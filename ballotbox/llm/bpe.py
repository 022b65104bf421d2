"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pieces (words with their leading space, numbers, punctuation,
white space, English contractions) without a regular expression: every code
point gets a symbol from its class and its right neighbours, symbols are
transition functions of a small automaton, and because functions compose
associatively one scan over blocks of code points finds all piece boundaries of
many texts at once. Each distinct piece is merged once per worker and cached.
"""

from __future__ import annotations

import base64
import heapq
import sys
import unicodedata
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.text import bound_batches, flat, ragged, slices

#: Pieces whose merges each worker remembers (about 25 MB); longer pieces are merged each time.
CACHED_PIECES = 80_000
CACHED_BYTES = 64
#: Bytes of text that are encoded at once.
SLICE = 1 << 18

# Symbols of the automaton. A white-space run's last code point, when a text goes on after it, stands apart.
LETTER, NUMBER, OTHER, LAST_BLANK, LAST_SPACE, SPACE, QUOTE_1, QUOTE_2, BEGIN = range(9)
# States, named for what the open piece is.
_DONE, _LETTERS, _NUMBERS, _OTHERS, _BLANK, _SPACES, _ONE_LEFT, _TWO_LEFT = range(8)
_BLOCK = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Next state, and whether a piece begins at the symbol."""
    if symbol == BEGIN:
        return _DONE, False
    if state == _TWO_LEFT:
        return _ONE_LEFT, False
    if state == _ONE_LEFT:
        return _DONE, False
    if symbol in (QUOTE_1, QUOTE_2):
        if state in (_OTHERS, _BLANK):
            return _OTHERS, False
        return (_ONE_LEFT if symbol == QUOTE_1 else _TWO_LEFT), True
    if symbol in (LETTER, NUMBER, OTHER):
        run = (_LETTERS, _NUMBERS, _OTHERS)[symbol]
        return run, state not in (run, _BLANK)
    if symbol == SPACE:
        return _SPACES, state != _SPACES
    return (_BLANK if symbol == LAST_BLANK else _DONE), True


def _transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers for all functions that symbols compose to: of each symbol, compositions, results from the start, begins."""
    symbols = [tuple(_step(s, c)[0] for s in range(8)) for c in range(9)]
    identity = tuple(range(8))
    found = {identity: 0}
    queue = [identity]
    for f in queue:
        for g in symbols:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = len(found)
                queue.append(h)
    compose = np.array([[found[tuple(g[s] for s in f)] for g in queue] for f in queue], np.uint16)
    begins = np.array([[_step(s, c)[1] for c in range(9)] for s in range(8)])
    return np.array([found[g] for g in symbols], np.uint16), compose, np.array([f[_DONE] for f in queue], np.uint8), begins


def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all functions up to and including each position."""
    if len(functions) <= _BLOCK:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    blocks = np.zeros((-(-len(functions) // _BLOCK), _BLOCK), np.uint16)
    blocks.ravel()[: len(functions)] = functions
    steps = np.ascontiguousarray(blocks.T)
    for i in range(1, _BLOCK):
        steps[i] = compose[steps[i - 1], steps[i]]
    before = _scan(steps[-1], compose)[:-1]
    steps[:, 1:] = compose[before[None, :], steps[:, 1:]]
    return steps.T.ravel()[: len(functions)]


class Splitter:
    """Finds where pieces begin in many texts at once."""

    def __init__(self) -> None:
        self.symbols, self.compose, self.result, self.begins = _transition_tables()
        self.classes = _classes()

    def begin_points(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Mask of the code points at which a piece begins; ``firsts`` are the first ones of the non-empty texts."""
        kind = self.classes[points]
        space = kind == SPACE
        last = np.zeros(len(points), bool)  # before the end of its text
        last[firsts[1:] - 1] = True
        last[-1] = True
        leaves = space.copy()
        leaves[:-1] &= ~space[1:]
        leaves &= ~last
        kind[leaves] = np.where(points[leaves] == 0x20, LAST_BLANK, LAST_SPACE)
        self._mark_contractions(points, last, kind)
        functions = self.symbols[kind]
        functions[firsts] = self.compose[self.symbols[BEGIN], functions[firsts]]
        state = self.result[_scan(functions, self.compose)]
        before = np.empty_like(state)
        before[1:] = state[:-1]
        before[firsts] = _DONE
        return self.begins[before, kind]

    @staticmethod
    def _mark_contractions(points: np.ndarray, last: np.ndarray, kind: np.ndarray) -> None:
        """Apostrophes before s, t, m, d (one letter) and re, ve, ll (two letters) within the same text."""
        quotes = np.flatnonzero((points == 0x27) & ~last)
        one = points[quotes + 1]
        kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
        pairs = ~last[quotes + 1]
        quotes, one = quotes[pairs], one[pairs]
        two = points[quotes + 2]
        for a, b in ("re", "ve", "ll"):
            kind[quotes[(one == ord(a)) & (two == ord(b))]] = QUOTE_2


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges by looking through all pairs each time, which is faster for words."""
    none, get = len(ranks), ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(piece[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = get(piece[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank, leftmost first, is merged until none is left."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    if len(piece) <= CACHED_BYTES:
        return _merge_short(piece, ranks)
    n = len(piece)
    end, previous = list(range(1, n + 1)), list(range(-1, n - 1))

    def pair(i: int) -> int | None:
        return ranks.get(piece[i : end[end[i]]]) if end[i] < n else None

    queue = [(rank, i) for i in range(n) if (rank := pair(i)) is not None]
    heapq.heapify(queue)
    alive = [True] * n
    while queue:
        rank, i = heapq.heappop(queue)
        if not alive[i] or pair(i) != rank:
            continue
        gone = end[i]
        alive[gone] = False
        end[i] = end[gone]
        if end[i] < n:
            previous[end[i]] = i
        for j in (previous[i], i):
            if j >= 0 and (rank := pair(j)) is not None:
                heapq.heappush(queue, (rank, j))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class _Pieces(dict):
    """Number of each distinct piece; merges it when first met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.new: list[list[int]] = []
        self.total = 0

    def __missing__(self, piece: bytes) -> int:
        self.new.append(merge_piece(piece, self.ranks))
        self.total += 1
        if len(piece) <= CACHED_BYTES:
            self[piece] = self.total - 1
        return self.total - 1


class Encoder:
    """Encodes many texts at once; keeps the merges of the pieces seen so far."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.splitter = Splitter()
        self._forget()

    def _forget(self) -> None:
        self.pieces = _Pieces(self.ranks)
        self.counts, self.joined = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts joined, the byte of its text at which each token ends, and tokens per text."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        if self.pieces.total > CACHED_PIECES:
            self._forget()
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        byte_of = np.flatnonzero((data & 0xC0) != 0x80)
        firsts = np.searchsorted(byte_of, offsets[:-1][offsets[:-1] < offsets[1:]])
        starts = byte_of[self.splitter.begin_points(points, firsts)].tolist()
        pieces = map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))
        codes = np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(starts))
        if new := self.pieces.new:
            self.counts = np.concatenate([self.counts, np.fromiter(map(len, new), np.int64, len(new))])
            self.joined = np.concatenate([self.joined, np.array([i for ids in new for i in ids], np.int32)])
            new.clear()
        ids = self.joined[ragged((np.cumsum(self.counts) - self.counts)[codes], self.counts[codes])]
        ends = np.cumsum(self.sizes[ids])
        per_text = np.diff(np.searchsorted(ends, offsets, "right"))
        return ids, (ends - np.repeat(offsets[:-1], per_text)).astype(np.int32), per_text


def read_ranks(path: str) -> list[bytes]:
    """Tokens in the order of their ids from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


_worker: dict[str, Encoder] = {}


def _worker_encoder(key: str, vocabulary: Broadcast) -> Encoder:
    """One encoder for all tasks that a Python worker runs with the same vocabulary."""
    if key not in _worker:
        _worker.clear()
        _worker[key] = Encoder(vocabulary.value)
    return _worker[key]


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each text's numbers as little-endian 32-bit integers in one binary value."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.astype("<i4"))])


Batches = Iterator[pa.RecordBatch]


def _encoder(vocabulary: Broadcast) -> Callable[[Batches], Batches]:
    """What turns batches of ``id, text`` into ``id, ids, ends``."""
    key = uuid.uuid4().hex

    def encode(batches: Batches) -> Batches:
        encoder = _worker_encoder(key, vocabulary)
        for batch in batches:
            for rows, data, offsets in slices(batch.column(1), SLICE):
                ids, ends, counts = encoder.encode(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], _packed(ids, counts), _packed(ends, counts)], ["id", "ids", "ends"])

    return encode


def _decoder(vocabulary: Broadcast) -> Callable[[Batches], Batches]:
    """What turns batches of ``id, ids, ends`` into ``id, ids, decoded``."""

    def decode(batches: Batches) -> Batches:
        joined = np.frombuffer(b"".join(vocabulary.value), np.uint8)
        starts = np.cumsum([0, *map(len, vocabulary.value)])
        for batch in batches:
            for rows, ids, offsets in slices(batch.column(1), SLICE):
                values, last, firsts = ids.view("<i4"), flat(batch.column(2)[rows])[0].view("<i4"), offsets // 4
                sizes = np.diff(last, prepend=0).astype(np.int64)
                heads = firsts[:-1][firsts[:-1] < firsts[1:]]
                sizes[heads] = last[heads]
                data = joined[ragged(starts[values], sizes)]
                bytes_before = np.concatenate([[0], np.cumsum(sizes)])[firsts]
                texts = pa.Array.from_buffers(pa.binary(), len(firsts) - 1, [None, pa.py_buffer(bytes_before.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], batch.column(1)[rows], texts], ["id", "ids", "decoded"])

    return decode


def _mapped(rows: DataFrame, id_column: str, step: Callable[[Batches], Batches], columns: str) -> DataFrame:
    """``rows``, whose first column is the id, put through ``step``."""
    bound_batches(rows.sparkSession)
    return rows.mapInArrow(step, f"id {rows.dtypes[0][1]}, {columns}").withColumnRenamed("id", id_column)


def encode_texts(documents: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns the id column, ``ids`` and ``ends``, the byte of the text at which each
    token ends; both are binary, 4 bytes a token, little-endian (``numpy.frombuffer(ids, "<u4")``). A null or empty text has no tokens;
    repeated rows are each encoded; other columns are not read.
    """
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return _mapped(chosen, id_column, _encoder(documents.sparkSession.sparkContext.broadcast(tokens)), "ids binary, ends binary")


def decode_ids(encoded: DataFrame, tokens: list[bytes], id_column: str = "doc_id") -> DataFrame:
    """Bytes of every encoded text, from ``ids`` and ``ends`` as :func:`encode_texts` returns them.

    Returns the id column, ``ids`` and ``decoded`` (binary; empty without tokens).
    """
    chosen = encoded.select(F.col(id_column).alias("id"), "ids", "ends")
    return _mapped(chosen, id_column, _decoder(encoded.sparkSession.sparkContext.broadcast(tokens)), "ids binary, decoded binary")


def encode_and_decode(documents: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same as :func:`decode_ids` of :func:`encode_texts`, but one Python worker does both for its texts."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokens)
    encode, decode = _encoder(vocabulary), _decoder(vocabulary)
    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return _mapped(chosen, id_column, lambda batches: decode(encode(batches)), "ids binary, decoded binary")
