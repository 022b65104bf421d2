"""Hard negatives, repeated byte strings, collocations and learnt term pairs against brute force, on small rows made up here."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballotbox.llm import collocations, negatives, substrings, toxicity
from ballotbox.llm.text import BATCH_BYTES


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(4)
    # Some rows point the same way, so products tie and many fit one window; one is zero.
    points = random.integers(-20, 20, (300, 20)) + 40 * (random.integers(0, 3, 300)[:, None] == np.arange(20) % 3)
    points[60:90] = points[60]
    points[7] = 0
    labels = random.integers(0, 3, 300)
    rows = [(i, int(y), p.tolist(), "extra") for i, (y, p) in enumerate(zip(labels, points))]
    odd = [(400, None, [1] * 20, ""), (401, 1, None, ""), (402, 1, [None] * 20, ""), (403, 1, [], ""), (410, 1, [5], ""), (None, 1, [1] * 20, "")]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>, score string")
    got = negatives.hard_negatives(table, F.col("id") % 10 == 0, of_each=3, negatives=4)
    want = []
    for a in range(0, 300, 10):
        scores = points @ points[a]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:3]:
            near = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:4]
            want += [(a, p, rank + 1, i, int(scores[p]), int(scores[i])) for rank, i in enumerate(near)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_index_leaves_out_what_cannot_reach_a_threshold():
    random = np.random.default_rng(5)
    rows, anchors = (random.integers(-9, 9, (n, 24)) * (30 // (np.arange(24) + 1)) for n in (200, 10))
    products = anchors @ rows.T
    index, allowed = negatives.Index(rows), random.random((10, 200)) < 0.8
    for least in (-1e9, 0.0, np.quantile(products, 0.99)):
        anchor, row, product = index.reaching(anchors, np.full(10, least), allowed)
        assert set(zip(anchor.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(allowed & (products >= least)))))
        assert (product == products[anchor, row]).all()


def test_rows_out_of_reach_are_not_scored():
    random = np.random.default_rng(14)
    rows, anchors, allowed = random.integers(-9, 9, (3000, 24)), random.integers(-9, 9, (50, 24)), np.ones((50, 3000), bool)
    index = negatives.Index(rows)
    tracemalloc.start()
    found = index.reaching(anchors, np.full(50, 1e6), allowed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in found] == [0, 0, 0]
    assert peak < 8 * allowed.size  # less than one product for each pair


def test_positives_are_searched_among_rows_of_their_labels():
    compared = []
    both = lambda anchors, rows: compared.append((len(anchors), len(rows))) or (anchors["id"].to_numpy(),) * 3
    table = lambda labels: pa.table({"id": np.arange(len(labels)), "label": pa.array(labels)})
    found = negatives._by_label(both)(table(["b", "a"] * 64 + ["none"]), table(["a"] * 5 + ["b"] * 7 + ["c"] * 900))
    assert compared == [(64, 5), (64, 7)]
    assert sorted(found[0].tolist()) == list(range(128))


def without_repeated(rows, length=substrings.LENGTH):
    """Kept bytes and number of removed runs of each text; texts in the order of their ids."""
    seen, out = set(), []
    for key, text in rows:
        data = (text or "").encode()
        strings = {data[i : i + length] for i in range(len(data) - length + 1)}
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
        seen |= strings
        out.append((key, bytes(b for b, g in zip(data, gone) if not g), int((gone[1:] < gone[:-1]).sum())))
    return out


@pytest.mark.parametrize("common", [substrings.COMMON, 2])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(substrings, "COMMON", common)
    random = np.random.default_rng(6)
    word = lambda: random.choice(["pear", "plum", "fig", "\u00e9t\u00e9", "\u4e2d\u6587", "apple"])
    some = lambda n: " ".join(word() for _ in range(n))
    shared = [some(n) for n in (9, 14, 40, 200)] + ["a" * 300, "ab" * 90]
    texts = ["".join(random.choice([*shared, some(8), some(30)]) for _ in range(random.integers(1, 6))) for _ in range(60)]
    texts += ["", None, "x" * 49, "x" * 50, "x" * 51, texts[0], texts[0]]
    table = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(5)
    got = substrings.without_repeated_strings(table).select("id", "kept", F.size("removed")).orderBy("id").collect()
    assert [(r[0], bytes(r[1]), r[2]) for r in got] == without_repeated(enumerate(texts))


def test_repeated_strings_of_odd_tables(spark):
    long = "every word of this made-up sentence is long enough to count as one string"
    rows = [(None, long), (1, long), (1, long), (2, long + " and more"), (2, "something else under the same id, which stays")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.id, bytes(r.kept).decode()) for r in substrings.without_repeated_strings(table).collect())
    assert got == Counter([(None, long), (1, long), (1, long), (2, " and more"), (2, rows[4][1])])
    assert substrings.without_repeated_strings(table.limit(0)).count() == 0


def test_long_texts_are_searched_in_parts(monkeypatch):
    data = np.random.default_rng(7).integers(97, 99, 4000).astype(np.uint8)
    offsets = np.array([0, 1500, 1500, 1520, 4000])
    strings = lambda: {(int(f) + i) for f, n, *_ in zip(*substrings.string_runs(data, offsets)) for i in range(n)}
    want = set(range(1451)) | set(range(1520, 3951))
    assert strings() == want
    monkeypatch.setattr(substrings, "CHUNK", 333)
    assert strings() == want


def test_runs_of_many_groups_take_no_more_than_they_hold():
    """Made-up texts: two copies of random letters, so that every string is sent."""
    letters = np.random.default_rng(10).integers(97, 123, 40_000).astype(np.uint8).tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([letters, letters]), pa.array([5, 6], pa.int32())], ["id", "text", "mark"])
    every, none = (np.full((1 << 27) // 8, x, np.uint8) for x in (255, 0))
    runs = substrings.shared_runs(batch, every, none)
    for groups in (1, 100_000):
        sent = substrings.packed(runs, groups)
        columns, data, offsets = substrings.unpacked(pa.Table.from_batches([sent]))
        got = zip(*(c.tolist() for c in columns.values()), (data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])))
        assert sorted(got) == sorted(zip(*(runs[c].to_pylist() for c in [*columns, "content"])))
        assert sent.nbytes < 1.5 * runs.nbytes
    assert len(substrings.packed(runs.slice(0, 0), 3)) == 0


def test_bytes_are_sent_only_of_runs_that_share_a_part():
    """Made-up texts of random letters: a copy is settled by hashes, and only around a changed letter are bytes compared."""
    every, none = (np.full((1 << 27) // 8, x, np.uint8) for x in (255, 0))
    text = np.random.default_rng(11).integers(97, 123, 20_000).astype(np.uint8).tobytes()
    for other, most in ((text, 0), (text[:9000] + b"#" + text[9001:], 12)):
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([text, other]), pa.array([5, 6], pa.int32())], ["id", "text", "mark"])
        found = substrings.settled_runs(pa.Table.from_batches([substrings.hashed_runs(batch, every, none, 1)])).to_pylist()
        asked = np.array([r["place"] for r in found if not r["bytes"]], np.int64) >> 5
        bits = none.copy()
        np.bitwise_or.at(bits, asked >> 3, (1 << (asked & 7)).astype(np.uint8))
        assert min(most, 1) <= substrings.shared_runs(batch, every, none, bits).num_rows <= most
        assert {r["id"] for r in found if r["bytes"]} == {2}


def test_cells_of_strings_are_spread_evenly():
    """Made-up random letters: unlike q-grams rarely share a bit of a map, so few runs are sent in vain."""
    data = np.random.default_rng(13).integers(97, 123, 100_000).astype(np.uint8)
    batch = pa.RecordBatch.from_arrays([pa.array([data.tobytes()])], ["text"])
    cells = next(substrings.count_grams([batch]))["cell"].to_numpy()
    assert np.bincount(cells >> 28, minlength=16).max() < 1.2 * len(cells) / 16


def test_memory_of_a_batch_is_bounded():
    """Made-up texts of random letters, as many bytes as a batch has at most."""
    every, none = (np.full((1 << 27) // 8, x, np.uint8) for x in (255, 0))
    letters = np.random.default_rng(12).integers(97, 123, BATCH_BYTES).astype(np.uint8).tobytes()
    texts = [letters[i : i + 4096] for i in range(0, len(letters), 4096)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), pa.array(range(len(texts)), pa.int32())], ["id", "text", "mark"])
    for step in (lambda: list(substrings.count_grams([batch])), lambda: substrings.hashed_runs(batch, every, none, 200), lambda: substrings.shared_runs(batch, every, none, none)):
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 16 * BATCH_BYTES


def test_whole_copies_are_cut_without_comparing_strings(spark):
    text = "a made-up text that is long enough to hold several strings of fifty bytes"
    table = spark.createDataFrame([(3, text), (5, text), (5, text), (9, text), (4, "short"), (6, "short"), (7, text + "!")], "id long, text string")
    texts = table.selectExpr("id", "hash(text) mark", "xxhash64(text) content", "octet_length(text) bytes")
    firsts, copies = substrings.whole_copies(texts)
    cells = {r.cell: r.id for r in texts.select("id", substrings.text_cell("id").alias("cell")).collect()}
    assert sorted(cells[r.cell] for r in firsts.collect()) == [3, 7]
    assert sorted((r.id, r.place & 0xFFFFFFFF, r.bytes) for r in copies.collect()) == [(5, 0, len(text)), (9, 0, len(text))]


def test_collocations_equal_brute_force(spark):
    random = np.random.default_rng(8)
    common = [f"w{i}" for i in range(12)]
    phrase = lambda: random.choice(["New York city hall", "new  York", "once upon a time there was", *common, "rare%d" % random.integers(1 << 30)])
    texts = ["".join(phrase() + random.choice([" ", " ", " ", "\t", ". ", "\n", "!?"]) for _ in range(40)) for _ in range(300)]
    rows = [(t, random.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", "fr"), (" . ", "es"), (texts[0], "en")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "text string, lang string, phrase string")
    counts, sizes, want = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").lower()):
            found = [w for w in re.split("[ \t]", piece) if w]
            sizes[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    for lang, times in counts.items():
        chosen = {g: a for g, a in times.items() if len(g) > 1 and a >= 15}
        inner = {g[i : i + k] for g, a in chosen.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if a >= times[g[i : i + k]]}
        scored = []
        for g in chosen.keys() - inner:
            score, k = min((1000 * times[g] * sizes[lang] // (times[g[:k]] * times[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -times[g], " ".join(g), times[g[:k]], times[g[k:]]))
        want += [(lang, i + 1, p, -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:20])]
    assert len(want) > 40
    assert sorted(map(tuple, collocations.collocations(table, least=15, top=20).collect())) == sorted(want)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_pairs_of_harmless_words_are_learnt():
    """Made-up texts: label 1 if both or neither of two words are there, so neither word tells anything alone."""
    random = np.random.default_rng(9)
    both = random.integers(0, 2, (4000, 2))
    texts = [np.concatenate([random.integers(10, 60, 12), np.flatnonzero(b)]) for b in both]
    labels = (both[:, 0] == both[:, 1]).astype(int)
    machine = toxicity.fit([np.unique(t, return_counts=True) for t in texts[:3000]], labels[:3000])
    of = np.repeat(np.arange(1000), [len(t) for t in texts[3000:]])
    assert np.mean((machine.chances(of, np.concatenate(texts[3000:]), 1000) >= 0.5) == labels[3000:]) > 0.95
