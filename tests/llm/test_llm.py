"""Each operator against a brute-force version or an exact round trip, on small rows made up here."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ballotbox.llm import bpe, jaccard, language_model, mixing, nearest, quality, repeats, text, topk, toxicity, urls

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up words: a base text, near copies of it, odd rows.
BASE = [f"w{i}" for i in range(60)]
ROWS = [
    (0, " ".join(BASE), "a"), (1, " ".join(BASE[:59] + ["x"]), "a"), (2, " ".join(BASE).upper(), "b"),
    (3, " ".join(BASE[30:] + [f"v{i}" for i in range(30)]), None), (4, None, "b"), (5, "", "a"), (6, "one two", "a"),
    (7, "One\ttwo", None), (8, "z" * 5000, "c"), (8, "z" * 5000, "c"),
]


@pytest.fixture()
def docs(spark):
    """Documents with a further column whose name operators use themselves."""
    return spark.createDataFrame([(*r, "extra") for r in ROWS], "doc_id long, text string, source string, id string")


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())


def test_longest_rule_wins_on_label_boundaries(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block")]
    cases = [("http://b.a.net/en/y?q", "a.net/en/"), ("x://A.NET/en/xy", "a.net/en/x"), ("x://ba.net/en/", "net/"), ("x://net", None), (None, None), ("no scheme", None), ("x://anet/", None)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(cases + cases[:1])], "page_id long, url string")
    got = urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: r.rule for r in got} == {i: rule for i, (_, rule) in enumerate(cases + cases[:1])}


def test_thousands_of_nested_rules_equal_brute_force(spark, monkeypatch):
    """Made-up hosts of few labels, so that rules nest and one host has most URLs; small blocks put borders between nested rules."""
    monkeypatch.setattr(urls, "RULES_PER_BLOCK", 50)
    random = np.random.default_rng(5)
    host = lambda: ".".join(random.choice(["a", "b", "a-b", "é", "com"], random.integers(1, 5)))
    path = lambda: "/" + "/".join(random.choice(["", "x", "xy", "z"], random.integers(0, 4)))
    rules = {(host(), path()): str(random.choice(["allow", "block"])) for _ in range(4000)}
    pages = [(i, f"http://{'a.com' if i % 3 else host()}{path()}?q") for i in range(600)] + [(1000, "http://b.a.com/x")] * 50 + [(1001, None), (1001, None), (1002, "")]
    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()] + [(None, "/", "block")], "host string, path string, verdict string")
    want = Counter()
    for i, url in pages:
        at, _, rest = (url or "").partition("://")[2].split("?")[0].partition("/")
        fits = [(len(h) + len(p), len(h), h + p, v) for (h, p), v in rules.items() if url and ("." + at).endswith("." + h) and ("/" + rest).startswith(p)]
        want[(i, *(max(fits)[2:] if fits else (None, "allow")))] += 1
    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), table)
    assert Counter((r.page_id, r.rule, r.verdict) for r in judged.collect()) == want
    assert len(urls.block_borders(urls.rule_stacks(table))) > 10
    assert judged.limit(0).count() == urls.judge_urls(judged.select("page_id", F.col("host").alias("url")).limit(0), table.limit(0)).count() == 0


def test_encoding_equals_tiktoken_and_decodes(spark, docs):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    want = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    odd = ["it's 'll  \n\n x", "'re're", "  ", "é٣ 中文!?\x85 a", "don't\t 'S"]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(20 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = dict(map(tuple, rows.collect()))
    both = bpe.encode_and_decode(rows, tokens).collect()
    assert both == bpe.decode_ids(bpe.encode_texts(rows, tokens), tokens).collect()
    for row in both:
        source = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == want.encode_ordinary(source)
        assert bytes(row.decoded).decode() == source


def vectors(spark):
    points = np.random.default_rng(1).integers(-9, 9, (80, 6)).astype(float)
    points[5] = points[4]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(90, None), (91, [None] * 6), (92, [float("nan")] * 6), (93, [1.0])]
    return points, spark.createDataFrame(rows, "vec_id long, v array<double>")


def test_top_products_equal_brute_force(spark):
    points, rows = vectors(spark)
    want = set()
    for q in range(0, 80, 10):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(80), -scores)) if i != q][:3]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in topk.top_products(rows, F.col("vec_id") % 10 == 0, 3, "vec_id", "v").collect()} == want


def test_reading_sorted_lists_stops_early_on_skewed_vectors():
    """Few vectors are long, so the lists' ends decide and most rows are never seen."""
    random = np.random.default_rng(7)
    rows = np.round(random.standard_normal((4000, 6)) * np.where(np.arange(4000) % 100, 5, 900)[:, None])
    queries = rows[:8]
    allowed = np.arange(8)[:, None] != np.arange(4000)
    seen, alive = topk.candidates(queries, rows, np.sort(rows, axis=0), allowed, 5)
    assert len(seen) < 1000 and alive.sum() < 8 * 100
    for query, left, may in zip(queries, alive, allowed):
        scores = np.where(may, rows @ query, -np.inf)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(seen[left])


def test_nearest_finds_most_neighbours_at_exact_distances(spark):
    points, rows = vectors(spark)
    got = nearest.nearest(rows, F.col("vec_id") % 10 == 0, 5, "vec_id", "v").collect()
    hits = 0
    for r in got:
        distances = np.sqrt(((points - points[r.query_id]) ** 2).sum(axis=1))
        assert r.score == pytest.approx(distances[r.vec_id])
        hits += r.score <= np.sort(np.delete(distances, r.query_id))[4]
    assert hits >= 0.9 * 8 * 5


def test_mix_meets_targets_and_repeats(spark):
    rows = spark.createDataFrame([(i, "w " * (i % 17 + 1), "abc"[i % 3]) for i in range(900)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(rows).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mixing.plan_mix(rows.repartition(5)).collect()))
    for source in "abc":
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.copies * r["size"] * r["rows"] for r in own) - own[0].target) <= 17
    assert max(r.copies for r in plan) <= 3


def test_mix_of_odd_rows_and_no_rows(docs):
    plan = mixing.plan_mix(docs)
    taken = mixing.take_mix(docs, plan)
    assert taken.count() == sum(r.copies * r["rows"] for r in plan.collect())
    assert mixing.take_mix(docs.limit(0), mixing.plan_mix(docs.limit(0))).count() == 0


def test_rows_that_are_alike_are_decided_one_by_one(spark):
    """Made-up sources: one document stands 300 times in the smaller one, under one id and size with two texts."""
    rows = [(1, "ten words " * 5 if i % 3 else "two words " * 5, "a", i) for i in range(300)] + [(i, "w " * 10, "b", i) for i in range(1000, 1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_id int")
    plan = mixing.plan_mix(table)
    taken = mixing.take_mix(table, plan).collect()
    for source in "ab":
        own = [r for r in plan.collect() if r.source == source]
        mixed = [r.mix_id for r in taken if r.source == source]
        assert abs(10 * len(mixed) - own[0].target) <= 10
        assert len(mixed) == sum(r.rows * r.copies for r in own)
        assert sum(r.rows for r in own) == {"a": 300, "b": 200}[source]
        assert max(Counter(mixed).values()) - min(Counter(mixed)[r[3]] for r in rows if r[2] == source) <= 1


def groups_of(texts):
    """Shingle sets and smallest linked position of each text, from all pairs."""
    sets = [{tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_near_duplicates_of_common_texts_equal_brute_force(spark):
    """Made-up words: templates that many texts share in part, so prefixes reach common shingles and grow."""
    random = np.random.default_rng(6)
    templates = [[f"t{t}_{i}" for i in range(60)] for t in range(4)]
    texts = []
    for i in range(120):
        own = list(templates[i % 4])
        for _ in range(random.integers(0, 5)):
            own[random.integers(0, 60)] = f"x{random.integers(0, 1 << 30)}"
        texts.append(" ".join(own[: random.integers(45, 61)]))
    sets, group = groups_of(texts)
    assert len(set(group)) > 8
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common, times = jaccard.common_shingles(table.select(F.col("doc_id").alias("id"), "text"))
    prefixes = jaccard.text_prefixes(table.select(F.col("doc_id").alias("id"), "text"))
    assert len(common) and prefixes.filter("shared > 1").count()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(table).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_two_texts_under_one_id_keep_their_own_links(spark):
    """Made-up words: id 5 has a copy of document 1 and a text close to document 9; null ids are rows of their own."""
    one, nine = " ".join(BASE), " ".join(f"n{i}" for i in range(60))
    rows = [(1, one), (5, one), (5, nine + " more"), (9, nine), (7, "quite another text"), (7, "and one more"), (7, "and one more"), (None, "no id"), (None, nine), (None, None)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, text_node int, repeated_id int")
    got = Counter((r.doc_id, r.component_id) for r in jaccard.near_duplicates(table).collect())
    assert got == Counter([(1, 1), (5, 1), (5, 5), (9, 5), (7, 7), (7, 7), (7, 7), (None, None), (None, 5), (None, None)])
    kept = jaccard.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == sorted([(1, one), (5, nine + " more"), (7, "quite another text"), (7, "and one more"), (0, "no id"), (0, "")])
    assert jaccard.near_duplicates(table.limit(0)).count() == jaccard.without_near_duplicates(table.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(docs):
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, _ in ROWS}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard.near_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_passages_in_tables_with_any_column_names(spark):
    passage = " ".join(f"p{i}" for i in range(70))
    table = spark.createDataFrame([(1, passage, 5, "x"), (2, passage, 6, "y")], "doc_id long, text string, repeat_id int, Repeated string")
    got = repeats.without_repeats(table).orderBy("doc_id").collect()
    assert [tuple(r)[2:] for r in got] == [(5, "x"), (6, "y")]
    assert got[0].text == passage and len(got[1].text) < len(passage) / 2
    assert repeats.without_repeats(table.limit(0)).count() == 0


def test_later_passages_go_and_other_text_stays(spark):
    passage = " ".join(f"p{i}" for i in range(70)) + "."
    rows = [(1, f"Start here.\n{passage}\nEnd one."), (2, f"Other start.\n{passage}\nEnd two."), (3, "Nothing shared at all."), (4, None)]
    got = dict(map(tuple, repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert (got[1], got[3], got[4]) == (rows[0][1], rows[2][1], None)
    assert got[2].startswith("Other start.") and got[2].endswith("End two.") and len(words(got[2])) < 30


def test_unpunctuated_passages_over_50_words_are_found_in_any_surroundings(spark):
    """Made-up words: each passage stands in two texts, between other words each time."""
    random = np.random.default_rng(3)
    some = lambda n: " ".join(f"u{i}" for i in random.integers(0, 1 << 40, n))
    rows, around = [], {}
    for i in range(400):
        passage = some(51)
        for k in (i, 1000 + i):
            around[k] = some(random.integers(1, 30)), some(random.integers(1, 30))
            rows.append((k, f"{around[k][0]} {passage} {around[k][1]}"))
    got = dict(map(tuple, repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    for k, t in rows:
        if k < 1000:
            assert got[k] == t
        else:
            assert got[k].startswith(around[k][0]) and got[k].endswith(around[k][1])
            assert len(words(t)) - len(words(got[k])) >= repeats.RUN_WORDS


def test_language_scores_equal_brute_force(docs):
    texts = [words(t) for _, t, _ in ROWS]
    times = Counter(tuple(t[i : i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    times[()] = sum(map(len, texts))

    def chance(gram):
        if len(gram) == 1 or times[gram] >= 2:
            return times[gram] / times[gram[:-1]]
        return 0.4 * chance(gram[1:])

    want = [sum(np.log(chance(tuple(t[max(0, i - 2) : i + 1]))) for i in range(len(t))) for t in texts]
    got = language_model.score_texts(docs).orderBy("doc_id").collect()
    assert [r.log_score for r in got] == pytest.approx(want)


@pytest.mark.parametrize("scorer, label", [(quality.quality_scorer, "quality"), (toxicity.toxicity_scorer, "toxic")])
def test_classifiers_hold_on_unseen_documents(spark, scorer, label):
    """Made-up texts: label 1 has a telling word in otherwise random ones."""
    random = np.random.default_rng(2)
    rows = [(i, " ".join([*random.choice(BASE, 20), *(["grumble!!"] * 3 if i % 2 else [])]), i % 2) for i in range(400)] + [(400, None, None), (401, "", None)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    score = scorer(table, table.select("doc_id", label), F.col("doc_id") < 300)
    got = table.select("doc_id", label, score("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == r[label] for r in got if 300 <= r.doc_id < 400]) > 0.95
    nothing = scorer(table.limit(0), table.select("doc_id", label).limit(0), F.lit(True))
    assert table.select(nothing("text").alias("score")).distinct().count() == 1


def test_quality_equals_a_brute_force_vote(spark):
    """Made-up texts: the model's scores against a full decomposition and a vote over all sample documents."""
    random = np.random.default_rng(4)
    documents, labels = [], np.arange(300) % 2
    for label in labels:
        terms = np.concatenate([random.zipf(1.5, 200) % 300, 1000 + 50 * label + random.integers(0, 50, 40)])
        documents.append(tuple(np.unique(terms.astype(np.int32), return_counts=True)))
    model = quality.fit(documents, labels)
    counts = np.zeros((300, quality.BUCKETS))
    for row, (terms, times) in zip(counts, documents):
        row[terms] = times
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    weights = np.log(301 / ((counts > 0).sum(axis=0) + 1)) + 0.1
    weighted = unit(np.sqrt(counts)) * weights
    top = np.linalg.svd(weighted, full_matrices=False)[2][: quality.DIRECTIONS].T
    captured = ((weighted @ model.directions) ** 2).sum()
    assert captured >= 0.99 * ((weighted @ top) ** 2).sum()
    vectors = unit(weighted @ model.directions)
    for i, score in enumerate(model.score(counts[:40].astype(np.float32))):
        cosines = vectors @ vectors[i]
        near = np.argsort(-cosines)[: quality.NEIGHBOURS]
        votes = cosines[near] ** 4
        assert score == pytest.approx((votes * labels[near]).sum() / votes.sum(), abs=0.02)


def test_toxicity_of_two_words_together(spark):
    """Made-up texts: only the two words together are toxic, each alone is not."""
    random = np.random.default_rng(8)
    rows = []
    for i in range(3000):
        has = random.integers(0, 2, 2)
        rows.append((i, " ".join([*random.choice(BASE, 8), *(["gronk"] if has[0] else []), *(["zibble"] if has[1] else [])]), int(has.all())))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.toxicity_scorer(table, table.select("doc_id", "toxic"), F.col("doc_id") < 2400)
    got = table.filter("doc_id >= 2400").select("toxic", score("text").alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got]) > 0.95


def test_words_stay_within_their_texts():
    data, offsets = text.flat(pa.array(["ab c", None, "d", " e "]))
    starts, ends, first = text.words(data, offsets)
    assert [data[a:b].tobytes() for a, b in zip(starts, ends)] == [b"ab", b"c", b"d", b"e"]
    assert first.tolist() == [0, 2, 2, 3, 4]
