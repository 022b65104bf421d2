"""The stages from raw documents to token ids, one after the other, on small rows made up here."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def tables(spark, scratch):
    """Good texts, bad ones with a telling word, a copy, a near copy, a shared passage and odd rows."""
    random = np.random.default_rng(11)
    some = lambda n: " ".join(f"w{i}" for i in random.integers(0, 400, n))
    texts = {i: some(60) + (" spamword" * 20 if i % 2 else "") for i in range(0, 200)}
    passage = " ".join(f"p{i}" for i in range(70))
    texts |= {300: texts[10], 302: texts[20] + " more", 304: f"{some(60)}. {passage}. {some(60)}", 306: f"{some(60)}. {passage}. {some(60)}", 308: None, 310: ""}
    rows = [(i, t, "en", "ab"[i % 4 // 2] if i < 308 else None, None) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[-1:], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, texts


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.keep_good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert len(ids(good) & set(range(1, 200, 2))) <= 5
    assert len(ids(good) & {i for i in texts if i % 2 == 0 and i < 308}) >= 100

    clean = docs.where("doc_id % 2 = 0")
    alone = pipeline.keep_one_of_near_duplicates(spark, clean, folder)
    assert ids(alone) == ids(clean) - {300, 302}
    assert alone.count() == len(ids(alone))  # of identical rows, one

    cut = pipeline.remove_repeated_passages(spark, alone, folder)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert left[304] == texts[304] and left[0] == texts[0] and left[308] is None
    assert len(left[306].split()) < len(texts[306].split()) - 40

    mixed = pipeline.mix_sources(spark, cut, folder)
    assert mixed.columns == docs.columns and ids(mixed) <= ids(cut)

    coded = pipeline.tokenize(spark, cut, folder)
    assert {r.doc_id: r.text for r in coded.collect()} == {i: t or "" for i, t in left.items()}


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, tables[0]).count() == 0, name
