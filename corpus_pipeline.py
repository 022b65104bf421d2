"""From raw documents to token ids for training: five stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm import bpe, jaccard, mixing, quality, repeats
from ballotbox.llm.queries import RANKS_FILE, held_out, table
from ballotbox.llm.tables import saved, unused


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    score = quality.quality_scorer(docs, table(spark, sf_dir, "labels"), ~held_out(3, 1))
    return docs.filter(score("text") >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id; of repeated rows, one."""
    return jaccard.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing else is left."""
    words = mixing.word_count(F.col("text"))
    (had_words,) = unused(docs, "had_words")
    cleaned = repeats.without_repeats(docs.withColumn(had_words, words > 0))
    return cleaned.filter(~F.col(had_words) | (words > 0)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source gives its target share of the words."""
    return mixing.take_mix(docs, mixing.plan_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = bpe.encode_and_decode(docs, tokens)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
