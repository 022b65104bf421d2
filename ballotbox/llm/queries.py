"""The jobs of this package over a folder of Parquet tables, each ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm import blocks, bpe, collocations, jaccard, language_model, mixing, nearest, negatives, quality, repeats, substrings, topk, toxicity, urls

#: Hosts and paths that the URL filter allows or blocks.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, data_dir, "pages"), rules)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded and decoded again: token count, and digests of its ids and of the decoded bytes."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = bpe.encode_and_decode(table(spark, data_dir, "documents"), tokens)
    return decoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector with all others."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("levels"), F.col("embedding"))
    finite = rows.withColumn("levels", F.when(topk.blocks.usable(F.col("embedding")), F.col("levels")))
    return topk.top_products(finite, F.col("vec_id") % 50 == 0, 5, "vec_id", "levels")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    plan = mixing.plan_mix(table(spark, data_dir, "documents"))
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 10 nearest vectors to every hundredth vector, with exact distances."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10, "vec_id", "embedding")


def held_out(parts: int, held: int) -> Column:
    """Whether a document is kept for testing a classifier, by the CRC of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held


def _judged(documents: DataFrame, score: Column, held: Column) -> DataFrame:
    scored = documents.select("doc_id", held.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text, learnt from two thirds of the labelled documents."""
    documents, held = table(spark, data_dir, "documents"), held_out(3, 1)
    score = quality.quality_scorer(documents, table(spark, data_dir, "labels"), ~held)
    return _judged(documents, score("text"), held)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text, learnt from four fifths of the labelled documents."""
    documents, held = table(spark, data_dir, "documents"), held_out(5, 0)
    score = toxicity.toxicity_scorer(documents, table(spark, data_dir, "labels"), ~held)
    return _judged(documents, score("text"), held)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's number of 5-word shingles and its group of near duplicates."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text without the passages that an earlier place has, and how many words that removed."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", mixing.word_count(F.col("text")).alias("words"))
    kept = repeats.without_repeats(documents)
    return kept.select("doc_id", (F.col("words") - mixing.word_count(F.col("text"))).alias("removed_words"), "text")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's score under the n-grams of all texts."""
    return language_model.score_texts(table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of other labels that come close to the positives of every hundredth vector; every seventh label is changed to act as noise."""
    rows = table(spark, data_dir, "embeddings").filter(F.col("label").isNotNull() & blocks.usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    levels = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return negatives.hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), levels.alias("vector")), F.col("id") % 100 == 0)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every text that lie in a string of 50 bytes that an earlier document has, and a digest of the rest."""
    cut = substrings.without_repeated_strings(table(spark, data_dir, "documents"))
    size = F.octet_length("text")
    return cut.select(
        F.col("id").alias("doc_id"), size.cast("long").alias("n_bytes"), (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that are most frequent for what their parts are."""
    return collocations.collocations(table(spark, data_dir, "documents"))
