"""Operators on votes: size gate, decoding, validation, routing, decades and counts.

Each takes a DataFrame and returns one, passing other columns through, so the
same code serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.functions import codec
from ballotbox.functions.constants import (
    DECADE,
    MAX_AGE,
    MAX_PAYLOAD_BYTES,
    MIN_AGE,
    UNKNOWN_LANGUAGE,
    VERDICT_ACCEPTED,
    VERDICT_BAD_AGE,
    VERDICT_NO_LANGUAGE,
    VERDICT_TOO_LARGE,
    VERDICT_UNPARSEABLE,
)

ACCEPTED, REJECTED = "accepted", "rejected"


def gate_payloads(df: DataFrame, payload: str = "body", max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Add ``body_bytes`` (length, null for a null payload) and ``passes`` (at most ``max_bytes``).

    The gate reads only the length, never the content.
    """
    size = F.octet_length(payload)
    return df.withColumn("body_bytes", size).withColumn("passes", F.coalesce(size <= max_bytes, F.lit(False)))


def decode_votes(df: DataFrame, payload: Column | str = "body", on_error: str = "mark") -> DataFrame:
    """Add the decoded ``language`` and ``age`` of a ``Vote`` payload, and ``malformed``.

    With ``on_error="mark"``, null and malformed payloads give ``malformed``
    true and null fields; with ``"fail"`` they fail the job.
    """
    vote = codec.decode_vote(payload, on_error)
    out = df.withColumn("_vote", vote)
    return out.select(
        *[c for c in df.columns if c not in ("language", "age", "malformed")],
        F.col("_vote.language").alias("language"),
        F.col("_vote.age").alias("age"),
        F.col("_vote.malformed").alias("malformed"),
    )


def vote_verdict(
    language: Column | str = "language", age: Column | str = "age", min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> Column:
    """Verdict on a vote: the language is checked before the age (``min_age..max_age`` accepted).

    A null field counts as 0, the value an absent protobuf field has.
    """
    language = F.coalesce(F.col(language) if isinstance(language, str) else language, F.lit(UNKNOWN_LANGUAGE))
    age = F.coalesce(F.col(age) if isinstance(age, str) else age, F.lit(0))
    return (
        F.when(language == UNKNOWN_LANGUAGE, F.lit(VERDICT_NO_LANGUAGE))
        .when(~age.between(min_age, max_age), F.lit(VERDICT_BAD_AGE))
        .otherwise(F.lit(VERDICT_ACCEPTED))
    )


def gate_and_decode(df: DataFrame, payload: str = "body", max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Add ``has_body``, ``body_bytes``, ``passes``, and the decoded ``language``, ``age``, ``malformed``.

    Bodies over ``max_bytes`` are refused before decoding: they are never
    handed to the decoder, and their ``malformed`` and fields stay null.
    """
    gated = gate_payloads(df, payload, max_bytes).withColumn("has_body", F.col(payload).isNotNull())
    decoded = decode_votes(gated, F.when(F.col("passes"), F.col(payload)), "mark")
    return decoded.withColumn("malformed", F.when(F.col("passes"), F.col("malformed")))


def ballot_verdict() -> Column:
    """Verdict of a gated and decoded body; the first failing check decides.

    A missing body cannot be parsed, an oversized one is refused, a malformed
    one cannot be parsed, and otherwise the vote is validated. It reads only
    fixed-width columns, so it can be computed after copies are dropped.
    """
    return (
        F.when(~F.col("has_body"), F.lit(VERDICT_UNPARSEABLE))
        .when(~F.col("passes"), F.lit(VERDICT_TOO_LARGE))
        .when(F.col("malformed"), F.lit(VERDICT_UNPARSEABLE))
        .otherwise(vote_verdict())
    )


def judge_ballots(df: DataFrame, payload: str = "body", max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Gate, decode and validate request bodies, adding ``language``, ``age`` and ``verdict``.

    Also adds ``has_body``, ``body_bytes``, ``passes`` and ``malformed`` (null
    for bodies that were not decoded); see :func:`gate_and_decode` and
    :func:`ballot_verdict`.
    """
    return gate_and_decode(df, payload, max_bytes).withColumn("verdict", ballot_verdict())


def route_votes(df: DataFrame, verdict: str = "verdict") -> DataFrame:
    """Add ``route`` (accepted or rejected) and ``reason`` (the verdict of a rejected vote)."""
    accepted = F.col(verdict) == VERDICT_ACCEPTED
    return df.withColumn("route", F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))).withColumn(
        "reason", F.when(~accepted, F.col(verdict))
    )


def decade_of(age: Column | str) -> Column:
    """Age truncated toward zero to a multiple of ten: -15 gives -10, 9 gives 0."""
    age = F.col(age) if isinstance(age, str) else age
    return age - age % DECADE


def bucket_ages(df: DataFrame, age: str = "age", out: str = "decade") -> DataFrame:
    """Add the age decade of each vote."""
    return df.withColumn(out, decade_of(age))


def count_buckets(df: DataFrame, language: str = "language", decade: str = "decade", *keys: str) -> DataFrame:
    """Number of rows per (language, decade), as ``language, age, count``.

    Spark counts partially on each partition before the shuffle, so a hot
    bucket costs one row per partition, not one per vote.
    """
    return (
        df.groupBy(*keys, F.col(language).alias("language"), F.col(decade).alias("age"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
