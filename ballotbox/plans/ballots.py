"""Jobs over ``ballots``, the raw request bodies posted to the submit endpoint.

A request logged twice is one request: every job keeps one row per
``ballot_id``. Bodies are decoded where they are scanned and the copies are
dropped afterwards on the id, so the dedup shuffle carries ids and small
decoded fields rather than bodies. Bodies are gated by size before decoding
wherever a verdict is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions import codec
from ballotbox.functions.constants import LIVE_KEY, LOG_RECORD_KEY, VERDICT_ACCEPTED, VOTE_TOPIC
from ballotbox.operators import snapshots, votes
from ballotbox.plans import wire_sql
from ballotbox.sources import paths, tables
from ballotbox.sources.log_offsets import numbered, reserve
from ballotbox.sources.vote_log import append_vote_log

QUARANTINE_REASONS = ("missing body", "too large", "malformed")


def ballots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ballots`` with its declared schema, copies included."""
    return tables.read_table(spark, data_dir, "ballots")


def judged_ballots(ballots: DataFrame, *columns: str) -> DataFrame:
    """One row per ballot with ``language``, ``age``, ``verdict`` and ``columns``.

    Copies are dropped on the gated and decoded fields, which are fixed-width,
    and the verdict text is derived after that shuffle.
    """
    decoded = votes.gate_and_decode(ballots.select("ballot_id", "body", *columns))
    keep = ["ballot_id", *columns, "language", "age", "has_body", "passes", "malformed"]
    distinct = tables.one_per(decoded.select(*dict.fromkeys(keep)), "ballot_id")
    return distinct.withColumn("verdict", votes.ballot_verdict())


def accepted_counts(ballots: DataFrame) -> DataFrame:
    """Accepted votes per (language, decade), one vote per ballot: ``language, age, count``."""
    accepted = judged_ballots(ballots).where(F.col("verdict") == VERDICT_ACCEPTED)
    return votes.count_buckets(votes.bucket_ages(accepted))


def ranked_counts(counts: DataFrame) -> DataFrame:
    """Buckets with their 0-based ``position``: count descending, then language, then age.

    The buckets are those of one result, which a snapshot holds in one value,
    so they are ranked inside one assembled array rather than by a global sort.
    """
    ranked = snapshots.rank_buckets(snapshots.assemble_snapshot(counts))
    return ranked.select("position", "language", "age", "count")


def accepted_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey result from raw ballots: accepted votes per language and decade, largest first."""
    return ranked_counts(accepted_counts(ballots_table(spark, data_dir)))


def accepted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted-ballot counts encoded as one publishable ``stats`` snapshot."""
    encoded = snapshots.encode_snapshot(accepted_counts(ballots_table(spark, data_dir)))
    return encoded.select(F.lit(LIVE_KEY).alias("store_key"), "value")


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ballots per verdict, oversized and unparseable bodies included."""
    judged = judged_ballots(ballots_table(spark, data_dir))
    return judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("ballots"))


def quarantine(ballots: DataFrame) -> DataFrame:
    """Ballots whose body is missing, too large or malformed, with the first such ``reason``."""
    judged = votes.judge_ballots(ballots.select("ballot_id", "session_id", "received_at", "body"))
    missing, too_large, malformed = QUARANTINE_REASONS
    reason = (
        F.when(F.col("body").isNull(), F.lit(missing))
        .when(~F.col("passes"), F.lit(too_large))
        .when(F.col("malformed"), F.lit(malformed))
    )
    flagged = judged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return tables.one_per(flagged.select("ballot_id", "session_id", "received_at", "body", "reason"), "ballot_id")


def malformed_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set unreadable ballots aside in their own table and return that table."""
    out = os.path.join(out_dir or paths.run_folder(spark, "malformed_quarantine"), "quarantine")
    quarantine(ballots_table(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def decoded_ballots(ballots: DataFrame, *columns: str) -> DataFrame:
    """One row per ballot, every body decoded whatever its length; bad bodies marked ``malformed``."""
    decoded = votes.decode_votes(ballots.select("ballot_id", "body", *columns), "body", "mark")
    return tables.one_per(decoded.select("ballot_id", *columns, "language", "age", "malformed"), "ballot_id")


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable ballot votes per language and decade, without any validation."""
    decoded = decoded_ballots(ballots_table(spark, data_dir))
    return votes.count_buckets(votes.bucket_ages(decoded.where(~F.col("malformed"))))


def payload_size_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each body and whether it passes the size limit applied before decoding."""
    gated = votes.gate_payloads(ballots_table(spark, data_dir).select("ballot_id", "body"))
    return tables.one_per(gated.select("ballot_id", "body_bytes", "passes"), "ballot_id")


def vote_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each body as a typed vote; bodies that are not a valid encoding are marked, not fatal."""
    return decoded_ballots(ballots_table(spark, data_dir)).select("ballot_id", "language", "age", "malformed")


def vote_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical re-encoding of each decodable body, and whether the body was already canonical."""
    decoded = votes.decode_votes(ballots_table(spark, data_dir).select("ballot_id", "body"), "body", "mark")
    payload = codec.encode_vote("language", "age")
    encoded = decoded.where(~F.col("malformed")).select(
        "ballot_id", payload.alias("payload"), (payload == F.col("body")).alias("same_as_body")
    )
    return tables.one_per(encoded, "ballot_id")


def vote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of each decodable ballot vote, the language checked before the age."""
    decoded = decoded_ballots(ballots_table(spark, data_dir)).where(~F.col("malformed"))
    return decoded.select("ballot_id", "language", "age", votes.vote_verdict().alias("verdict"))


#: Log partitions of the intake jobs, beyond those of the survey server's own log (0 to 7).
BALLOT_PARTITION, FORM_PARTITION = 8, 9


def log_records(accepted: DataFrame, offset: Column, time_col: str, log_partition: int) -> DataFrame:
    """Vote log records for accepted votes: key ``''`` and the canonical encoding as value.

    Each producer writes to a ``log_partition`` of its own.
    """
    return accepted.select(
        offset.alias("log_offset"),
        F.lit(log_partition).alias("log_partition"),
        F.lit(VOTE_TOPIC).alias("topic"),
        F.lit(LOG_RECORD_KEY).alias("record_key"),
        codec.encode_vote("language", "age").alias("value"),
        F.col(time_col).alias("log_time"),
    )


def append_accepted(
    accepted: DataFrame, id_col: str, time_col: str, log_partition: int, log_dir: str, run_id: str, previous: str | None = None
) -> None:
    """Append one record per accepted vote to the log, numbered on from the log's end in the order of their ids.

    ``accepted`` is read from a written table, so that a repeated run numbers the same rows.
    ``previous`` names the run before this one, if the caller knows it.
    """
    first = reserve(accepted.sparkSession, log_dir, log_partition, run_id, accepted.count(), previous)
    records = log_records(numbered(accepted, id_col), F.lit(first) + F.col("place"), time_col, log_partition)
    append_vote_log(records, log_dir, run_id)


def vote_log_append(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the accepted ballots to the vote log and return the records written, by ballot."""
    run = paths.run_folder(spark, "vote_log_append")
    judged_ballots(ballots_table(spark, data_dir), "received_at").where(F.col("verdict") == VERDICT_ACCEPTED).write.parquet(f"{run}/accepted")
    accepted = spark.read.parquet(f"{run}/accepted")
    append_accepted(accepted, "ballot_id", "received_at", BALLOT_PARTITION, log_dir or os.path.join(run, "vote_log"), run_id="ballots")
    return log_records(accepted, F.col("ballot_id"), "received_at", BALLOT_PARTITION).select(F.col("log_offset").alias("ballot_id"), "record_key", "value")


def intake(spark: SparkSession, ballots: DataFrame, out_dir: str, run_id: str) -> DataFrame:
    """Judge every ballot, append accepted votes to the log and write rejects with their verdict.

    The verdicts are written once to ``out_dir/verdicts``; the log append and
    the reject table are derived from that written table, so the decoding runs
    once. Rerunning with the same ``run_id`` replaces that run's log records
    instead of appending them again. Returns the written verdicts.
    """
    judged = judged_ballots(ballots, "session_id", "received_at").select(
        "ballot_id", "session_id", "received_at", "language", "age", "verdict"
    )
    verdicts_dir = os.path.join(out_dir, "verdicts")
    judged.write.mode("overwrite").parquet(verdicts_dir)
    verdicts = spark.read.parquet(verdicts_dir)
    accepted = verdicts.where(F.col("verdict") == VERDICT_ACCEPTED)
    append_accepted(accepted, "ballot_id", "received_at", BALLOT_PARTITION, os.path.join(out_dir, "vote_log"), run_id)
    rejected = verdicts.where(F.col("verdict") != VERDICT_ACCEPTED)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", f"run={run_id}"))
    return verdicts


def ballot_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole intake job over ``ballots``: one verdict per ballot, accepted votes logged."""
    out_dir = out_dir or paths.run_folder(spark, "ballot_intake")
    verdicts = intake(spark, ballots_table(spark, data_dir), out_dir, run_id="ballots")
    return verdicts.select("ballot_id", "session_id", "language", "age", "verdict")


# Expected results in DuckDB SQL over the ``ballots`` table. Copies of a ballot
# are identical rows, so DISTINCT keeps one row per ballot_id.
_VOTE = wire_sql.message_state("hex(body)")

JUDGED_BALLOTS_SQL = f"""
WITH b AS (SELECT DISTINCT ballot_id, session_id, received_at, body FROM ballots),
d AS (
    SELECT *, octet_length(body) AS body_bytes,
           CASE WHEN body IS NOT NULL AND octet_length(body) <= 200 THEN {_VOTE} END AS st
    FROM b
)
SELECT ballot_id, session_id, received_at, body, body_bytes,
       CASE WHEN st.mode = 0 THEN st.f1 END AS language,
       CASE WHEN st.mode = 0 THEN st.f2 END AS age,
       CASE WHEN body IS NULL THEN 'Could not parse'
            WHEN body_bytes > 200 THEN 'Payload too large'
            WHEN st.mode <> 0 THEN 'Could not parse'
            WHEN st.f1 = 0 THEN 'Pick a language.'
            WHEN st.f2 < 1 OR st.f2 > 120 THEN 'Invalid age'
            ELSE 'Thank you!' END AS verdict
FROM d
"""

DECODED_BALLOTS_SQL = f"""
WITH b AS (SELECT DISTINCT ballot_id, body FROM ballots),
d AS (SELECT *, CASE WHEN body IS NOT NULL THEN {_VOTE} END AS st FROM b)
SELECT ballot_id, body,
       CASE WHEN st.mode = 0 THEN st.f1 END AS language,
       CASE WHEN st.mode = 0 THEN st.f2 END AS age,
       body IS NULL OR st.mode <> 0 AS malformed
FROM d
"""

ACCEPTED_COUNTS_SQL = f"""
SELECT language, age - age % 10 AS age, count(*) AS count
FROM ({JUDGED_BALLOTS_SQL}) WHERE verdict = 'Thank you!' GROUP BY 1, 2
"""

ACCEPTED_BUCKETS_RANKED_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, language, age) - 1)::INTEGER AS position, language, age, count
FROM ({ACCEPTED_COUNTS_SQL})
"""

ACCEPTED_SNAPSHOT_SQL = f"""
SELECT 'stats' AS store_key,
       unhex(coalesce(string_agg({wire_sql.bucket_hex('language', 'age', 'count')}, '' ORDER BY language, age), ''))
           AS value
FROM ({ACCEPTED_COUNTS_SQL})
"""

BALLOTS_PER_VERDICT_SQL = f"""
SELECT verdict, count(*) AS ballots FROM ({JUDGED_BALLOTS_SQL}) GROUP BY 1
"""

QUARANTINED_BALLOTS_SQL = f"""
SELECT ballot_id, session_id, received_at, body,
       CASE WHEN body IS NULL THEN 'missing body' WHEN body_bytes > 200 THEN 'too large' ELSE 'malformed' END
           AS reason
FROM ({JUDGED_BALLOTS_SQL}) WHERE verdict IN ('Could not parse', 'Payload too large')
"""

UNVALIDATED_BALLOT_COUNTS_SQL = f"""
SELECT language, age - age % 10 AS age, count(*) AS count
FROM ({DECODED_BALLOTS_SQL}) WHERE NOT malformed GROUP BY 1, 2
"""

BODY_SIZES_SQL = """
SELECT DISTINCT ballot_id, octet_length(body)::INTEGER AS body_bytes,
       coalesce(octet_length(body) <= 200, false) AS passes
FROM ballots
"""

DECODED_VOTES_SQL = f"SELECT ballot_id, language, age, malformed FROM ({DECODED_BALLOTS_SQL})"

CANONICAL_PAYLOADS_SQL = f"""
SELECT ballot_id, unhex({wire_sql.vote_hex('language', 'age')}) AS payload,
       unhex({wire_sql.vote_hex('language', 'age')}) = body AS same_as_body
FROM ({DECODED_BALLOTS_SQL}) WHERE NOT malformed
"""

DECODED_VERDICTS_SQL = f"""
SELECT ballot_id, language, age,
       CASE WHEN language = 0 THEN 'Pick a language.'
            WHEN age < 1 OR age > 120 THEN 'Invalid age'
            ELSE 'Thank you!' END AS verdict
FROM ({DECODED_BALLOTS_SQL}) WHERE NOT malformed
"""

ACCEPTED_LOG_RECORDS_SQL = f"""
SELECT ballot_id, '' AS record_key, unhex({wire_sql.vote_hex('language', 'age')}) AS value
FROM ({JUDGED_BALLOTS_SQL}) WHERE verdict = 'Thank you!'
"""

BALLOT_VERDICTS_SQL = f"SELECT ballot_id, session_id, language, age, verdict FROM ({JUDGED_BALLOTS_SQL})"

STREAMED_BALLOT_VERDICTS_SQL = f"SELECT ballot_id, language, age, verdict FROM ({JUDGED_BALLOTS_SQL})"
