"""Jobs over what people typed: ``form_answers`` (language and age) and ``viewer_settings``.

Cleaning is strict and all built in: a language counts only when spelled
exactly as one of the five choosable names, and text counts as a number only
when it is a sign and ASCII digits that fit in an int32.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions import codec
from ballotbox.functions.constants import DEFAULT_RADIUS_FACTOR, VERDICT_ACCEPTED
from ballotbox.functions.text import language_code, parse_int
from ballotbox.operators import votes
from ballotbox.plans import wire_sql
from ballotbox.plans.ballots import FORM_PARTITION, append_accepted
from ballotbox.sources import paths, tables


def answers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``form_answers`` with its declared schema, copies included."""
    return tables.read_table(spark, data_dir, "form_answers")


def clean_submissions(answers: DataFrame) -> DataFrame:
    """Typed votes from raw answers: unusable names give language 0, unusable age text age 0."""
    return answers.withColumn("language", language_code("language_name")).withColumn(
        "age", parse_int("age_text", 0)
    )


def cleaned_answers(answers: DataFrame, *columns: str) -> DataFrame:
    """One row per answer with the cleaned ``language``, ``age`` and the ``verdict``."""
    cleaned = clean_submissions(answers.select("answer_id", "language_name", "age_text", *columns))
    judged = cleaned.select("answer_id", *columns, "language", "age", votes.vote_verdict().alias("verdict"))
    return tables.one_per(judged, "answer_id")


def submission_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw form answers turned into typed votes, code 0 or age 0 for anything unusable."""
    return cleaned_answers(answers_table(spark, data_dir)).select("answer_id", "language", "age")


def form_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of form answers per verdict after cleaning."""
    judged = cleaned_answers(answers_table(spark, data_dir))
    return judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("answers"))


def vote_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned answers split into accepted votes and rejected ones with their reason."""
    routed = votes.route_votes(cleaned_answers(answers_table(spark, data_dir)))
    return routed.select("answer_id", "language", "age", "route", "reason")


def form_intake_job(spark: SparkSession, answers: DataFrame, out_dir: str, run_id: str) -> DataFrame:
    """Clean and validate answers, append accepted votes to the log and write rejects.

    Every answer gets its canonical ``payload``. The judged answers are written
    once and the log append and reject table are derived from that table.
    Rerunning with the same ``run_id`` replaces that run's log records.
    """
    judged = cleaned_answers(answers, "entered_at").withColumn("payload", codec.encode_vote("language", "age"))
    judged_dir = os.path.join(out_dir, "answers")
    judged.write.mode("overwrite").parquet(judged_dir)
    written = spark.read.parquet(judged_dir)
    accepted = written.where(F.col("verdict") == VERDICT_ACCEPTED)
    append_accepted(accepted, "answer_id", "entered_at", FORM_PARTITION, os.path.join(out_dir, "vote_log"), run_id)
    rejected = written.where(F.col("verdict") != VERDICT_ACCEPTED)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", f"run={run_id}"))
    return written


def form_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole form job: answers cleaned, validated and encoded; accepted ones logged."""
    out_dir = out_dir or paths.run_folder(spark, "form_intake")
    written = form_intake_job(spark, answers_table(spark, data_dir), out_dir, run_id="form_answers")
    return written.select("answer_id", "language", "age", "verdict", "payload")


def viewer_factors_of(settings: DataFrame) -> DataFrame:
    """Each viewer's radius factor: the typed integer, else the default (null and empty included)."""
    return settings.select("viewer_id", parse_int("rfactor_text", DEFAULT_RADIUS_FACTOR).alias("factor"))


def viewer_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's typed radius factor, falling back to 15 when it is not integer text."""
    return viewer_factors_of(tables.read_table(spark, data_dir, "viewer_settings"))


# Expected results in DuckDB SQL over ``form_answers`` and ``viewer_settings``.
def _int_text(col: str, default: int) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END, {default})"


CLEANED_ANSWERS_SQL = f"""
WITH a AS (SELECT DISTINCT answer_id, language_name, age_text FROM form_answers),
c AS (
    SELECT answer_id,
           CASE language_name WHEN 'ASSEMBLY' THEN 1 WHEN 'ERLANG' THEN 2 WHEN 'LISP' THEN 3
                WHEN 'BASH' THEN 4 WHEN 'HASKELL' THEN 5 ELSE 0 END AS language,
           {_int_text('age_text', 0)} AS age
    FROM a
)
SELECT answer_id, language, age,
       CASE WHEN language = 0 THEN 'Pick a language.'
            WHEN age < 1 OR age > 120 THEN 'Invalid age'
            ELSE 'Thank you!' END AS verdict
FROM c
"""

CLEANED_VOTES_SQL = f"SELECT answer_id, language, age FROM ({CLEANED_ANSWERS_SQL})"

ANSWERS_PER_VERDICT_SQL = f"SELECT verdict, count(*) AS answers FROM ({CLEANED_ANSWERS_SQL}) GROUP BY 1"

ROUTED_ANSWERS_SQL = f"""
SELECT answer_id, language, age,
       CASE WHEN verdict = 'Thank you!' THEN 'accepted' ELSE 'rejected' END AS route,
       CASE WHEN verdict <> 'Thank you!' THEN verdict END AS reason
FROM ({CLEANED_ANSWERS_SQL})
"""

ENCODED_ANSWERS_SQL = f"""
SELECT answer_id, language, age, verdict, unhex({wire_sql.vote_hex('language', 'age')}) AS payload
FROM ({CLEANED_ANSWERS_SQL})
"""

VIEWER_FACTORS_SQL = f"SELECT viewer_id, {_int_text('rfactor_text', 15)} AS factor FROM viewer_settings"
