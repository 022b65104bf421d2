"""Jobs over ``vote_log``, the records of the votes topic as a log consumer sees them.

A record is identified by (topic, log_partition, log_offset) and exported
copies of a record count once. Values are decoded strictly: the log only holds
what the intake accepted, so a value that does not decode fails the job. Votes
are counted without validation, as the live job counts them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions.constants import LIVE_KEY
from ballotbox.functions.text import language_label
from ballotbox.operators import running, snapshots, votes
from ballotbox.plans import wire_sql
from ballotbox.plans.ballots import ranked_counts
from ballotbox.sources import paths, snapshot_store, tables
from ballotbox.sources.vote_log import distinct_records, read_vote_log


def vote_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole vote log, from its earliest record, with the declared schema."""
    return read_vote_log(spark, tables.table_path(data_dir, "vote_log"))


def decoded_records(log: DataFrame) -> DataFrame:
    """Distinct log records with their decoded ``language``, ``age`` and ``decade``.

    Values are decoded where they are scanned, and copies are then dropped on
    the record id, so the shuffle carries ids and small integers, never values.
    """
    decoded = votes.bucket_ages(votes.decode_votes(log, "value", "fail").drop("value", "malformed"))
    return distinct_records(decoded)


def log_counts(log: DataFrame) -> DataFrame:
    """Records per (language, decade) of the whole log: ``language, age, count``."""
    decoded = votes.bucket_ages(votes.decode_votes(log.select(*tables.LOG_RECORD_ID, "value"), "value", "fail"))
    keyed = decoded.select(*tables.LOG_RECORD_ID, "language", "decade")
    return votes.count_buckets(distinct_records(keyed))


def survey_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of the live job: every vote in the log counted by language and decade."""
    return log_counts(vote_log(spark, data_dir))


def vote_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote log with its declared schema, one row per record, values undecoded."""
    return distinct_records(vote_log(spark, data_dir)).select(
        "topic", "log_partition", "log_offset", "record_key", "value", "log_time"
    )


def decade_bucketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log record decoded and keyed by language and age decade."""
    log = vote_log(spark, data_dir).select(*tables.LOG_RECORD_ID, "value")
    return decoded_records(log).select("topic", "log_partition", "log_offset", "language", "age", "decade")


def bucket_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buckets of the full log count ranked largest first, with a 0-based position."""
    return ranked_counts(survey_count_batch(spark, data_dir))


def snapshot_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full log count nested into one row holding every bucket, by language then age."""
    return snapshots.assemble_snapshot(survey_count_batch(spark, data_dir))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded language code with its name ('' if undeclared) and number of records."""
    decoded = decoded_records(vote_log(spark, data_dir).select(*tables.LOG_RECORD_ID, "value"))
    counted = decoded.groupBy("language").agg(F.count(F.lit(1)).alias("records"))
    return counted.select("language", language_label("language").alias("label"), "records")


def log_export_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records present more than once in the export, with their number of copies."""
    ids = vote_log(spark, data_dir).select(*tables.LOG_RECORD_ID)
    counted = ids.groupBy(*tables.LOG_RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def hourly_log_counts(log: DataFrame) -> DataFrame:
    """Distinct records per (UTC hour of log_time, language, decade)."""
    decoded = decoded_records(log.select(*tables.LOG_RECORD_ID, "value", "log_time"))
    return running.hourly_counts(decoded)


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per language and decade after every UTC hour of the log, empty hours included."""
    totals = running.running_totals(hourly_log_counts(vote_log(spark, data_dir)))
    return totals.select(running.hour_start("hour").alias("batch_start"), "language", "age", "count")


def publish_hourly(
    spark: SparkSession, log: DataFrame, store: str, key: str = LIVE_KEY, epoch: dt.datetime = running.BATCH_EPOCH
) -> DataFrame:
    """Publish the running result after every hour of ``log`` that brought records.

    Each hour is one batch, numbered in whole hours from ``epoch``; rewriting
    a batch replaces its row in the store. All hours are merged into the store
    in one commit. Returns the rows published.
    """
    encoded = running.hourly_snapshots(hourly_log_counts(log), epoch)
    rows = snapshot_store.snapshot_rows(encoded, key, F.col("batch_id"))
    snapshot_store.merge(spark, rows, store)
    return snapshot_store.read_store(spark, store).where(F.col("store_key") == key)


def snapshot_publish(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The encoded running result published after each hourly batch of the log that had records."""
    store = store or os.path.join(paths.run_folder(spark, "snapshot_publish"), "snapshot_store")
    published = publish_hourly(spark, vote_log(spark, data_dir), store)
    return published.select("store_key", "batch_id", "value")


def backfill_snapshot(spark: SparkSession, log: DataFrame, store: str, batch_id: int, key: str = LIVE_KEY) -> DataFrame:
    """Recount the whole log and publish it as one snapshot, replacing an earlier backfill.

    The backfill is written as batch ``batch_id`` of ``key``; writing it again
    replaces that row. Readers see it as the latest result only if no higher
    batch id is stored. Returns the published row.
    """
    encoded = snapshots.encode_snapshot(log_counts(log))
    snapshot_store.publish(spark, snapshot_store.snapshot_rows(encoded, key, batch_id), store)
    stored = snapshot_store.read_store(spark, store)
    return stored.where((F.col("store_key") == key) & (F.col("batch_id") == batch_id))


def survey_snapshot_backfill(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The whole log recounted and published as one encoded ``stats`` snapshot."""
    store = store or os.path.join(paths.run_folder(spark, "survey_snapshot_backfill"), "snapshot_store")
    return backfill_snapshot(spark, vote_log(spark, data_dir), store, batch_id=0).select("store_key", "value")


# Expected results in DuckDB SQL over the ``vote_log`` table. Copies of a record
# are identical rows, so DISTINCT keeps one row per record.
DECODED_RECORDS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, log_partition, log_offset, record_key, value, log_time FROM vote_log),
d AS (SELECT *, {wire_sql.message_state("hex(value)")} AS st FROM r)
SELECT topic, log_partition, log_offset, record_key, value, log_time,
       st.f1 AS language, st.f2 AS age, st.f2 - st.f2 % 10 AS decade,
       epoch_us(log_time) // 3600000000 AS hour
FROM d
"""

LOG_COUNTS_SQL = f"""
SELECT language, decade AS age, count(*) AS count FROM ({DECODED_RECORDS_SQL}) GROUP BY 1, 2
"""

RECORDS_SQL = """
SELECT DISTINCT topic, log_partition, log_offset, record_key, value, log_time FROM vote_log
"""

RECORD_DECADES_SQL = f"""
SELECT topic, log_partition, log_offset, language, age, decade FROM ({DECODED_RECORDS_SQL})
"""

RANKED_LOG_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, language, age) - 1)::INTEGER AS position, language, age, count
FROM ({LOG_COUNTS_SQL})
"""

NESTED_LOG_COUNTS_SQL = f"""
SELECT coalesce(list({{'language': language, 'age': age, 'count': count}} ORDER BY language, age), [])
    AS buckets
FROM ({LOG_COUNTS_SQL})
"""

RECORDS_PER_LANGUAGE_SQL = f"""
SELECT language,
       CASE language WHEN 1 THEN 'ASSEMBLY' WHEN 2 THEN 'ERLANG' WHEN 3 THEN 'LISP'
            WHEN 4 THEN 'BASH' WHEN 5 THEN 'HASKELL' ELSE '' END AS label,
       count(*) AS records
FROM ({DECODED_RECORDS_SQL}) GROUP BY 1
"""

REPEATED_RECORDS_SQL = """
SELECT topic, log_partition, log_offset, count(*) AS copies
FROM vote_log GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

_HOURLY = f"SELECT hour, language, decade AS age, count(*) AS n FROM ({DECODED_RECORDS_SQL}) GROUP BY 1, 2, 3"

HOURLY_RUNNING_TOTALS_SQL = f"""
WITH hc AS ({_HOURLY}),
hours AS (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM hc),
firsts AS (SELECT language, age, min(hour) AS first FROM hc GROUP BY 1, 2),
grid AS (SELECT h.hour, f.language, f.age FROM hours h JOIN firsts f ON h.hour >= f.first)
SELECT make_timestamp(g.hour * 3600000000) AS batch_start, g.language, g.age,
       sum(coalesce(hc.n, 0)) OVER (PARTITION BY g.language, g.age ORDER BY g.hour) AS count
FROM grid g LEFT JOIN hc ON hc.hour = g.hour AND hc.language = g.language AND hc.age = g.age
"""

HOURLY_SNAPSHOTS_SQL = f"""
WITH hc AS ({_HOURLY}),
active AS (SELECT DISTINCT hour FROM hc),
totals AS (
    SELECT a.hour, hc.language, hc.age, sum(hc.n) AS count
    FROM active a JOIN hc ON hc.hour <= a.hour GROUP BY 1, 2, 3
)
SELECT 'stats' AS store_key,
       (hour - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') // 3600000000)::BIGINT AS batch_id,
       unhex(string_agg({wire_sql.bucket_hex('language', 'age', 'count')}, '' ORDER BY language, age)) AS value
FROM totals GROUP BY hour
"""

LOG_SNAPSHOT_SQL = f"""
SELECT 'stats' AS store_key,
       unhex(coalesce(string_agg({wire_sql.bucket_hex('language', 'age', 'count')}, '' ORDER BY language, age), ''))
           AS value
FROM ({LOG_COUNTS_SQL})
"""
