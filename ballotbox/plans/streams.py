"""Bounded runs of the streaming jobs over a folder of tables.

Each run gets a new folder under the shared checkpoint root for its
checkpoint and outputs, reads its table as a stream from the beginning,
processes everything available and stops; the result is read back from what
the stream wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions.constants import LIVE_KEY
from ballotbox.operators import snapshots
from ballotbox.plans import log
from ballotbox.plans.store import LIVE_BUCKETS_SQL
from ballotbox.sources import paths, snapshot_store, tables
from ballotbox.streaming import changes, intake, live, recovery, survey

CAUGHT_UP = {"availableNow": True}
# Files per micro-batch when catching up on a backlog of stored snapshots.
MAX_FILES_PER_TRIGGER = 16


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def survey_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The live counting job over the whole vote log; returns the last published result."""
    run_dir = run_dir or paths.run_folder(spark, "survey_count_stream")
    store = os.path.join(run_dir, "snapshot_store")
    log = tables.table_path(data_dir, "vote_log")
    survey.run_until_caught_up(spark, log, store, os.path.join(run_dir, "checkpoint"))
    return survey.published_result(spark, store)


def ballot_intake_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The intake job run as a stream over ``ballots``; returns every verdict written."""
    run_dir = run_dir or paths.run_folder(spark, "ballot_intake_stream")
    out = os.path.join(run_dir, "out")
    stream = tables.stream_table(spark, tables.table_path(data_dir, "ballots"), "ballots")
    _await(intake.run_intake(stream, out, os.path.join(run_dir, "checkpoint"), CAUGHT_UP))
    return intake.intake_verdicts(spark, out).select("ballot_id", "language", "age", "verdict")


def stats_change_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The snapshot store watched as a stream; returns each ``stats`` change emitted."""
    run_dir = run_dir or paths.run_folder(spark, "stats_change_stream")
    out = os.path.join(run_dir, "changes")
    stream = tables.stream_table(
        spark, tables.table_path(data_dir, "snapshot_store"), "snapshot_store", max_files_per_trigger=MAX_FILES_PER_TRIGGER
    )
    _await(changes.run_change_stream(stream, out, os.path.join(run_dir, "checkpoint"), trigger=CAUGHT_UP))
    return changes.changes_written(spark, out).select("batch_id", "buckets")


def live_survey(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Intake and counting run side by side over ``ballots``; returns the last published result."""
    run_dir = run_dir or paths.run_folder(spark, "live_survey")
    store = os.path.join(run_dir, "snapshot_store")
    stream = tables.stream_table(spark, tables.table_path(data_dir, "ballots"), "ballots")
    live.run_to_the_end(live.run_live_survey(spark, stream, os.path.join(run_dir, "out"), store, os.path.join(run_dir, "checkpoints"), CAUGHT_UP))
    return survey.published_result(spark, store)


def survey_count_recover(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The live count without its checkpoint: the totals last published, and the log from where they stopped."""
    run_dir = run_dir or paths.run_folder(spark, "survey_count_recover")
    store = os.path.join(run_dir, "snapshot_store")
    stored = tables.read_table(spark, data_dir, "snapshot_store").where(F.col("store_key") == LIVE_KEY)
    snapshot_store.publish(spark, snapshots.latest_per_key(stored), store)
    ranges = tables.read_table(spark, data_dir, "batch_offsets")
    log_path = tables.table_path(data_dir, "vote_log")
    _await(recovery.recover_survey(spark, log_path, store, ranges, os.path.join(run_dir, "ranges"), os.path.join(run_dir, "checkpoint"), trigger=CAUGHT_UP))
    return survey.published_result(spark, store)


# Expected result in DuckDB SQL: buckets of the last published result and the records that it had not counted.
RECOVERED_COUNTS_SQL = f"""
WITH stopped AS (
    SELECT topic, log_partition, arg_max(until_offset, batch_id) AS until FROM batch_offsets
    WHERE batch_id <= (SELECT max(batch_id) FROM snapshot_store WHERE store_key = 'stats') GROUP BY 1, 2
)
SELECT language, age, sum(count)::BIGINT AS count FROM (
    SELECT language, age, count FROM ({LIVE_BUCKETS_SQL})
    UNION ALL
    SELECT language, decade, 1 FROM ({log.RECORD_DECADES_SQL}) LEFT JOIN stopped USING (topic, log_partition)
    WHERE until IS NULL OR log_offset >= until
) GROUP BY 1, 2
"""
