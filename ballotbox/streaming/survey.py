"""The live survey job: running counts of the vote log, published after every batch.

The log is read as a stream with its declared schema. Copies of a record are
dropped by a map of the offsets seen, values are decoded strictly, and a complete-mode count per (language, decade) keeps the running
totals in the checkpoint's state store. After each micro-batch that brought
records, the whole result is encoded as one ``SurveyResult`` and written to the
snapshot store under that micro-batch's id, replacing any earlier write of the
same batch, so a replayed batch never publishes twice.

A new checkpoint starts either at the beginning of the log or, like a fresh
consumer of a live topic, at its current end. Restarting on an existing
checkpoint continues from its saved offsets and totals; nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballotbox.functions.constants import LIVE_KEY
from ballotbox.operators import snapshots, votes
from ballotbox.sources import paths, snapshot_store
from ballotbox.sources.tables import LOG_RECORD_ID, SNAPSHOT_STORE
from ballotbox.sources.vote_log import after_offsets, log_end_offsets, read_vote_log
from ballotbox.streaming.arrivals import first_arrivals

START_OFFSETS = "start_offsets"


def running_counts(log_stream: DataFrame) -> DataFrame:
    """Running counts per (language, decade) of a streaming vote log, one per distinct record.

    The state has one bit for every record ever seen, so a copy is dropped and a
    first arrival counts however late it comes.
    """
    return votes.count_buckets(new_votes(log_stream))


def new_votes(log_stream: DataFrame) -> DataFrame:
    """Record id, language and decade of every distinct record of a streaming vote log."""
    decoded = votes.decode_votes(log_stream.select(*LOG_RECORD_ID, "value"), "value", "fail")
    keyed = votes.bucket_ages(decoded).select(*LOG_RECORD_ID, "language", "decade")
    return first_arrivals(keyed, LOG_RECORD_ID[:-1], LOG_RECORD_ID[-1])


def publisher(store: str, key: str = LIVE_KEY):
    """A ``foreachBatch`` function that publishes each batch's complete result to ``store``.

    New distinct records always change some count, so a batch whose result
    equals the last published one (no result counts as empty) brought none and
    publishes nothing. The last published value, one snapshot, is kept between
    batches and read from the store once per start, so a batch never lists
    the store's growing history. A replayed batch overwrites its own row.
    """
    last: dict[str, bytes | None] = {}

    def publish_batch(counts: DataFrame, batch_id: int) -> None:
        """Publish this batch's complete result unless it equals the last one published."""
        spark = counts.sparkSession
        if "value" not in last:
            stored = snapshots.latest_value(snapshot_store.read_store(spark, store), key).first()["value"]
            last["value"] = bytes(stored) if stored is not None else b""
        value = bytes(snapshots.encode_snapshot(counts).first()["value"])
        if value == last["value"]:
            return
        row = [(key, batch_id, value, dt.datetime.now(dt.timezone.utc))]
        snapshot_store.publish(spark, spark.createDataFrame(row, SNAPSHOT_STORE), store)
        last["value"] = value

    return publish_batch


def start_at_end(spark: SparkSession, log_path: str, checkpoint: str, log_stream: DataFrame, **read) -> DataFrame:
    """Limit ``log_stream`` to records beyond the log's end when the checkpoint was first made.

    The end offsets are saved next to the checkpoint on the first start and
    read back on every restart, so records added while stopped still count.
    """
    saved = os.path.join(checkpoint, START_OFFSETS)
    if not paths.exists(spark, os.path.join(saved, "_SUCCESS")):
        log_end_offsets(read_vote_log(spark, log_path, **read)).write.mode("overwrite").parquet(saved)
    return after_offsets(log_stream, spark.read.parquet(saved))


def run_survey(
    spark: SparkSession,
    log_path: str,
    store: str,
    checkpoint: str,
    *,
    key: str = LIVE_KEY,
    starting: str = "earliest",
    trigger: dict | None = None,
    log_format: str = "parquet",
    log_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the live counting job; returns the running query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: one
    micro-batch per second, as the live survey runs; ``{"availableNow": True}``
    for a bounded catch-up run). ``starting`` applies only to a new checkpoint.
    Every micro-batch has a fixed cost, so where a log has many small files, bound
    batches by ``max_bytes_per_trigger`` and not by ``max_files_per_trigger``.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    read = {"format": log_format, "options": log_options}
    if log_format == "kafka":
        options = dict(log_options or {}, startingOffsets=starting)
        stream = read_vote_log(spark, streaming=True, format="kafka", options=options)
    else:
        stream = read_vote_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger,
                               max_bytes_per_trigger=max_bytes_per_trigger, **read)
        if starting == "latest":
            stream = start_at_end(spark, log_path, checkpoint, stream, **read)
    return (
        running_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publisher(store, key))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .queryName(f"survey-{key}")
        .start()
    )


def run_until_caught_up(spark: SparkSession, log_path: str, store: str, checkpoint: str, **kwargs) -> None:
    """Run the live job over everything available now, then stop."""
    query = run_survey(spark, log_path, store, checkpoint, trigger={"availableNow": True}, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def published_result(spark: SparkSession, store: str, key: str = LIVE_KEY) -> DataFrame:
    """Buckets of the latest snapshot published under ``key``: ``language, age, count``."""
    latest = snapshots.latest_value(snapshot_store.read_store(spark, store), key)
    return snapshots.unpack_snapshots(latest).select("language", "age", "count")
