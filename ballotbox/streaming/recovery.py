"""Bring the live count back after its checkpoint is lost.

The totals last published are a complete count up to a known place in the log: the store has the
totals, and the table of counted ranges tells where each batch stopped. A recovered job starts from
both and counts on. It publishes under higher batch ids than before, so readers take its results
as the latest, and adds the ranges that it counts, so that it can be recovered in turn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotbox.functions.constants import LIVE_KEY
from ballotbox.operators import snapshots
from ballotbox.sources import paths, snapshot_store, tables
from ballotbox.sources.vote_log import after_offsets, read_vote_log
from ballotbox.streaming.survey import new_votes, publisher

PARTITION = ["topic", "log_partition"]


def stopped_at(ranges: DataFrame, batch_id: int) -> DataFrame:
    """Last offset counted up to a batch, one row per log partition: ``topic, log_partition, end_offset``."""
    last = ranges.where(F.col("batch_id") <= batch_id).groupBy(*PARTITION).agg(F.max_by("until_offset", F.struct("batch_id", "until_offset")).alias("until"))
    return last.select(*PARTITION, (F.col("until") - 1).alias("end_offset"))


def save_start(spark: SparkSession, store: str, ranges: DataFrame, folder: str, key: str) -> int:
    """Save totals and offsets to start from, once; returns the id of the batch they belong to (-1 without any).

    A restarted job finds what its first start saved, whatever has been published since.
    """
    marker = os.path.join(folder, "batch")
    if (batch := paths.read_line(spark, marker)) is None:
        published = snapshot_store.read_store(spark, store).where(F.col("store_key") == key)
        row = snapshots.latest_per_key(published).select("batch_id").first()
        batch = row["batch_id"] if row else -1
        totals = snapshots.unpack_snapshots(snapshots.latest_value(published, key)).groupBy("language", "age").agg(F.sum("count").alias("count"))
        totals.write.mode("overwrite").parquet(os.path.join(folder, "totals"))
        stopped_at(ranges, batch).write.mode("overwrite").parquet(os.path.join(folder, "offsets"))
        paths.create_line(spark, marker, str(batch))
    return int(batch)


def counting_writer(spark: SparkSession, store: str, ranges_dir: str, start: str, batch: int, key: str):
    """A ``foreachBatch`` function: publish start totals plus counts so far, and the log ranges counted."""
    totals = spark.read.parquet(os.path.join(start, "totals"))
    publish = publisher(store, key)
    reached: dict[tuple, int] = {(r.topic, r.log_partition): r.end_offset + 1 for r in spark.read.parquet(os.path.join(start, "offsets")).collect()}
    if paths.exists(spark, ranges_dir):
        own = tables.read_ranges(spark, ranges_dir).where(F.col("batch_id") > batch)
        resumed = {(r.topic, r.log_partition, r.batch_id): r.until_offset for r in own.collect()}
    else:
        resumed = {}

    def write_batch(counts: DataFrame, number: int) -> None:
        """``counts``: complete counts per language, decade and log partition, with the offsets reached."""
        counts, batch_id = counts.persist(), batch + 1 + number
        for (topic, partition, earlier), until in list(resumed.items()):  # of batches before a restart
            if earlier < batch_id:
                reached[topic, partition] = max(until, reached.get((topic, partition), 0))
        resumed.clear()
        rows = []
        for r in counts.groupBy(*PARTITION).agg(F.max("until").alias("until")).collect():
            since = reached.get((r.topic, r.log_partition), 0)
            if r.until > since:
                rows.append((batch_id, r.topic, r.log_partition, since, r.until))
                reached[r.topic, r.log_partition] = r.until
        if rows:
            found = spark.createDataFrame(rows, tables.BATCH_OFFSETS).coalesce(1)
            found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(ranges_dir)
        both = counts.select("language", "age", "count").union(totals.select("language", "age", "count"))
        publish(both.groupBy("language", "age").agg(F.sum("count").alias("count")), batch_id)
        counts.unpersist()

    return write_batch


def recover_survey(spark: SparkSession, log_path: str, store: str, ranges: DataFrame, ranges_dir: str, checkpoint: str, *,
                   key: str = LIVE_KEY, trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start counting where the last published batch stopped; returns the running query.

    ``ranges`` lists the log ranges that each batch counted (``batch_id, topic,
    log_partition, from_offset, until_offset``); those of the new batches are added to
    ``ranges_dir``. Log partitions without a range are counted from their start, and without a published
    result everything is. Restarts on the same checkpoint continue from it.
    """
    start = os.path.join(checkpoint, "start")
    batch = save_start(spark, store, ranges, start, key)
    log = read_vote_log(spark, log_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    votes = new_votes(after_offsets(log, spark.read.parquet(os.path.join(start, "offsets"))))
    counts = votes.groupBy("language", F.col("decade").alias("age"), *PARTITION).agg(
        F.count(F.lit(1)).alias("count"), (F.max("log_offset") + 1).alias("until")
    )
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(counting_writer(spark, store, ranges_dir, start, batch, key))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
