"""Watch the snapshot store as a stream and keep the snapshots that differ from the one before.

Files may arrive in any order. Batch ids are taken in blocks. A micro-batch is added to the
history of its blocks, and only those blocks are read and compared again, so
its work does not grow with the history. A block's results replace its earlier ones. Whether a
block's first snapshot is a change depends on the block before; a small table with the first and last
snapshot of every block settles that when the changes are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotbox.functions.constants import LIVE_KEY
from ballotbox.plans.store import batches_of, changed
from ballotbox.sources import paths

#: Batch ids that agree but for so many low bits are in one block and compared together.
BLOCK_BITS = 12

SNAPSHOTS = "store_key string, batch_id long, value binary, written_at timestamp"
ENDS = f"{SNAPSHOTS}, first boolean"
RESULTS = "store_key string, batch_id long, buckets int"


def _replace(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows``, replacing only the partitions that they fall in."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def block_ends(batches: DataFrame) -> DataFrame:
    """The first and the last snapshot of each key and block; a lone one counts as first."""
    snapshot = F.struct("batch_id", "value", "written_at")
    ends = batches.groupBy("store_key", "block").agg(F.min_by(snapshot, "batch_id").alias("low"), F.max_by(snapshot, "batch_id").alias("high"))
    first = ends.select("store_key", "block", "low.*", F.lit(True).alias("first"))
    return first.union(ends.where("low.batch_id < high.batch_id").select("store_key", "block", "high.*", F.lit(False)))


def change_writer(out_dir: str):
    """A ``foreachBatch`` function that keeps ``out_dir`` equal to the changes of all rows seen."""
    history, results, ends = (os.path.join(out_dir, name) for name in ("history", "changes", "ends"))

    def write_batch(arrived: DataFrame, number: int) -> None:
        """Add one micro-batch to the history and compare the blocks it touches."""
        spark = arrived.sparkSession
        block = F.shiftright("batch_id", BLOCK_BITS).alias("block")
        rows = arrived.select("store_key", "batch_id", "value", "written_at", block, F.lit(number).cast("long").alias("arrival"))
        _replace(rows, history, "block", "arrival")
        touched = [os.path.join(history, f"block={r.block}") for r in rows.select("block").distinct().collect()]
        if not touched:
            return
        seen = spark.read.schema(SNAPSHOTS).option("basePath", history).parquet(*touched).select("store_key", "batch_id", "value", "written_at")
        _replace(block_ends(batches_of(seen).withColumn("block", block)), ends, "block", "store_key")
        kept = changed(seen.withColumn("store_key", F.struct("store_key", block)))
        _replace(kept.select("store_key.*", "batch_id", F.size("buckets").alias("buckets")), results, "block", "store_key")

    return write_batch


def run_change_stream(store_stream: DataFrame, out_dir: str, checkpoint: str, key: str | None = LIVE_KEY,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the change stream, keeping its history and results under ``out_dir``."""
    rows = store_stream if key is None else store_stream.where(F.col("store_key") == key)
    return (
        rows.writeStream.foreachBatch(change_writer(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def changes_written(spark, out_dir: str) -> DataFrame:
    """(store_key, batch_id, buckets) of each snapshot that changed its key's result, so far."""
    results, ends = os.path.join(out_dir, "changes"), os.path.join(out_dir, "ends")
    if not paths.exists(spark, results):
        return spark.createDataFrame([], RESULTS)
    ends = spark.read.schema(ENDS).parquet(ends)
    batch = ["store_key", "batch_id"]
    same = ends.where("first").select(*batch).join(changed(ends).select(*batch), batch, "left_anti")
    return spark.read.schema(RESULTS).parquet(results).select("store_key", "batch_id", "buckets").join(same, batch, "left_anti")
