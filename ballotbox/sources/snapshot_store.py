"""The snapshot store: published results, one row per store key and batch.

A store folder holds versions; its ``_current`` pointer names the live one.
A version has two Parquet datasets with the same columns:

* ``base``, partitioned by ``store_key``: rows written in bulk, in few files;
* ``live``, partitioned by ``store_key`` and ``batch_id``: rows published one
  micro-batch at a time. Publishing overwrites only that batch's partition,
  so a replayed micro-batch replaces its own row instead of adding another.

Readers take a batch from ``live`` where both have it, and prune on ``store_key``. Bulk changes (merging a set of
batches, compaction, retention) write a complete new version in one Spark job
and then swap the pointer, so readers see the old rows or the new ones, never
a mix. Bulk changes must not run while a live job publishes into the same
store; old versions are left in place for readers still using them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.sources.paths import exists, hadoop_path, run_folder
from ballotbox.sources.tables import SNAPSHOT_STORE

POINTER = "_current"
#: Bulk rewrites deal out each key in blocks of 2**BLOCK_BITS batch ids, so no task writes a whole long history.
BLOCK_BITS = 12


def current_version(spark: SparkSession, store: str) -> str:
    """Folder holding the store's current rows."""
    fs, pointer = hadoop_path(spark, os.path.join(store, POINTER))
    if not fs.exists(pointer):
        return os.path.join(store, "data")
    stream = fs.open(pointer)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        name = reader.readLine().strip()
    finally:
        stream.close()
    return os.path.join(store, name)


BASE, LIVE = "base", "live"


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All rows of the store with the declared snapshot schema."""
    folder = current_version(spark, store)
    base, live = (
        spark.read.schema(SNAPSHOT_STORE).parquet(path).select(*SNAPSHOT_STORE.fieldNames()) if exists(spark, path) else None
        for path in (os.path.join(folder, BASE), os.path.join(folder, LIVE))
    )
    if base is None or live is None:
        return base or live or spark.createDataFrame([], SNAPSHOT_STORE)
    batch = ["store_key", "batch_id"]
    return base.join(live.select(*batch).distinct(), batch, "left_anti").select(*live.columns).unionByName(live)


def publish(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Publish rows of single micro-batches; each (store_key, batch_id) replaces its earlier row."""
    (
        rows.select(*SNAPSHOT_STORE.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("store_key", "batch_id")
        .parquet(os.path.join(current_version(spark, store), LIVE))
    )


def merge(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Publish many batches at once: rows replace the stored rows of their (store_key, batch_id).

    The store is rewritten as a new version in one commit. The new rows are written
    first, since they are used twice and may be dear to compute.
    """
    staged = run_folder(spark, "snapshot_merge")
    rows.select(*SNAPSHOT_STORE.fieldNames()).write.parquet(staged)
    new = spark.read.schema(SNAPSHOT_STORE).parquet(staged)
    kept = read_store(spark, store).join(new.select("store_key", "batch_id").distinct(),
                                         ["store_key", "batch_id"], "left_anti")
    replace_all(spark, kept.unionByName(new), store)


def replace_all(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Replace every row of the store with ``rows`` in one commit.

    The rows are written to a new version folder by one job; only when it has
    finished does the pointer name the new folder. The pointer is written under
    a temporary name and renamed over the old one. The old version is left in
    place for readers that are still using it.
    """
    name = f"v-{uuid.uuid4().hex}"
    (
        rows.select(*SNAPSHOT_STORE.fieldNames())
        .repartition("store_key", F.shiftright("batch_id", BLOCK_BITS))
        .write.mode("errorifexists")
        .partitionBy("store_key")
        .parquet(os.path.join(store, name, BASE))
    )
    jvm = spark.sparkContext._jvm
    fs, pointer = hadoop_path(spark, os.path.join(store, POINTER))
    staged = jvm.org.apache.hadoop.fs.Path(os.path.join(store, f".{POINTER}-{name}"))
    out = fs.create(staged, False)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        pointer.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    renames = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    renames[0] = overwrite
    context.rename(staged, pointer, renames)


def snapshot_rows(values: DataFrame, key: str, batch_id, written_at=None) -> DataFrame:
    """Shape encoded values (a ``value`` column) as store rows under ``key`` and ``batch_id``."""
    batch = batch_id if not isinstance(batch_id, int) else F.lit(batch_id).cast("long")
    return values.select(
        F.lit(key).alias("store_key"),
        batch.cast("long").alias("batch_id"),
        "value",
        (written_at if written_at is not None else F.current_timestamp()).alias("written_at"),
    )
