"""A Spark session configured for the survey jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "ballotbox") -> SparkSession:
    """Get or create a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` to the
    data; locally, match it to the cores. Streaming state (record ids seen,
    running counts) lives in RocksDB with changelog checkpoints, so a large
    dedup state spills to local disk instead of filling executor memory. The
    provider of a checkpoint is fixed when it is created.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
