"""The vote log: read it as a table or a stream, and append records to it.

Offline the log is a Parquet dataset with the declared ``VOTE_LOG`` columns.
A Kafka topic can be read or written instead by passing ``format="kafka"`` and
the usual Kafka options; its records are mapped to the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ballotbox.sources.tables import LOG_RECORD_ID, VOTE_LOG, one_per, stream_path

# Partition column that keeps each append run replaceable on its own.
RUN_COLUMN = "append_run"


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        "topic",
        F.col("key").cast("string").alias("record_key"),
        "value",
        F.col("timestamp").alias("log_time"),
    )


def read_vote_log(
    spark: SparkSession,
    path: str | None = None,
    *,
    streaming: bool = False,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    start_after: DataFrame | None = None,
) -> DataFrame:
    """Read the vote log with its declared schema, as a table or a stream.

    By default the whole log is read from its earliest record. ``start_after``
    (``topic, log_partition, end_offset``) starts each log partition after the
    given offset instead. Copies of a record are not removed here.

    A Kafka topic is read with ``format="kafka"``; its one hot partition (every
    survey record has the same key) is split over several tasks through
    ``minPartitions``, which defaults to the cluster's parallelism.
    """
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        options.setdefault("startingOffsets", "earliest")
        options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        log = _from_kafka(reader.format("kafka").options(**options).load())
    else:
        reader = reader.schema(VOTE_LOG).format(format).options(**options)
        if streaming and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if streaming and max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        if streaming:
            path = stream_path(spark, path)
        log = reader.load(path).select(*VOTE_LOG.fieldNames())
    return log if start_after is None else after_offsets(log, start_after)


def log_end_offsets(log: DataFrame) -> DataFrame:
    """Last offset of each (topic, log_partition) of a vote log table: one row per log partition."""
    return log.groupBy("topic", "log_partition").agg(F.max("log_offset").alias("end_offset"))


# Up to so many log partitions, their end offsets become a filter that Parquet scans can use.
MAX_LITERAL_PARTITIONS = 200
# Largest number of log partitions whose end offsets are broadcast to every task.
MAX_BROADCAST_PARTITIONS = 100_000


def beyond(ends: list[Row]) -> Column:
    """Filter for records after the given ends, or of log partitions that have none; only comparisons with literals."""
    later, elsewhere = F.lit(False), F.lit(True)
    for end in ends:
        here = (F.col("topic") == end["topic"]) & (F.col("log_partition") == end["log_partition"])
        later |= here & (F.col("log_offset") > end["end_offset"])
        elsewhere &= (F.col("topic") != end["topic"]) | (F.col("log_partition") != end["log_partition"])
    return later | elsewhere


def after_offsets(log: DataFrame, ends: DataFrame) -> DataFrame:
    """Records of ``log`` beyond ``ends`` (``topic, log_partition, end_offset``).

    ``ends`` has one row per log partition; partitions missing from it are read
    from the start. Few ends become a filter that reaches the scan, which then skips
    the row groups that hold older records only. More are broadcast once
    their number is checked, and joined by a shuffle beyond that.
    """
    few = ends.limit(MAX_LITERAL_PARTITIONS + 1).collect()
    if len(few) <= MAX_LITERAL_PARTITIONS:
        return log.where(beyond(few))
    if ends.count() <= MAX_BROADCAST_PARTITIONS:
        ends = F.broadcast(ends)
    joined = log.join(ends, ["topic", "log_partition"], "left")
    keep = F.col("end_offset").isNull() | (F.col("log_offset") > F.col("end_offset"))
    return joined.where(keep).select(*log.columns)


def append_vote_log(
    records: DataFrame,
    path: str,
    run_id: str,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Append vote log records; a rerun with the same ``run_id`` replaces its own records.

    ``records`` must have the ``VOTE_LOG`` columns. A failed write fails the job.
    """
    records = records.select(*VOTE_LOG.fieldNames())
    if format == "kafka":
        (
            records.select(F.col("record_key").alias("key"), "value")
            .write.format("kafka")
            .options(**(options or {}))
            .save()
        )
        return
    (
        records.withColumn(RUN_COLUMN, F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_COLUMN)
        .format(format)
        .options(**(options or {}))
        .save(path)
    )


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per log record identity; exported copies of a record count once.

    For a table; a stream drops copies on the record id alone, so its state
    holds ids only.
    """
    return one_per(log, *LOG_RECORD_ID)
