"""Declared schemas of the survey's tables and readers that never infer them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BALLOTS = T.StructType(
    [
        T.StructField("ballot_id", T.LongType(), False),
        T.StructField("session_id", T.StringType()),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.BinaryType()),
    ]
)

VOTE_LOG = T.StructType(
    [
        T.StructField("log_offset", T.LongType(), False),
        T.StructField("log_partition", T.IntegerType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("record_key", T.StringType()),
        T.StructField("value", T.BinaryType(), False),
        T.StructField("log_time", T.TimestampType(), False),
    ]
)
# Identity of a log record; copies of a record share it.
LOG_RECORD_ID = ["topic", "log_partition", "log_offset"]

FORM_ANSWERS = T.StructType(
    [
        T.StructField("answer_id", T.LongType(), False),
        T.StructField("session_id", T.StringType()),
        T.StructField("language_name", T.StringType()),
        T.StructField("age_text", T.StringType()),
        T.StructField("entered_at", T.TimestampType(), False),
    ]
)

VIEWER_SETTINGS = T.StructType(
    [
        T.StructField("viewer_id", T.LongType(), False),
        T.StructField("session_id", T.StringType()),
        T.StructField("rfactor_text", T.StringType()),
        T.StructField("set_at", T.TimestampType(), False),
    ]
)

SNAPSHOT_STORE = T.StructType(
    [
        T.StructField("store_key", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("value", T.BinaryType(), False),
        T.StructField("written_at", T.TimestampType(), False),
    ]
)

BATCH_OFFSETS = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("topic", T.StringType(), False),
        T.StructField("log_partition", T.IntegerType(), False),
        T.StructField("from_offset", T.LongType(), False),
        T.StructField("until_offset", T.LongType(), False),
    ]
)

LANGUAGE_CODES = T.StructType(
    [T.StructField("code", T.IntegerType(), False), T.StructField("name", T.StringType(), False)]
)

SCHEMAS = {
    "ballots": BALLOTS,
    "vote_log": VOTE_LOG,
    "form_answers": FORM_ANSWERS,
    "viewer_settings": VIEWER_SETTINGS,
    "snapshot_store": SNAPSHOT_STORE,
    "batch_offsets": BATCH_OFFSETS,
    "language_codes": LANGUAGE_CODES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def read_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Log ranges counted by each batch, from a folder partitioned by batch."""
    return spark.read.schema(BATCH_OFFSETS).parquet(path).select(*BATCH_OFFSETS.fieldNames())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob.

    The source treats a plain path as the base of its partitions, which must be
    a folder; a glob matching just the file reads it without that requirement.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        parent, name = os.path.split(path.rstrip("/"))
        return os.path.join(parent, "{" + name + "}")
    return path


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` at ``path`` (a file or a folder of files) as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path)).select(*SCHEMAS[name].fieldNames())


def one_per(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key: repeated rows that are copies of one request or record count once.

    Rows that share a key are identical copies in every table here, and
    everything derived from them is too, so dropping repeated whole rows keeps
    one per key. Grouping on all columns lets Spark use a hash aggregate, with
    a partial one before the shuffle, even when rows carry text or bytes.
    """
    if not keys or any(k not in df.columns for k in keys):
        raise ValueError(f"unknown key columns {keys}")
    return df.dropDuplicates()
