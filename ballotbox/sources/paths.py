"""Where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables, from ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local session without it gets a fresh local folder, which is then also set as
    the checkpoint folder of the Spark context.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ballotbox-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "ballotbox", job, uuid.uuid4().hex)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``, as Spark's own writers use them."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents where they are missing."""
    fs, hpath = hadoop_path(spark, path)
    fs.mkdirs(hpath)


def read_line(spark: SparkSession, path: str) -> str | None:
    """First line of a small text file, or None if it does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        java = spark.sparkContext._jvm.java.io
        return java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def create_line(spark: SparkSession, path: str, line: str) -> None:
    """Create a text file of one line; fails if it exists."""
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(line.encode("utf-8")))
    finally:
        out.close()
