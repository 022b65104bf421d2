"""Offsets for records appended to a vote log: each run's come after all that were there before.

A run reserves its offsets before it writes and finds the same ones when it is repeated, so readers
that drop copies by offset are not misled by a rerun, and a record that comes late still
gets an offset beyond the log's end. Each log partition has one writer at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotbox.sources import paths
from ballotbox.sources.vote_log import read_vote_log

#: Reservations lie in this folder of the log; readers skip names with an underscore.
RESERVED = "_reserved"
#: Records are numbered in blocks of ``2**BLOCK_BITS`` ids.
BLOCK_BITS = 16


def numbered(records: DataFrame, order: str) -> DataFrame:
    """Add ``place``: 0, 1, ... in the order of the whole-number column ``order``, which is unique.

    One task numbers a block of ids at a time; where blocks begin comes from one row per block.
    """
    blocked = records.withColumn("_block", F.shiftright(order, BLOCK_BITS))
    sizes = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_block")) - F.col("_size")
    inside = F.row_number().over(Window.partitionBy("_block").orderBy(order)) - 1
    placed = blocked.withColumn("_inside", inside).join(sizes.select("_block", before.alias("_before")), "_block")
    return placed.withColumn("place", F.col("_before") + F.col("_inside")).select(*records.columns, "place")


def log_end(spark: SparkSession, log_path: str, log_partition: int) -> int:
    """First free offset of a log partition: after its last record, 0 for a new log."""
    if not paths.exists(spark, log_path):
        return 0
    last = read_vote_log(spark, log_path).where(F.col("log_partition") == log_partition).agg(F.max("log_offset")).first()[0]
    return 0 if last is None else last + 1


def reserve(spark: SparkSession, log_path: str, log_partition: int, run_id: str, count: int, previous: str | None = None) -> int:
    """First of ``count`` offsets that only ``run_id`` uses; the same one if the run is repeated.

    The run ``previous``, if it reserved offsets, is the last one before this; otherwise
    the log itself tells where it ends. A repeated run that has more records than it reserved gets
    new offsets at the end.
    """
    folder, attempt = os.path.join(log_path, RESERVED, str(log_partition)), 0
    while (line := paths.read_line(spark, os.path.join(folder, f"{run_id}.{attempt}"))) is not None:
        first, reserved = map(int, line.split())
        if count <= reserved:
            return first
        attempt, previous = attempt + 1, None
    line = paths.read_line(spark, os.path.join(folder, f"{previous}.0")) if previous else None
    first = sum(map(int, line.split())) if line else log_end(spark, log_path, log_partition)
    paths.create_line(spark, os.path.join(folder, f"{run_id}.{attempt}"), f"{first} {count}")
    return first
