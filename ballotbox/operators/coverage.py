"""Which micro-batches counted a log record, from the offset ranges that the batches read.

Ranges are listed per block of offsets and each record looks only at its own
block's list. A log partition holding nearly all records is so spread over
many join keys, and the only pairs made are a record and a batch that counted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block has 2**BLOCK_BITS offsets; the blocks of a range are listed in chunks of 2**CHUNK_BITS.
BLOCK_BITS = 8
CHUNK_BITS = 16

LOG_PARTITION = ["topic", "log_partition"]


def ranges_by_block(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges``: the ranges that reach into each block of offsets of the log.

    Ranges are first cut to the offsets that their log partition holds, so the
    number of blocks grows with the log even if a range reaches far past it.
    """
    held = log.groupBy(*LOG_PARTITION).agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last"))
    cut = ranges.join(held, LOG_PARTITION).select(
        *LOG_PARTITION,
        "batch_id",
        F.greatest("from_offset", "first").alias("start"),
        F.least("until_offset", F.col("last") + 1).alias("stop"),
    )
    cut = cut.where(F.col("start") < F.col("stop"))
    low, high = F.shiftright("start", BLOCK_BITS), F.shiftright(F.col("stop") - 1, BLOCK_BITS)
    chunks = cut.withColumn("_chunk", F.explode(F.sequence(F.shiftright(low, CHUNK_BITS), F.shiftright(high, CHUNK_BITS))))
    first = F.shiftleft("_chunk", CHUNK_BITS)
    blocks = chunks.withColumn(
        "_block", F.explode(F.sequence(F.greatest(low, first), F.least(high, first + ((1 << CHUNK_BITS) - 1))))
    )
    listed = F.collect_set(F.struct("start", "stop", "batch_id"))
    return blocks.groupBy(*LOG_PARTITION, "_block").agg(listed.alias("_ranges"))


def with_batches(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``batches``: the distinct ids of the batches that counted each record, empty if none did.

    ``ranges`` has ``batch_id, topic, log_partition, from_offset, until_offset``;
    a batch counted the offsets from the first up to, not including, the second.
    """
    blocked = log.withColumn("_block", F.shiftright("log_offset", BLOCK_BITS))
    joined = blocked.join(ranges_by_block(log, ranges), [*LOG_PARTITION, "_block"], "left")
    offset = F.col("log_offset")
    counting = F.filter("_ranges", lambda r: (r["start"] <= offset) & (offset < r["stop"]))
    ids = F.array_distinct(F.transform(counting, lambda r: r["batch_id"]))
    return joined.withColumn("batches", F.coalesce(ids, F.array().cast("array<bigint>"))).select(*log.columns, "batches")
