"""Change detection across a key's history of snapshots.

Comparing each batch with the one stored before it needs the previous batch id
of every batch. A window partitioned by the store key alone would put a hot
key's whole history on one task, so :func:`lag_by_key` computes the lag
in two levels: within blocks of ids, and then across the (far fewer) blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.functions import codec

# Ids per block is 2**BLOCK_BITS; one task holds one key's block of ids.
BLOCK_BITS = 12

BUCKETS_DDL = "array<struct<language:int,age:int,count:bigint>>"


def lag_by_key(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``columns``: the values of the previous row of the same keys.

    Rows are ordered by ``order`` (unique per key); the first row of a key gets
    nulls. Gaps in ``order`` are skipped over. The lag is taken within blocks
    of ``2**block_bits`` order values, so one task holds one block of one key;
    each block's first row takes the last row of the nearest earlier block,
    found over one row per block.
    """
    keys, carried = list(keys), [order, *columns]
    blocked = df.withColumn("_blk", F.shiftright(F.col(order), block_bits))
    within = Window.partitionBy(*keys, "_blk").orderBy(order)
    lagged = blocked.withColumn("_first", F.row_number().over(within) == 1)
    for c in carried:
        lagged = lagged.withColumn(f"_lag_{c}", F.lag(c).over(within))
    ends = lagged.groupBy(*keys, "_blk").agg(F.max_by(F.struct(*carried), F.col(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk") if keys else Window.orderBy("_blk")
    ends = ends.select(*keys, "_blk", F.lag("_last").over(across).alias("_prev_last"))
    joined = lagged.join(ends, [*keys, "_blk"])
    for c in carried:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_first"), F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    return joined.drop("_blk", "_first", "_prev_last", *[f"_lag_{c}" for c in carried])


def one_per_batch(store: DataFrame, keys: Sequence[str] = ("store_key",)) -> DataFrame:
    """One stored row per (keys, batch_id): the latest write of each batch."""
    keys = list(keys)
    payload = F.struct(*[c for c in store.columns if c not in (*keys, "batch_id")])
    picked = store.groupBy(*keys, "batch_id").agg(F.max_by(payload, F.col("written_at")).alias("_row"))
    return picked.select(*keys, "batch_id", "_row.*")


def _with_previous_buckets(batches: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose value differs byte for byte from the previous batch's, with both decoded.

    A batch stored with the same bytes as its predecessor holds the same
    buckets, so it is dropped before decoding. The lag carries the encoded
    bytes, which are smaller than decoded arrays; the first batch of a key is
    paired with an empty result.
    """
    lagged = lag_by_key(batches, keys, "batch_id", [value])
    differs = lagged.where(F.col(f"prev_{value}").isNull() | (F.col(value) != F.col(f"prev_{value}")))
    return differs.select(
        "*",
        codec.decode_snapshot(value).alias("buckets"),
        F.coalesce(codec.decode_snapshot(f"prev_{value}"), F.array().cast(BUCKETS_DDL)).alias("prev_buckets"),
    )


def changed_batches(batches: DataFrame, keys: Sequence[str] = ("store_key",), value: str = "value") -> DataFrame:
    """Batches whose buckets differ from the key's previous batch; the first is kept.

    ``batches`` has one row per (keys, batch_id) with an encoded ``value``;
    the result adds its decoded ``buckets``. Their order inside a value does not
    matter, but a bucket listed twice differs from the same bucket listed once.
    """
    keys = list(keys)
    paired = _with_previous_buckets(batches, keys, value)
    kept = paired.where(F.col("prev_batch_id").isNull() | (F.sort_array("buckets") != F.sort_array("prev_buckets")))
    return kept.drop("prev_buckets", "prev_batch_id", f"prev_{value}")


def _tagged(buckets, previous: bool):
    """Buckets as (language, age, previous, current), the count on one side and 0 on the other."""
    zero = F.lit(0).cast("long")
    return F.transform(
        buckets,
        lambda b: F.struct(
            b["language"].alias("language"),
            b["age"].alias("age"),
            (b["count"] if previous else zero).alias("previous"),
            (zero if previous else b["count"]).alias("current"),
        ),
    )


def bucket_deltas(batches: DataFrame, value: str = "value") -> DataFrame:
    """Per batch, the buckets whose count differs from the previous batch.

    ``batches`` has one row per ``batch_id`` with an encoded ``value``. Each
    row is paired with its predecessor's buckets, both sides are exploded and
    summed per (batch_id, language, age), so a bucket absent on one side counts
    0; the first batch is compared with an empty result.
    Returns ``batch_id, language, age, previous, current``.
    """
    paired = _with_previous_buckets(batches.select("batch_id", value), [], value)
    sides = paired.select(
        "batch_id", F.inline(F.concat(_tagged(F.col("buckets"), False), _tagged(F.col("prev_buckets"), True)))
    )
    summed = sides.groupBy("batch_id", "language", "age").agg(
        F.sum("previous").cast("long").alias("previous"), F.sum("current").cast("long").alias("current")
    )
    return summed.where(F.col("previous") != F.col("current"))


# Hash buckets that split one key's ids before a top-k, so a hot key is ranked by many tasks.
TOP_K_SPLIT = 64


def kth_highest(df: DataFrame, keys: Sequence[str], order: str, k: int, split: int = TOP_K_SPLIT) -> DataFrame:
    """Per key, the ``k``-th highest distinct ``order`` value as ``_cutoff`` (the lowest if fewer).

    The ``k`` highest ids are found first within each (key, hash of id) slice
    and then among those at most ``k * split`` candidates per key. Spark turns
    each ``row_number() <= k`` filter into a per-partition limit before the shuffle.
    """
    keys = list(keys)
    ids = df.select(*keys, order).distinct().withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(split)))
    per_slice = Window.partitionBy(*keys, "_slice").orderBy(F.col(order).desc())
    top = ids.withColumn("_rn", F.row_number().over(per_slice)).where(F.col("_rn") <= k)
    per_key = Window.partitionBy(*keys).orderBy(F.col(order).desc()) if keys else Window.orderBy(F.col(order).desc())
    top = top.withColumn("_rn", F.row_number().over(per_key)).where(F.col("_rn") <= k)
    return top.groupBy(*keys).agg(F.min(order).alias("_cutoff"))
