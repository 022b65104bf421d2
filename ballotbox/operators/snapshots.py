"""Operators on published results: assemble, encode, pick, unpack and rank snapshots.

A snapshot is one value holding every bucket of a result. Work inside one
snapshot (sorting its buckets, ranking, colouring) is done on its array in the
row that holds it, with no shuffle; work across snapshots is keyed by
``store_key`` and ``batch_id`` with partial aggregation, so a key holding most
rows does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.functions import codec
from ballotbox.functions.constants import DEFAULT_RADIUS_FACTOR


def _bucket(language: str = "language", age: str = "age", count: str = "count") -> Column:
    return F.struct(
        F.col(language).cast("int").alias("language"),
        F.col(age).cast("int").alias("age"),
        F.col(count).cast("long").alias("count"),
    )


def assemble_snapshot(counts: DataFrame, *keys: str) -> DataFrame:
    """Nest bucket counts into one ``buckets`` array per key, sorted by language then age.

    Without keys the result is exactly one row; no buckets give an empty array.
    """
    buckets = F.sort_array(F.collect_list(_bucket()))
    if keys:
        return counts.groupBy(*keys).agg(buckets.alias("buckets"))
    return counts.agg(buckets.alias("buckets"))


def encode_snapshot(counts: DataFrame, *keys: str) -> DataFrame:
    """Encode bucket counts as ``SurveyResult`` bytes in ``value``, one per key.

    Buckets are written in (language, age) order, each field omitted when 0;
    no buckets give empty bytes. A count above the int32 range fails the job.
    """
    checked = counts.select(*keys, "language", "age", codec.checked_count(F.col("count")).alias("count"))
    parts = checked.select(
        *keys,
        F.struct(
            "language", "age", codec.bucket_hex(F.col("language"), F.col("age"), F.col("count")).alias("hex")
        ).alias("part"),
    )
    ordered = F.sort_array(F.collect_list("part"))
    value = codec.snapshot_from_hex_parts(F.transform(ordered, lambda b: b["hex"])).alias("value")
    if keys:
        return parts.groupBy(*keys).agg(value)
    return parts.agg(value)


def latest_per_key(store: DataFrame, *keys: str) -> DataFrame:
    """The newest row per key: highest ``batch_id``, then latest ``written_at`` among rewrites.

    ``max_by`` is combined on each partition before the shuffle, so a key with
    most of the rows costs one partial result per partition.
    """
    keys = keys or ("store_key",)
    order = F.struct("batch_id", "written_at")
    payload = F.struct(*[c for c in store.columns if c not in keys])
    picked = store.groupBy(*keys).agg(F.max_by(payload, order).alias("_row"))
    return picked.select(*keys, "_row.*")


def latest_value(store: DataFrame, key: str) -> DataFrame:
    """One row holding the newest ``value`` under ``key`` (null when the key has no rows)."""
    rows = store.where(F.col("store_key") == key)
    return rows.agg(F.max_by("value", F.struct("batch_id", "written_at")).alias("value"))


def unpack_snapshots(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per bucket of each stored value, in stored order, with the other columns.

    Empty values give no rows; a malformed value fails the job.
    """
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.inline(codec.decode_snapshot(value)))


def decoded_buckets(df: DataFrame, value: str = "value", out: str = "buckets") -> DataFrame:
    """Add the decoded bucket array of each stored value."""
    return df.withColumn(out, codec.decode_snapshot(value))


def ranked(buckets: Column) -> Column:
    """Buckets in chart order: count descending, then language, then age ascending."""
    keyed = F.transform(
        buckets,
        lambda b: F.struct(
            (-b["count"]).alias("k"),
            b["language"].alias("language"),
            b["age"].alias("age"),
            b["count"].alias("count"),
        ),
    )
    return F.transform(
        F.sort_array(keyed),
        lambda b: F.struct(b["language"].alias("language"), b["age"].alias("age"), b["count"].alias("count")),
    )


def rank_buckets(df: DataFrame, buckets: str = "buckets") -> DataFrame:
    """One row per bucket of each array, with its 0-based ``position`` in chart order and ``n``.

    Ranking happens inside each row's array, so it needs no window or shuffle.
    """
    return place_buckets(df.withColumn(buckets, ranked(F.col(buckets))), buckets)


def place_buckets(df: DataFrame, buckets: str = "buckets") -> DataFrame:
    """One row per bucket of each array that is in chart order already, with its 0-based ``position`` and ``n``."""
    others = [c for c in df.columns if c != buckets]
    out = df.select(*others, F.size(buckets).alias("n"), F.posexplode(buckets).alias("position", "b"))
    return out.select(
        *others,
        F.col("position").cast("int").alias("position"),
        F.col("b.language").alias("language"),
        F.col("b.age").alias("age"),
        F.col("b.count").alias("count"),
        "n",
    )


def color_of(position: Column | str = "position", n: Column | str = "n") -> Column:
    """``hsla(H, 100%, 50%, 0.8)`` with ``H = 360 * position / n`` in integer division."""
    position = F.col(position) if isinstance(position, str) else position
    n = F.col(n) if isinstance(n, str) else n
    # Exact: 360 * position / n is below 360 and at least 1/n away from the next integer.
    hue = F.floor(F.lit(360) * position.cast("long") / n.cast("long")).cast("long")
    return F.concat(F.lit("hsla("), hue.cast("string"), F.lit(", 100%, 50%, 0.8)"))


def chart_points(df: DataFrame, factor: Column | int = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Add chart coordinates: ``x`` the language, ``y`` the decade, ``r`` the count times ``factor``.

    The factor is not range-checked: zero and negative factors scale as given.
    """
    factor = F.lit(factor) if isinstance(factor, int) else factor
    return (
        df.withColumn("x", F.col("language"))
        .withColumn("y", F.col("age"))
        .withColumn("r", F.col("count") * factor.cast("long"))
    )
