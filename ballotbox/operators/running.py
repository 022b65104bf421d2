"""Running totals over hourly batches of the vote log.

Votes are first counted per (hour, language, decade) with partial aggregation,
so a hot bucket costs one row per hour. The running sum is a window per bucket
over those hourly rows, and every hour after a bucket's first vote is filled
by expanding each counted hour up to the next one: no grid of all hours times
all buckets is ever joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.operators import snapshots

MICROS_PER_HOUR = 3_600_000_000
# Hour 0 of published batch ids: the survey's first day, 2026-03-02 00:00 UTC.
BATCH_EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def hour_index(ts: Column | str) -> Column:
    """Whole UTC hours since 1970 of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start(hour: Column | str) -> Column:
    """Start of an hour index as a timestamp."""
    return F.timestamp_micros((F.col(hour) if isinstance(hour, str) else hour) * F.lit(MICROS_PER_HOUR))


def epoch_hour(epoch: dt.datetime = BATCH_EPOCH) -> int:
    """Hour index of ``epoch``."""
    return int(epoch.timestamp()) // 3600


def hourly_counts(records: DataFrame, time: str = "log_time") -> DataFrame:
    """Records per (hour, language, decade) as ``hour, language, age, count``."""
    return (
        records.groupBy(hour_index(time).alias("hour"), F.col("language"), F.col("decade").alias("age"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def running_totals(hourly: DataFrame) -> DataFrame:
    """Cumulative counts per bucket for every hour from its first vote to the last hour of all.

    Returns ``hour, language, age, count``, where count covers every record
    before the end of that hour.
    """
    w = Window.partitionBy("language", "age").orderBy("hour")
    cum = hourly.select(
        "hour",
        "language",
        "age",
        F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        F.lead("hour").over(w).alias("_next"),
    )
    last_hour = hourly.agg(F.max("hour")).scalar()
    until = F.coalesce(F.col("_next") - 1, last_hour)
    return cum.select(F.explode(F.sequence(F.col("hour"), until)).alias("hour"), "language", "age", "count")


def hourly_snapshots(hourly: DataFrame, epoch: dt.datetime = BATCH_EPOCH) -> DataFrame:
    """Encoded running result after each hour that brought records, as ``batch_id, value``.

    ``batch_id`` counts whole hours from ``epoch``.
    """
    active = hourly.select("hour").distinct()
    totals = running_totals(hourly).join(active, "hour", "left_semi")
    encoded = snapshots.encode_snapshot(totals, "hour")
    return encoded.select((F.col("hour") - F.lit(epoch_hour(epoch))).alias("batch_id"), "value")
