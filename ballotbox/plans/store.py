"""Jobs over ``snapshot_store``, the history of published results.

Rows are keyed by ``store_key`` and ``batch_id``; the live result is the key
``stats``. A replayed batch may be written again later with the same buckets,
so "the" row of a batch is its latest write, and the latest snapshot of a key
is its highest batch. Values are decoded only after the rows they need are
picked, and every ranking happens inside one snapshot's own row.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions.constants import DEFAULT_RADIUS_FACTOR, LIVE_KEY
from ballotbox.functions.text import language_label
from ballotbox.operators import changes, snapshots
from ballotbox.plans import wire_sql
from ballotbox.plans.forms import viewer_factors_of
from ballotbox.plans.log import LOG_COUNTS_SQL, log_counts, vote_log
from ballotbox.sources import paths, snapshot_store, tables

# Moment used by the registered as-of read: the middle of the survey week.
DEFAULT_AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
# Batches per key kept by the registered retention run.
DEFAULT_KEEP = 24


def store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``snapshot_store`` with its declared schema."""
    return tables.read_table(spark, data_dir, "snapshot_store")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently published row of each store key, bytes unchanged."""
    latest = snapshots.latest_per_key(store_table(spark, data_dir))
    return latest.select("store_key", "batch_id", "value", "written_at")


def snapshot_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bucket of every stored row, rewrites included."""
    unpacked = snapshots.unpack_snapshots(store_table(spark, data_dir))
    return unpacked.select("store_key", "batch_id", "written_at", "language", "age", "count")


def live_buckets(store: DataFrame, key: str = LIVE_KEY) -> DataFrame:
    """One row holding the decoded ``buckets`` of the latest snapshot under ``key``.

    No rows under the key give a null array, so exploding it gives no rows.
    """
    return snapshots.decoded_buckets(snapshots.latest_value(store, key)).select("buckets")


def stats_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live result: the buckets of the latest ``stats`` snapshot."""
    return live_buckets(store_table(spark, data_dir)).select(F.inline("buckets"))


def as_of(store: DataFrame, at: dt.datetime, key: str = LIVE_KEY) -> DataFrame:
    """Buckets of the ``key`` row a reader saw at ``at``: the latest write at or before it."""
    seen = store.where((F.col("store_key") == key) & (F.col("written_at") <= F.lit(at)))
    value = seen.agg(F.max_by("value", "written_at").alias("value"))
    return snapshots.unpack_snapshots(value).select("language", "age", "count")


def stats_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The live result as a reader would have seen it at ``at``."""
    return as_of(store_table(spark, data_dir), at)


def ranked_points(buckets: DataFrame, factor=DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Chart points from rows holding ``buckets`` arrays: ranked, scaled and coloured."""
    ranked = snapshots.rank_buckets(buckets)
    pts = snapshots.chart_points(ranked, factor)
    return pts.withColumn("color", snapshots.color_of())


def stats_chart(spark: SparkSession, data_dir: str, factor: int = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """The live result as ranked, labelled, coloured chart points scaled by ``factor``."""
    pts = ranked_points(live_buckets(store_table(spark, data_dir)), factor)
    return pts.select("position", "x", "y", "r", language_label("x").alias("label"), "color")


def viewer_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live result's chart points for every viewer, scaled by that viewer's typed factor.

    The live buckets are ranked once and are one value, attached to each viewer as a
    scalar subquery, so no join is planned; each viewer's row then expands to its points.
    """
    buckets = live_buckets(store_table(spark, data_dir)).select(snapshots.ranked(F.col("buckets"))).scalar()
    viewers = viewer_factors_of(tables.read_table(spark, data_dir, "viewer_settings"))
    pts = snapshots.chart_points(snapshots.place_buckets(viewers.withColumn("buckets", buckets)), F.col("factor"))
    return pts.select("viewer_id", "position", "x", "y", "r")


def latest_buckets_per_key(store: DataFrame) -> DataFrame:
    """Each key's latest snapshot decoded into a ``buckets`` array."""
    return snapshots.decoded_buckets(snapshots.latest_per_key(store).select("store_key", "value"))


def chart_points(spark: SparkSession, data_dir: str, factor: int = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Chart points x, y and scaled radius r for the buckets of each key's latest snapshot."""
    unpacked = latest_buckets_per_key(store_table(spark, data_dir)).select("store_key", F.inline("buckets"))
    return snapshots.chart_points(unpacked, factor).select("store_key", "x", "y", "r")


def rank_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank position and colour of each bucket of each key's latest snapshot."""
    ranked = snapshots.rank_buckets(latest_buckets_per_key(store_table(spark, data_dir)))
    return ranked.select("store_key", "language", "age", "position", snapshots.color_of().alias("color"))


def batches_of(store: DataFrame) -> DataFrame:
    """One row per (store_key, batch_id): the latest write of each batch, still encoded."""
    return changes.one_per_batch(store.select("store_key", "batch_id", "value", "written_at"))


def changed(store: DataFrame) -> DataFrame:
    """Each key's batches whose buckets differ from its previous batch, with decoded ``buckets``."""
    return changes.changed_batches(batches_of(store).drop("written_at"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshots whose buckets differ from the batch published just before them."""
    kept = changed(store_table(spark, data_dir))
    return kept.select("store_key", "batch_id", F.size("buckets").alias("buckets"))


def live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the live key only; the filter reaches the Parquet scan."""
    return store_table(spark, data_dir).where(F.col("store_key") == LIVE_KEY)


def stats_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buckets of every ``stats`` snapshot that differs from the one before it."""
    kept = changed(live_store(spark, data_dir))
    return kept.select("batch_id", F.inline("buckets"))


def chart_history(spark: SparkSession, data_dir: str, factor: int = DEFAULT_RADIUS_FACTOR) -> DataFrame:
    """Chart frames for every change of the live result: ranked, coloured points per batch."""
    pts = ranked_points(changed(live_store(spark, data_dir)).select("batch_id", "buckets"), factor)
    return pts.select("batch_id", "position", "x", "y", "r", "color")


def bucket_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ``stats`` batch, the buckets whose count changed since the batch stored before it."""
    batches = batches_of(live_store(spark, data_dir)).select("batch_id", "value")
    return changes.bucket_deltas(batches)


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published live result next to a fresh recount of the vote log, bucket by bucket."""
    published = (
        live_buckets(store_table(spark, data_dir))
        .select(F.inline("buckets"))
        .groupBy("language", "age")
        .agg(F.sum("count").alias("published"))
    )
    recounted = log_counts(vote_log(spark, data_dir)).withColumnRenamed("count", "recounted")
    audit = published.join(recounted, ["language", "age"], "full_outer")
    return audit.select("language", "age", F.col("published").cast("long"), F.col("recounted").cast("long"))


def compacted(store: DataFrame) -> DataFrame:
    """One row per (store_key, batch_id): its latest write, all columns unchanged."""
    return changes.one_per_batch(store).select("store_key", "batch_id", "value", "written_at")


def retained(store: DataFrame, keep: int) -> DataFrame:
    """Rows of each key's ``keep`` highest batch ids, all writes kept.

    The cut-off per key is found in two steps so that a hot key is not ranked
    on one task: the ``keep`` highest ids of each (key, id-hash bucket) first,
    then the ``keep`` highest of those per key.
    """
    if keep < 1:
        raise ValueError("keep must be a positive integer")
    cutoff = changes.kth_highest(store.select("store_key", "batch_id"), ["store_key"], "batch_id", keep)
    joined = store.join(cutoff, "store_key")
    return joined.where(F.col("batch_id") >= F.col("_cutoff")).drop("_cutoff")


def copy_store(spark: SparkSession, data_dir: str, store: str) -> None:
    """Load the given store table into a store folder that jobs may rewrite."""
    snapshot_store.replace_all(spark, store_table(spark, data_dir), store)


def snapshot_store_compact(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge rewrites so each key and batch keeps only its last write, replacing the store at once."""
    store = store or os.path.join(paths.run_folder(spark, "snapshot_store_compact"), "snapshot_store")
    copy_store(spark, data_dir, store)
    snapshot_store.replace_all(spark, compacted(snapshot_store.read_store(spark, store)), store)
    return snapshot_store.read_store(spark, store)


def snapshot_retention(
    spark: SparkSession, data_dir: str, keep: int = DEFAULT_KEEP, store: str | None = None
) -> DataFrame:
    """Trim each key's history to its ``keep`` most recent batches, replacing the store at once."""
    store = store or os.path.join(paths.run_folder(spark, "snapshot_retention"), "snapshot_store")
    copy_store(spark, data_dir, store)
    snapshot_store.replace_all(spark, retained(snapshot_store.read_store(spark, store), keep), store)
    return snapshot_store.read_store(spark, store)


# Expected results in DuckDB SQL over ``snapshot_store`` (and ``vote_log``,
# ``viewer_settings`` where named).
def _buckets(value: str = "value") -> str:
    state = wire_sql.message_state(f"hex({value})")
    return wire_sql.buckets_of(f"hex({value})", f"({state})")


LATEST_PER_KEY_SQL = """
SELECT store_key, batch_id, value, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY batch_id DESC, written_at DESC) AS rn
    FROM snapshot_store
) WHERE rn = 1
"""

STORED_BUCKETS_SQL = f"""
SELECT store_key, batch_id, written_at, b.language, b.age, b.count
FROM (SELECT *, unnest({_buckets()}) AS b FROM snapshot_store)
"""

LIVE_BUCKETS_SQL = f"""
SELECT b.language, b.age, b.count
FROM (SELECT unnest({_buckets()}) AS b FROM ({LATEST_PER_KEY_SQL}) WHERE store_key = 'stats')
"""

BUCKETS_AS_OF_SQL = f"""
WITH seen AS (
    SELECT value FROM snapshot_store
    WHERE store_key = 'stats' AND written_at <= TIMESTAMPTZ '2026-03-05 12:00:00+00'
    ORDER BY written_at DESC LIMIT 1
)
SELECT b.language, b.age, b.count FROM (SELECT unnest({_buckets()}) AS b FROM seen)
"""

_LIVE_RANKED = f"""
SELECT language, age, count,
       (row_number() OVER (ORDER BY count DESC, language, age) - 1)::INTEGER AS position,
       count(*) OVER () AS n
FROM ({LIVE_BUCKETS_SQL})
"""

LIVE_CHART_SQL = f"""
SELECT position, language AS x, age AS y, count * 15 AS r,
       CASE language WHEN 1 THEN 'ASSEMBLY' WHEN 2 THEN 'ERLANG' WHEN 3 THEN 'LISP'
            WHEN 4 THEN 'BASH' WHEN 5 THEN 'HASKELL' ELSE '' END AS label,
       'hsla(' || (360 * position // n) || ', 100%, 50%, 0.8)' AS color
FROM ({_LIVE_RANKED})
"""

VIEWER_CHARTS_SQL = f"""
SELECT v.viewer_id, p.position, p.language AS x, p.age AS y, p.count * v.factor AS r
FROM (
    SELECT viewer_id,
           coalesce(CASE WHEN regexp_full_match(rfactor_text, '[+-]?[0-9]+') THEN TRY_CAST(rfactor_text AS INTEGER) END,
                    15) AS factor
    FROM viewer_settings
) v CROSS JOIN ({_LIVE_RANKED}) p
"""

_LATEST_BUCKETS = f"""
SELECT store_key, b.language, b.age, b.count
FROM (SELECT store_key, unnest({_buckets()}) AS b FROM ({LATEST_PER_KEY_SQL}))
"""

CHART_POINTS_PER_KEY_SQL = f"""
SELECT store_key, language AS x, age AS y, count * 15 AS r FROM ({_LATEST_BUCKETS})
"""

RANK_COLORS_PER_KEY_SQL = f"""
SELECT store_key, language, age, position,
       'hsla(' || (360 * position // n) || ', 100%, 50%, 0.8)' AS color
FROM (
    SELECT *, (row_number() OVER (PARTITION BY store_key ORDER BY count DESC, language, age) - 1)::INTEGER
                  AS position,
              count(*) OVER (PARTITION BY store_key) AS n
    FROM ({_LATEST_BUCKETS})
)
"""

_BATCH_SETS = f"""
SELECT store_key, batch_id, value, buckets,
       list_sort(list_transform(buckets, lambda pb_v: [pb_v.language::BIGINT, pb_v.age, pb_v.count]))
           AS sorted_buckets
FROM (
    SELECT store_key, batch_id, value, {_buckets()} AS buckets FROM (
        SELECT *, row_number() OVER (PARTITION BY store_key, batch_id ORDER BY written_at DESC) AS rn
        FROM snapshot_store
    ) WHERE rn = 1
)
"""

CHANGED_BATCHES_SQL = f"""
SELECT store_key, batch_id, buckets FROM (
    SELECT *, lag(sorted_buckets) OVER (PARTITION BY store_key ORDER BY batch_id) AS prev_buckets,
              row_number() OVER (PARTITION BY store_key ORDER BY batch_id) AS k
    FROM ({_BATCH_SETS})
) WHERE k = 1 OR sorted_buckets <> prev_buckets
"""

CHANGED_BATCH_SIZES_SQL = f"""
SELECT store_key, batch_id, len(buckets)::INTEGER AS buckets FROM ({CHANGED_BATCHES_SQL})
"""

LIVE_CHANGES_SQL = f"""
SELECT batch_id, len(buckets)::INTEGER AS buckets FROM ({CHANGED_BATCHES_SQL}) WHERE store_key = 'stats'
"""

LIVE_CHANGE_BUCKETS_SQL = f"""
SELECT batch_id, b.language, b.age, b.count
FROM (SELECT batch_id, unnest(buckets) AS b FROM ({CHANGED_BATCHES_SQL}) WHERE store_key = 'stats')
"""

LIVE_CHART_FRAMES_SQL = f"""
SELECT batch_id, position, language AS x, age AS y, count * 15 AS r,
       'hsla(' || (360 * position // n) || ', 100%, 50%, 0.8)' AS color
FROM (
    SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, language, age) - 1)::INTEGER
                  AS position,
              count(*) OVER (PARTITION BY batch_id) AS n
    FROM ({LIVE_CHANGE_BUCKETS_SQL})
)
"""

LIVE_BUCKET_DELTAS_SQL = f"""
WITH batches AS (SELECT batch_id, buckets FROM ({_BATCH_SETS}) WHERE store_key = 'stats'),
cur AS (
    SELECT batch_id, b.language, b.age, sum(b.count) AS n
    FROM (SELECT batch_id, unnest(buckets) AS b FROM batches) GROUP BY 1, 2, 3
),
prev_ids AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev_id FROM batches),
prev AS (
    SELECT p.batch_id, c.language, c.age, c.n FROM prev_ids p JOIN cur c ON c.batch_id = p.prev_id
)
SELECT coalesce(cur.batch_id, prev.batch_id) AS batch_id,
       coalesce(cur.language, prev.language) AS language,
       coalesce(cur.age, prev.age) AS age,
       coalesce(prev.n, 0)::BIGINT AS previous, coalesce(cur.n, 0)::BIGINT AS current
FROM cur FULL OUTER JOIN prev
    ON cur.batch_id = prev.batch_id AND cur.language = prev.language AND cur.age = prev.age
WHERE coalesce(prev.n, 0) <> coalesce(cur.n, 0)
"""

AUDIT_SQL = f"""
WITH published AS (SELECT language, age, sum(count) AS published FROM ({LIVE_BUCKETS_SQL}) GROUP BY 1, 2),
recounted AS (SELECT language, age, count AS recounted FROM ({LOG_COUNTS_SQL}))
SELECT coalesce(p.language, r.language) AS language, coalesce(p.age, r.age) AS age,
       p.published::BIGINT AS published, r.recounted::BIGINT AS recounted
FROM published p FULL OUTER JOIN recounted r ON p.language = r.language AND p.age = r.age
"""

COMPACTED_STORE_SQL = """
SELECT store_key, batch_id, value, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_key, batch_id ORDER BY written_at DESC) AS rn
    FROM snapshot_store
) WHERE rn = 1
"""

RETAINED_STORE_SQL = f"""
SELECT store_key, batch_id, value, written_at FROM (
    SELECT *, dense_rank() OVER (PARTITION BY store_key ORDER BY batch_id DESC) AS k FROM snapshot_store
) WHERE k <= {DEFAULT_KEEP}
"""
