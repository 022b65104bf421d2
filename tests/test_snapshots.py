"""Snapshot operators on small rows built here: encoding, picking, ranking, changes, trimming."""

import datetime as dt

import pytest

from ballotbox.operators import changes, snapshots
from ballotbox.plans import store as store_jobs
from ballotbox.sources import snapshot_store

COUNTS = "language int, age int, count long"

ENCODED = [
    ([], ""),
    ([(1, 0, 1)], "0A0408011801"),
    ([(0, 0, 1)], "0A021801"),
    ([(3, 20, 300)], "0A070803101418AC02"),
    ([(4, 30, 1), (3, 20, 2)], "0A060803101418020A060804101E1801"),
    ([(5, 120, 1), (4, 30, 3), (3, 20, 3), (1, 0, 1)],
     "0A04080118010A060803101418030A060804101E18030A06080510781801"),
]


@pytest.mark.parametrize("buckets,payload", ENCODED)
def test_encode_snapshot(spark, buckets, payload):
    value = snapshots.encode_snapshot(spark.createDataFrame(buckets, COUNTS)).collect()
    assert len(value) == 1 and value[0].value.hex().upper() == payload


def test_encode_rejects_counts_beyond_int32(spark):
    df = spark.createDataFrame([(1, 0, 2**31)], COUNTS)
    with pytest.raises(Exception, match="2147483647"):
        snapshots.encode_snapshot(df).collect()


def test_encode_then_unpack_round_trip(spark):
    buckets = [(1, 0, 1), (-1, 30, 2**31 - 1), (9, -10, 7), (0, 0, 5)]
    value = snapshots.encode_snapshot(spark.createDataFrame(buckets, COUNTS))
    unpacked = snapshots.unpack_snapshots(value).collect()
    assert sorted((r.language, r.age, r["count"]) for r in unpacked) == sorted(buckets)


def test_assemble_empty_gives_one_empty_row(spark):
    rows = snapshots.assemble_snapshot(spark.createDataFrame([], COUNTS)).collect()
    assert len(rows) == 1 and rows[0].buckets == []


def test_ranked_points_and_colors(spark):
    buckets = spark.createDataFrame([(1, 0, 1), (3, 20, 3), (4, 30, 3), (5, 120, 1)], COUNTS)
    pts = store_jobs.ranked_points(snapshots.assemble_snapshot(buckets)).orderBy("position").collect()
    assert [(p.position, p.x, p.y, p.r, p.color) for p in pts] == [
        (0, 3, 20, 45, "hsla(0, 100%, 50%, 0.8)"),
        (1, 4, 30, 45, "hsla(90, 100%, 50%, 0.8)"),
        (2, 1, 0, 15, "hsla(180, 100%, 50%, 0.8)"),
        (3, 5, 120, 15, "hsla(270, 100%, 50%, 0.8)"),
    ]


def test_seven_hues_truncate(spark):
    buckets = spark.createDataFrame([(1, 10 * i, 10 - i) for i in range(7)], COUNTS)
    ranked = snapshots.rank_buckets(snapshots.assemble_snapshot(buckets))
    hues = [r.color for r in ranked.select("position", snapshots.color_of().alias("color")).orderBy("position").collect()]
    assert hues == [f"hsla({h}, 100%, 50%, 0.8)" for h in (0, 51, 102, 154, 205, 257, 308)]


T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
STORE = "store_key string, batch_id long, value binary, written_at timestamp"


def _row(key, batch, hexvalue, minute):
    return (key, batch, bytes.fromhex(hexvalue), T0 + dt.timedelta(minutes=minute))


A = "0A060803101418020A060804101E1801"          # (3,20,2), (4,30,1)
A_REORDERED = "0A060804101E18010A06080310141802"
B = "0A04080118010A060803101418030A060804101E18030A06080510781801"


def test_latest_per_key_prefers_batch_then_write_time(spark):
    df = spark.createDataFrame([
        _row("stats", 1, A, 1), _row("stats", 3, "", 2), _row("stats", 3, B, 9), _row("stats", 2, A, 30),
        _row("other", 5, "", 0),
    ], STORE)
    got = {r.store_key: (r.batch_id, r.value.hex().upper()) for r in snapshots.latest_per_key(df).collect()}
    assert got == {"stats": (3, B), "other": (5, "")}


def test_changes_ignore_order_and_skip_missing_ids(spark):
    df = spark.createDataFrame([
        _row("stats", 0, "", 0), _row("stats", 2, A, 1), _row("stats", 3, A_REORDERED, 2),
        _row("stats", 3, A_REORDERED, 5), _row("stats", 7, B, 3), _row("stats", 9, B, 4), _row("k", 4, A, 0),
    ], STORE)
    kept = changes.changed_batches(store_jobs.batches_of(df).drop("written_at")).select("store_key", "batch_id").collect()
    assert sorted(kept) == [("k", 4), ("stats", 0), ("stats", 2), ("stats", 7)]


def test_lag_by_key_crosses_blocks(spark):
    ids = [0, 1, 5, 4095, 4096, 9000, 20000, 20001]
    df = spark.createDataFrame([("k", i, f"v{i}") for i in ids] + [("j", 3, "w")], "key string, id long, v string")
    got = {(r.key, r.id): (r.prev_id, r.prev_v) for r in changes.lag_by_key(df, ["key"], "id", ["v"]).collect()}
    expected = {("j", 3): (None, None)}
    for before, after in zip([None] + ids, ids):
        expected[("k", after)] = (before, None if before is None else f"v{before}")
    assert got == expected


def test_bucket_deltas(spark):
    batches = spark.createDataFrame([_row("stats", 1, A, 0), _row("stats", 4, B, 1)], STORE)
    deltas = changes.bucket_deltas(store_jobs.batches_of(batches).select("batch_id", "value")).collect()
    assert sorted(tuple(r) for r in deltas) == [
        (1, 3, 20, 0, 2), (1, 4, 30, 0, 1), (4, 1, 0, 0, 1), (4, 3, 20, 2, 3), (4, 4, 30, 1, 3), (4, 5, 120, 0, 1),
    ]


def _history(spark):
    return spark.createDataFrame(
        [_row("stats", b, A, b) for b in range(10)] + [_row("stats", 9, A, 50), _row("other", 1, B, 0)], STORE
    )


def test_retention_laws(spark):
    df = _history(spark)
    kept = store_jobs.retained(df, 3).collect()
    assert sorted((r.store_key, r.batch_id) for r in kept) == [("other", 1), ("stats", 7), ("stats", 8),
                                                               ("stats", 9), ("stats", 9)]
    assert sorted(store_jobs.retained(df, 100).collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        store_jobs.retained(df, 0)


def test_compaction_is_idempotent(spark):
    df = _history(spark)
    once = store_jobs.compacted(df)
    twice = store_jobs.compacted(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    latest = (T0 + dt.timedelta(minutes=50)).replace(tzinfo=None)
    assert [r.written_at for r in once.where("batch_id = 9").collect()] == [latest]


def test_replace_all_swaps_the_store_in_one_commit(spark, scratch):
    path = scratch + "/store"
    snapshot_store.replace_all(spark, _history(spark), path)
    assert snapshot_store.read_store(spark, path).count() == 12
    snapshot_store.replace_all(spark, store_jobs.compacted(snapshot_store.read_store(spark, path)), path)
    assert snapshot_store.read_store(spark, path).count() == 11
