"""Readers and writers on small tables written here."""

import datetime as dt
import os

from ballotbox.sources import log_offsets, snapshot_store, tables
from ballotbox.sources.vote_log import append_vote_log, log_end_offsets, read_vote_log

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    return spark.createDataFrame(
        [(o, p, "votes", "", bytes.fromhex("08031019"), T0) for p, o in rows], tables.VOTE_LOG
    )


def test_scan_can_start_after_given_offsets(spark, scratch):
    path = os.path.join(scratch, "log")
    _log(spark, [(0, 0), (0, 1), (0, 2), (1, 0), (2, 5)]).write.parquet(path)
    ends = spark.createDataFrame([("votes", 0, 1), ("votes", 2, 9)], "topic string, log_partition int, end_offset long")
    got = sorted((r.log_partition, r.log_offset) for r in read_vote_log(spark, path, start_after=ends).collect())
    # Partition 1 is not in the given offsets, so it is read from its start.
    assert got == [(0, 2), (1, 0)]


def test_end_offsets_one_row_per_partition(spark):
    ends = log_end_offsets(_log(spark, [(0, 0), (0, 7), (3, 2)])).collect()
    assert sorted(tuple(r) for r in ends) == [("votes", 0, 7), ("votes", 3, 2)]


def test_append_reruns_replace_their_own_records(spark, scratch):
    path = os.path.join(scratch, "log")
    append_vote_log(_log(spark, [(0, 0), (0, 1)]), path, run_id="a")
    append_vote_log(_log(spark, [(0, 5)]), path, run_id="b")
    append_vote_log(_log(spark, [(0, 0), (0, 1)]), path, run_id="a")
    assert sorted(r.log_offset for r in read_vote_log(spark, path).collect()) == [0, 1, 5]


def test_a_single_file_can_be_streamed(spark, scratch):
    folder = os.path.join(scratch, "t")
    _log(spark, [(0, 0)]).coalesce(1).write.parquet(folder)
    name = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    path = tables.stream_path(spark, os.path.join(folder, name))
    assert path.endswith("{" + name + "}")
    assert tables.stream_path(spark, folder) == folder


def test_store_reads_bulk_and_live_rows_together(spark, scratch):
    store = os.path.join(scratch, "store")
    rows = spark.createDataFrame([("stats", 1, b"", T0), ("k", 2, b"", T0)], tables.SNAPSHOT_STORE)
    snapshot_store.replace_all(spark, rows, store)
    live = spark.createDataFrame([("stats", 3, b"\x0a\x00", T0)], tables.SNAPSHOT_STORE)
    snapshot_store.publish(spark, live, store)
    snapshot_store.publish(spark, live, store)
    got = sorted((r.store_key, r.batch_id) for r in snapshot_store.read_store(spark, store).collect())
    assert got == [("k", 2), ("stats", 1), ("stats", 3)]
    snapshot_store.merge(spark, spark.createDataFrame([("stats", 1, b"\x0a\x00", T0)], tables.SNAPSHOT_STORE), store)
    got = sorted((r.store_key, r.batch_id, r.value) for r in snapshot_store.read_store(spark, store).collect())
    assert got == [("k", 2, b""), ("stats", 1, b"\x0a\x00"), ("stats", 3, b"\x0a\x00")]


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Session:
    """A stand-in session exposing only what shared_root reads."""

    def __init__(self, checkpoint_dir, master):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = type("Context", (), {"master": master, "setCheckpointDir": lambda self, d: None})()


def test_shared_root_comes_from_the_session():
    import pytest

    from ballotbox.sources import paths

    assert paths.shared_root(_Session("hdfs:///shared/ckpt", "yarn")) == "hdfs:///shared/ckpt"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        paths.shared_root(_Session(None, "yarn"))
    local = paths.shared_root(_Session(None, "local[2]"))
    assert os.path.isdir(local)
    assert paths.run_folder(_Session("/shared", "yarn"), "job").startswith("/shared/ballotbox/job/")


def test_a_batch_published_again_after_compaction_has_one_row(spark, scratch):
    def publish(value):
        rows = spark.createDataFrame([("stats", 0, value, T0)], tables.SNAPSHOT_STORE)
        snapshot_store.publish(spark, rows, f"{scratch}/store")

    publish(b"old")
    snapshot_store.replace_all(spark, snapshot_store.read_store(spark, f"{scratch}/store"), f"{scratch}/store")
    snapshot_store.publish(spark, spark.createDataFrame([("stats", 1, b"next", T0)], tables.SNAPSHOT_STORE), f"{scratch}/store")
    publish(b"new")
    got = sorted((r.batch_id, bytes(r.value)) for r in snapshot_store.read_store(spark, f"{scratch}/store").collect())
    assert got == [(0, b"new"), (1, b"next")]


def test_known_end_offsets_reach_the_scan(spark, scratch):
    _log(spark, [(0, 0), (0, 2), (1, 0)]).write.parquet(f"{scratch}/log")
    ends = spark.createDataFrame([("votes", 0, 1)], "topic string, log_partition int, end_offset long")
    later = read_vote_log(spark, f"{scratch}/log", start_after=ends)
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(log_offset,1)" in plan.split("PushedFilters")[1].split("ReadSchema")[0]
    assert "Join" not in plan


def test_many_end_offsets_give_the_same_records(spark, scratch, monkeypatch):
    from ballotbox.sources import vote_log

    log = _log(spark, [(p, o) for p in range(4) for o in range(3)])
    ends = log_end_offsets(log.where("log_offset < log_partition"))
    few = sorted(map(tuple, vote_log.after_offsets(log, ends).collect()))
    monkeypatch.setattr(vote_log, "MAX_LITERAL_PARTITIONS", 1)
    assert sorted(map(tuple, vote_log.after_offsets(log, ends).collect())) == few
    assert len(few) == 12 - 1 - 2 - 3


def test_runs_reserve_offsets_once_and_after_one_another(spark, scratch):
    log = f"{scratch}/log"
    append_vote_log(_log(spark, [(8, 41), (0, 90)]), log, run_id="before")
    assert log_offsets.reserve(spark, log, 8, "a", 3) == 42
    assert log_offsets.reserve(spark, log, 8, "b", 2, previous="a") == 45
    assert log_offsets.reserve(spark, log, 8, "a", 3) == 42
    assert log_offsets.reserve(spark, log, 8, "a", 1) == 42
    assert log_offsets.reserve(spark, log, 3, "a", 1) == 0


def test_records_are_numbered_in_order_across_blocks(spark):
    ids = [-70_000, -1, 0, 5, 65_535, 65_536, 1 << 40]
    placed = log_offsets.numbered(spark.createDataFrame([(i,) for i in reversed(ids)], "id long"), "id")
    assert [r.id for r in placed.orderBy("place").collect()] == ids
    assert sorted(r.place for r in placed.collect()) == list(range(7))
