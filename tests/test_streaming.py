"""Streaming jobs on small files written here, one file per micro-batch, across restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ballotbox.functions import codec
from ballotbox.operators import snapshots
from ballotbox.sources import snapshot_store, tables
from ballotbox.plans.store import snapshot_changes
from ballotbox.streaming import arrivals, changes, intake, live, recovery, survey

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# New votes per batch and the full result after it; batch 1 brings no records.
BATCHES = [
    [(3, 25), (3, 29), (4, 30)],
    [],
    [(3, 20), (5, 120), (1, 9)],
    [(4, 39), (4, 39)],
]
RESULTS = [
    [(3, 20, 2), (4, 30, 1)],
    [(3, 20, 2), (4, 30, 1)],
    [(1, 0, 1), (3, 20, 3), (4, 30, 1), (5, 120, 1)],
    [(1, 0, 1), (3, 20, 3), (4, 30, 3), (5, 120, 1)],
]


def write_log_file(spark, folder, name, votes, first_offset, copies=()):
    rows = [
        ("votes", 0, first_offset + i, "", language, age)
        for i, (language, age) in enumerate(votes)
    ] + list(copies)
    df = spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, record_key string, "
                                     "language int, age int")
    records = df.select(
        "log_offset", "log_partition", "topic", "record_key",
        codec.encode_vote("language", "age").alias("value"),
        F.lit(T0).cast("timestamp").alias("log_time"),
    )
    records.coalesce(1).write.parquet(os.path.join(folder, name))
    return rows


def result(spark, store):
    return sorted(tuple(r) for r in survey.published_result(spark, store).collect())


def published_batches(spark, store):
    return sorted(r.batch_id for r in snapshot_store.read_store(spark, store).collect())


def test_running_counts_per_batch_with_restarts(spark, scratch):
    src, store, ckpt = f"{scratch}/log", f"{scratch}/store", f"{scratch}/ckpt"
    files = os.path.join(src, "*", "*.parquet")
    offset = 0
    for i, votes in enumerate(BATCHES):
        write_log_file(spark, src, f"b{i}", votes, offset)
        offset += len(votes)
        survey.run_until_caught_up(spark, files, store, ckpt, max_files_per_trigger=1)
        assert result(spark, store) == RESULTS[i]
        # An idle restart changes nothing and publishes nothing.
        before = published_batches(spark, store)
        survey.run_until_caught_up(spark, files, store, ckpt, max_files_per_trigger=1)
        assert published_batches(spark, store) == before
    # The batch without new records published nothing.
    assert len(published_batches(spark, store)) == 3


def test_fresh_checkpoint_counts_only_its_input(spark, scratch):
    src = f"{scratch}/log"
    write_log_file(spark, src, "b3", BATCHES[3], 100)
    survey.run_until_caught_up(spark, os.path.join(src, "*", "*.parquet"), f"{scratch}/store", f"{scratch}/ckpt")
    assert result(spark, f"{scratch}/store") == [(4, 30, 2)]


def test_copies_across_batches_count_once(spark, scratch):
    src, store, ckpt = f"{scratch}/log", f"{scratch}/store", f"{scratch}/ckpt"
    files = os.path.join(src, "*", "*.parquet")
    rows = write_log_file(spark, src, "b0", [(3, 25), (2, 21)], 0)
    survey.run_until_caught_up(spark, files, store, ckpt)
    # The same records exported again, plus one new record with an equal value.
    write_log_file(spark, src, "b1", [(3, 25)], 7, copies=rows)
    survey.run_until_caught_up(spark, files, store, ckpt)
    assert result(spark, store) == [(2, 20, 1), (3, 20, 2)]


def test_start_at_end_skips_existing_records_but_not_later_ones(spark, scratch):
    src, store, ckpt = f"{scratch}/log", f"{scratch}/store", f"{scratch}/ckpt"
    files = os.path.join(src, "*", "*.parquet")
    write_log_file(spark, src, "b0", [(3, 25), (2, 21)], 0)
    survey.run_until_caught_up(spark, files, store, ckpt, starting="latest")
    assert result(spark, store) == []
    write_log_file(spark, src, "b1", [(1, 50)], 2)
    survey.run_until_caught_up(spark, files, store, ckpt, starting="latest")
    write_log_file(spark, src, "b2", [(1, 51)], 3)
    survey.run_until_caught_up(spark, files, store, ckpt, starting="latest")
    assert result(spark, store) == [(1, 50, 2)]


def test_malformed_record_fails_the_job(spark, scratch):
    src = f"{scratch}/log"
    df = spark.createDataFrame([(0, 0, "votes", "", bytes.fromhex("080310"), T0)], tables.VOTE_LOG)
    df.write.parquet(os.path.join(src, "bad"))
    with pytest.raises(Exception, match="malformed vote payload"):
        survey.run_until_caught_up(spark, os.path.join(src, "*", "*.parquet"), f"{scratch}/store", f"{scratch}/ckpt")


def test_replayed_batch_overwrites_its_row(spark, scratch):
    store = f"{scratch}/store"
    counts = spark.createDataFrame([(4, 30, 3)], "language int, age int, count long")
    survey.publisher(store)(counts, 3)
    # A different value under the same batch, as a failed earlier attempt might have left.
    snapshot_store.publish(
        spark, snapshot_store.snapshot_rows(spark.createDataFrame([(b"\x0a\x00",)], "value binary"), "stats", 3), store
    )
    # A batch is replayed by a restarted query, which starts a new publisher.
    survey.publisher(store)(counts, 3)
    rows = snapshot_store.read_store(spark, store).collect()
    assert [(r.batch_id, r.value.hex().upper()) for r in rows] == [(3, "0A060804101E1803")]


BALLOTS = "ballot_id long, session_id string, received_at timestamp, body binary"


def test_intake_stream_appends_each_ballot_once(spark, scratch):
    src, out, ckpt = f"{scratch}/ballots", f"{scratch}/out", f"{scratch}/ckpt"
    files = os.path.join(src, "*", "*.parquet")
    first = [(1, "s", T0, bytes.fromhex("08031019")), (2, None, T0, bytes.fromhex("1019")),
             (3, "s", T0, None), (1, "s", T0, bytes.fromhex("08031019"))]
    spark.createDataFrame(first, BALLOTS).write.parquet(os.path.join(src, "a"))
    stream = tables.stream_table(spark, files, "ballots")
    intake.run_intake(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    second = [(1, "s", T0, bytes.fromhex("08031019")), (4, "t", T0, bytes.fromhex("08051078"))]
    spark.createDataFrame(second, BALLOTS).write.parquet(os.path.join(src, "b"))
    stream = tables.stream_table(spark, files, "ballots")
    intake.run_intake(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    verdicts = sorted((r.ballot_id, r.verdict) for r in intake.intake_verdicts(spark, out).collect())
    assert verdicts == [(1, "Thank you!"), (2, "Pick a language."), (3, "Could not parse"), (4, "Thank you!")]
    logged = spark.read.parquet(os.path.join(out, "vote_log")).collect()
    assert sorted((r.log_offset, r.record_key, r.value.hex().upper()) for r in logged) == [
        (0, "", "08031019"), (1, "", "08051078")]


STORE = "store_key string, batch_id long, value binary, written_at timestamp"


def test_change_stream_remembers_the_last_snapshot_across_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/store", f"{scratch}/changes", f"{scratch}/ckpt"
    files = os.path.join(src, "*", "*.parquet")
    a, a2 = bytes.fromhex("0A060803101418020A060804101E1801"), bytes.fromhex("0A060804101E18010A06080310141802")
    b = bytes.fromhex("0A0408011801")
    first = [("stats", 0, b"", T0), ("stats", 1, a, T0 + dt.timedelta(minutes=1)), ("other", 1, b, T0)]
    spark.createDataFrame(first, STORE).write.parquet(os.path.join(src, "a"))
    changes.run_change_stream(tables.stream_table(spark, files, "snapshot_store"), out, ckpt,
                              trigger={"availableNow": True}).awaitTermination()
    second = [("stats", 1, a, T0 + dt.timedelta(minutes=5)), ("stats", 3, a2, T0 + dt.timedelta(minutes=6)),
              ("stats", 4, b, T0 + dt.timedelta(minutes=7))]
    spark.createDataFrame(second, STORE).write.parquet(os.path.join(src, "b"))
    changes.run_change_stream(tables.stream_table(spark, files, "snapshot_store"), out, ckpt,
                              trigger={"availableNow": True}).awaitTermination()
    got = sorted((r.batch_id, r.buckets) for r in changes.changes_written(spark, out).collect())
    assert got == [(0, 0), (1, 2), (4, 1)]


def test_changes_are_exact_for_files_in_any_order(spark, scratch, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/snapshot_store.parquet")
    rows.repartition(40, F.rand(3)).write.parquet(f"{scratch}/store")
    stream = tables.stream_table(spark, f"{scratch}/store", "snapshot_store", max_files_per_trigger=15)
    changes.run_change_stream(stream, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}).awaitTermination()
    want = snapshot_changes(spark, f"{data_root}/sf0.001").where("store_key = 'stats'")
    assert sorted(map(tuple, changes.changes_written(spark, f"{scratch}/out").collect())) == sorted(map(tuple, want.collect()))


def test_a_first_arrival_hours_late_still_counts(spark, scratch):
    src, store, ckpt = f"{scratch}/log", f"{scratch}/store", f"{scratch}/ckpt"
    files = os.path.join(src, "*", "*.parquet")
    write_log_file(spark, src, "b0", [(3, 25), (2, 21)], 500)
    survey.run_until_caught_up(spark, files, store, ckpt)
    write_log_file(spark, src, "b1", [(3, 25)], 7)
    survey.run_until_caught_up(spark, files, store, ckpt)
    assert result(spark, store) == [(2, 20, 1), (3, 20, 2)]


def test_late_ballots_with_lower_ids_count_after_a_start_at_the_end(spark, scratch):
    src, out, store = f"{scratch}/ballots", f"{scratch}/out", f"{scratch}/store"
    files, log = os.path.join(src, "*", "*.parquet"), os.path.join(out, "vote_log", "*", "*.parquet")

    def take_in(name, *ids):
        rows = [(i, "s", T0, bytes.fromhex("08031019")) for i in ids]
        spark.createDataFrame(rows, BALLOTS).write.parquet(os.path.join(src, name))
        intake.run_intake(tables.stream_table(spark, files, "ballots"), out, f"{scratch}/intake", {"availableNow": True}).awaitTermination()

    take_in("a", 500, 501)
    survey.run_until_caught_up(spark, log, store, f"{scratch}/survey", starting="latest")
    take_in("b", 7, 501)  # late, and a copy
    take_in("c", 502)
    survey.run_until_caught_up(spark, log, store, f"{scratch}/survey", starting="latest")
    assert result(spark, store) == [(3, 20, 2)]
    logged = spark.read.parquet(os.path.join(out, "vote_log"))
    assert sorted(r.log_offset for r in logged.collect()) == [0, 1, 2, 3]


def test_a_replayed_intake_batch_writes_the_same_records(spark, scratch):
    judged = spark.createDataFrame([(9, None, T0, 3, 25, "Thank you!"), (4, "s", T0, 1, 50, "Thank you!")],
                                   "ballot_id long, session_id string, received_at timestamp, language int, age int, verdict string")

    def logged():
        return sorted((r.log_offset, r.value.hex()) for r in spark.read.parquet(f"{scratch}/vote_log").collect())

    intake.intake_writer(scratch)(judged, 0)
    intake.intake_writer(scratch)(judged.where("ballot_id = 4"), 1)
    before = logged()
    intake.intake_writer(scratch)(judged, 0)
    assert logged() == before == [(0, "08011032"), (1, "08031019"), (2, "08011032")]


def test_arrivals_are_marked_once_per_number():
    import numpy as np

    seen = np.zeros(1 << arrivals.BLOCK_BITS, bool)
    assert arrivals.mark_new(seen, np.array([5, 5, -1, 65541])).tolist() == [True, False, True, False]
    assert arrivals.mark_new(seen, np.array([-1, 6, 5])).tolist() == [False, True, False]
    assert arrivals.mark_new(seen, np.array([], int)).tolist() == []


def test_a_change_batch_reads_only_the_blocks_it_touches(spark, scratch):
    write = changes.change_writer(scratch)
    far = 5 << changes.BLOCK_BITS
    a, b = bytes.fromhex("0A0408011801"), bytes.fromhex("0A0408011802")
    write(spark.createDataFrame([("stats", 1, a, T0), ("stats", 2, b, T0)], STORE), 0)
    history = os.path.join(scratch, "history", "block=0", "arrival=0")
    for name in os.listdir(history):
        if name.endswith(".parquet"):
            with open(os.path.join(history, name), "wb") as file:
                file.write(b"made unreadable for this test")
    write(spark.createDataFrame([("stats", far, b, T0), ("stats", far + 3, a, T0)], STORE), 1)
    got = sorted((r.batch_id, r.buckets) for r in changes.changes_written(spark, scratch).collect())
    # The first snapshot of the later block equals the last of the earlier one.
    assert got == [(1, 1), (2, 1), (far + 3, 1)]


def test_live_survey_counts_what_intake_logs(spark, scratch):
    rows = [(i, None, T0, bytes.fromhex("08031019" if i % 3 else "1019")) for i in range(30)]
    spark.createDataFrame(rows, BALLOTS).repartition(3).write.parquet(f"{scratch}/ballots")
    stream = tables.stream_table(spark, f"{scratch}/ballots", "ballots", max_files_per_trigger=1)
    started = live.run_live_survey(spark, stream, f"{scratch}/out", f"{scratch}/store", f"{scratch}/checkpoints", {"availableNow": True})
    live.run_to_the_end(started)
    assert result(spark, f"{scratch}/store") == [(3, 20, 20)]


def test_recovered_count_goes_on_from_the_published_totals(spark, scratch):
    src, store, ranges = f"{scratch}/log", f"{scratch}/store", f"{scratch}/ranges"
    files = os.path.join(src, "*", "*.parquet")
    write_log_file(spark, src, "b0", [(3, 25), (2, 21), (3, 26)], 0)
    published = snapshots_of(spark, [(3, 20, 1), (2, 20, 1)])
    snapshot_store.publish(spark, snapshot_store.snapshot_rows(published, "stats", 40), store)
    known = spark.createDataFrame([(38, "votes", 0, 0, 1), (40, "votes", 0, 1, 2), (41, "votes", 0, 2, 3)], tables.BATCH_OFFSETS)

    def recover(earlier, checkpoint):
        query = recovery.recover_survey(spark, files, store, earlier, ranges, f"{scratch}/{checkpoint}", trigger={"availableNow": True})
        query.awaitTermination()
        return result(spark, store)

    # Batch 41 was counted but never published, so its record counts again.
    assert recover(known, "first") == [(2, 20, 1), (3, 20, 2)]
    write_log_file(spark, src, "b1", [(1, 50)], 3)
    assert recover(known, "first") == [(1, 50, 1), (2, 20, 1), (3, 20, 2)]
    own = tables.read_ranges(spark, ranges)
    assert sorted((r.batch_id, r.from_offset, r.until_offset) for r in own.collect()) == [(41, 2, 3), (42, 3, 4)]
    # Lost once more: the new ranges tell where to go on.
    write_log_file(spark, src, "b2", [(1, 51)], 4)
    assert recover(own, "second") == [(1, 50, 2), (2, 20, 1), (3, 20, 2)]


def snapshots_of(spark, buckets):
    return snapshots.encode_snapshot(spark.createDataFrame(buckets, "language int, age int, count long"))
