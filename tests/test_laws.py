"""Laws the jobs keep, checked on whole small tables (the odd ones have nulls and copies)."""

import os

import pytest
from pyspark.sql import functions as F

from ballotbox.functions import wire
from ballotbox.operators import snapshots, votes
from ballotbox.plans import ballots, forms, log, store
from ballotbox.sources import tables

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_log_counts_sum_to_distinct_records(spark, data_dir):
    counts = log.survey_count_batch(spark, data_dir)
    records = tables.read_table(spark, data_dir, "vote_log").select(*tables.LOG_RECORD_ID).distinct().count()
    assert counts.agg(F.sum("count")).first()[0] == records


def test_verdicts_cover_every_ballot_once(spark, data_dir):
    summary = ballots.verdict_summary(spark, data_dir)
    distinct = tables.read_table(spark, data_dir, "ballots").select("ballot_id").distinct().count()
    assert summary.agg(F.sum("ballots")).first()[0] == distinct
    accepted = ballots.accepted_bucket_counts(spark, data_dir).agg(F.sum("count")).first()[0]
    assert accepted == summary.where(F.col("verdict") == "Thank you!").first()["ballots"]


def test_every_answer_lands_on_one_side(spark, data_dir):
    routed = forms.vote_routing(spark, data_dir)
    distinct = tables.read_table(spark, data_dir, "form_answers").select("answer_id").distinct().count()
    assert routed.count() == distinct
    assert routed.where((F.col("route") == "accepted") != F.col("reason").isNull()).count() == 0


def test_running_counts_never_decrease_and_end_at_the_total(spark, data_dir):
    running = log.running_counts(spark, data_dir).toPandas().sort_values("batch_start")
    assert (running.groupby(["language", "age"])["count"].diff().dropna() >= 0).all()
    last = running[running.batch_start == running.batch_start.max()]
    total = {(r.language, r.age): r["count"] for r in log.survey_count_batch(spark, data_dir).collect()}
    assert {(lang, age): n for lang, age, n in last[["language", "age", "count"]].values.tolist()} == total


def test_reencoded_payloads_decode_to_the_same_vote(spark, data_dir):
    encoded = ballots.vote_encode(spark, data_dir)
    decoded = votes.decode_votes(encoded, "payload", "fail").select("ballot_id", "language", "age")
    original = ballots.vote_validation(spark, data_dir).select("ballot_id", "language", "age")
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0


def test_unpack_gives_one_row_per_stored_bucket_entry(spark, data_dir):
    stored = tables.read_table(spark, data_dir, "snapshot_store").collect()
    entries = sum(len(wire.decode_survey_result(bytes(r.value))) for r in stored)
    assert store.snapshot_unpack(spark, data_dir).count() == entries


def test_store_rewrites_keep_the_latest_snapshot(spark, data_dir):
    latest = sorted(store.latest_snapshot(spark, data_dir).select("store_key", "batch_id", "value").collect())
    compacted = store.snapshot_store_compact(spark, data_dir)
    again = store.compacted(compacted)
    assert sorted(compacted.collect()) == sorted(again.collect())
    kept = store.snapshot_retention(spark, data_dir, keep=1)
    for rows in (compacted, kept):
        picked = snapshots.latest_per_key(rows).select("store_key", "batch_id", "value")
        assert sorted(picked.collect()) == latest
    everything = store.snapshot_retention(spark, data_dir, keep=10**6)
    assert sorted(everything.collect()) == sorted(store.store_table(spark, data_dir).collect())
