"""Batch intake jobs: what they append to the log and set aside, and that reruns add nothing."""

import os

from pyspark.sql import functions as F

from ballotbox.plans import ballots, forms
from ballotbox.sources import tables
from ballotbox.sources.vote_log import read_vote_log


def test_ballot_intake_rerun_appends_each_ballot_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    ballots.ballot_intake(spark, data_dir, out_dir=scratch)
    verdicts = ballots.ballot_intake(spark, data_dir, out_dir=scratch)
    logged = read_vote_log(spark, os.path.join(scratch, "vote_log"))
    accepted = verdicts.where(F.col("verdict") == "Thank you!")
    assert logged.count() == accepted.count() == logged.select("log_offset").distinct().count()
    assert logged.where(F.col("record_key") != "").count() == 0
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert rejects.count() + accepted.count() == verdicts.count()
    assert rejects.where(F.col("verdict") == "Thank you!").count() == 0


def test_quarantine_table_holds_every_unreadable_ballot(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    quarantined = ballots.malformed_quarantine(spark, data_dir, out_dir=scratch)
    summary = {r.verdict: r.ballots for r in ballots.verdict_summary(spark, data_dir).collect()}
    assert quarantined.count() == summary.get("Could not parse", 0) + summary.get("Payload too large", 0)
    assert os.path.isdir(os.path.join(scratch, "quarantine"))


def test_form_intake_logs_accepted_payloads_and_rejects_the_rest(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    answers = forms.form_intake(spark, data_dir, out_dir=scratch)
    logged = read_vote_log(spark, os.path.join(scratch, "vote_log"))
    accepted = answers.where(F.col("verdict") == "Thank you!")
    # Records follow one another in the order of the answers.
    want = [(i, r.payload) for i, r in enumerate(accepted.orderBy("answer_id").collect())]
    assert [(r.log_offset, r.value) for r in logged.orderBy("log_offset").collect()] == want
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    distinct = tables.read_table(spark, data_dir, "form_answers").select("answer_id").distinct().count()
    assert rejects.count() + accepted.count() == distinct
