"""The command line lists jobs and writes a job's result."""

import os

from ballotbox.__main__ import JOBS, main


def test_lists_every_job(capsys):
    assert main(["jobs"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_runs_a_job_into_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "factors")
    assert main(["run", "viewer_factors", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["viewer_id", "factor"]


def test_live_once_publishes_the_log_count(spark, data_root, scratch):
    from ballotbox.plans import log
    from ballotbox.streaming import survey

    data_dir = os.path.join(data_root, "sf0.001")
    store, checkpoint = os.path.join(scratch, "store"), os.path.join(scratch, "checkpoint")
    assert main(["live", os.path.join(data_dir, "vote_log.parquet"), store, checkpoint, "--once"]) == 0
    published = sorted(survey.published_result(spark, store).collect())
    assert published == sorted(log.survey_count_batch(spark, data_dir).collect())
