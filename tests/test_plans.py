"""Physical plans: partial aggregation before shuffles, pruned scans, pushed filters, no row UDFs."""

import os
import re

from ballotbox.plans import ballots, log, store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def initial_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_backfill_counts_partially_before_the_shuffle(spark, data_root):
    df = log.survey_count_batch(spark, os.path.join(data_root, "sf0.001"))
    text = plan(df)
    # One shuffle of record ids (with the two decoded ints) to drop copies,
    # one of partial counts per bucket.
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    by_record = [e for e in exchanges if "log_offset" in e]
    assert len(by_record) == 1
    assert not re.search(r"\b(value|age)#", by_record[0])
    assert "partial_count" in text and "SortAggregate" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" in text
    scan = initial_plan(df).split("FileScan")[1].split("\n")[0]
    assert "record_key" not in scan and "log_time" not in scan


def test_snapshot_reads_push_the_key_filter_to_the_scan(spark, data_root):
    df = store.stats_read(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    text = plan(df)
    assert "PushedFilters: [IsNotNull(store_key), EqualTo(store_key,stats)]" in text


def test_size_gate_reads_only_ids_and_bodies(spark, data_root):
    df = ballots.payload_size_gate(spark, os.path.join(data_root, "sf0.001"))
    scan = initial_plan(df).split("FileScan")[1].split("\n")[0]
    assert "session_id" not in scan and "received_at" not in scan
    assert "Python" not in initial_plan(df)


def test_jobs_without_payloads_stay_in_the_jvm(spark, data_root):
    from ballotbox.plans import forms

    data_dir = os.path.join(data_root, "sf0.001")
    for job in (forms.submission_cleaning, forms.form_verdict_summary, forms.vote_routing, forms.viewer_factors,
                log.log_export_duplicates, store.latest_snapshot, store.snapshot_store_compact):
        text = plan(job(spark, data_dir))
        assert "Python" not in text, job.__name__


def test_form_cleaning_stays_in_generated_code(spark, data_root):
    from ballotbox.plans import forms

    df = forms.submission_cleaning(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # Operators inside whole-stage generated code are printed as "*(n)".
    assert "*(" in text and "Python" not in text
