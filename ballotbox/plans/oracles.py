"""Expected results of the queries as DuckDB SQL, by query name.

Each statement reads the tables registered as views under their own names.
Queries whose result depends on when records arrive have no entry.
"""

from __future__ import annotations

from ballotbox.plans import audits, ballots, forms, log, store, streams


def duckdb_queries() -> dict[str, str]:
    """DuckDB SQL per query name."""
    return {
        "accepted_bucket_counts": ballots.ACCEPTED_BUCKETS_RANKED_SQL,
        "accepted_snapshot": ballots.ACCEPTED_SNAPSHOT_SQL,
        "verdict_summary": ballots.BALLOTS_PER_VERDICT_SQL,
        "malformed_quarantine": ballots.QUARANTINED_BALLOTS_SQL,
        "bucket_counts": ballots.UNVALIDATED_BALLOT_COUNTS_SQL,
        "payload_size_gate": ballots.BODY_SIZES_SQL,
        "vote_decode": ballots.DECODED_VOTES_SQL,
        "vote_encode": ballots.CANONICAL_PAYLOADS_SQL,
        "vote_validation": ballots.DECODED_VERDICTS_SQL,
        "vote_log_append": ballots.ACCEPTED_LOG_RECORDS_SQL,
        "ballot_intake": ballots.BALLOT_VERDICTS_SQL,
        "ballot_intake_stream": ballots.STREAMED_BALLOT_VERDICTS_SQL,
        "form_verdict_summary": forms.ANSWERS_PER_VERDICT_SQL,
        "submission_cleaning": forms.CLEANED_VOTES_SQL,
        "vote_routing": forms.ROUTED_ANSWERS_SQL,
        "form_intake": forms.ENCODED_ANSWERS_SQL,
        "viewer_factors": forms.VIEWER_FACTORS_SQL,
        "survey_count_batch": log.LOG_COUNTS_SQL,
        "survey_count_stream": log.LOG_COUNTS_SQL,
        "survey_count_resume": log.LOG_COUNTS_SQL,
        "survey_snapshot_backfill": log.LOG_SNAPSHOT_SQL,
        "running_counts": log.HOURLY_RUNNING_TOTALS_SQL,
        "snapshot_publish": log.HOURLY_SNAPSHOTS_SQL,
        "vote_log_scan": log.RECORDS_SQL,
        "decade_bucketing": log.RECORD_DECADES_SQL,
        "bucket_ranking": log.RANKED_LOG_COUNTS_SQL,
        "snapshot_assembly": log.NESTED_LOG_COUNTS_SQL,
        "language_labels": log.RECORDS_PER_LANGUAGE_SQL,
        "log_export_duplicates": log.REPEATED_RECORDS_SQL,
        "snapshot_audit": store.AUDIT_SQL,
        "bucket_deltas": store.LIVE_BUCKET_DELTAS_SQL,
        "stats_as_of": store.BUCKETS_AS_OF_SQL,
        "snapshot_store_compact": store.COMPACTED_STORE_SQL,
        "snapshot_retention": store.RETAINED_STORE_SQL,
        "latest_snapshot": store.LATEST_PER_KEY_SQL,
        "snapshot_unpack": store.STORED_BUCKETS_SQL,
        "stats_read": store.LIVE_BUCKETS_SQL,
        "stats_chart": store.LIVE_CHART_SQL,
        "viewer_charts": store.VIEWER_CHARTS_SQL,
        "chart_points": store.CHART_POINTS_PER_KEY_SQL,
        "rank_colors": store.RANK_COLORS_PER_KEY_SQL,
        "snapshot_changes": store.CHANGED_BATCH_SIZES_SQL,
        "stats_change_feed": store.LIVE_CHANGE_BUCKETS_SQL,
        "stats_change_stream": store.LIVE_CHANGES_SQL,
        "chart_history": store.LIVE_CHART_FRAMES_SQL,
        "count_once_audit": audits.RECORDS_NOT_COUNTED_ONCE_SQL,
        "publish_lag": audits.PUBLISHING_LAG_SQL,
        "intake_audit": audits.ACCEPTED_AND_LOGGED_SQL,
        "session_ballot_counts": audits.SESSION_WEIGHTS_SQL,
        "one_vote_per_session": audits.SESSION_VOTES_SQL,
        "live_survey": ballots.ACCEPTED_COUNTS_SQL,
        "survey_count_recover": streams.RECOVERED_COUNTS_SQL,
    }
