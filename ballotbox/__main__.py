"""Command line: run one job over a folder of tables, or the live counting stream.

    python -m ballotbox jobs
    python -m ballotbox run survey_count_batch /data/survey --show 20
    python -m ballotbox run running_counts /data/survey --out /data/reports/running_counts
    python -m ballotbox live /data/vote_log /shared/snapshot_store /shared/checkpoints/survey --starting latest
"""

from __future__ import annotations

import argparse
import sys

from ballotbox.plans import audits, ballots, forms, log, store, streams
from ballotbox.session import build_session
from ballotbox.streaming import survey

JOBS = {
    "accepted_bucket_counts": ballots.accepted_bucket_counts,
    "accepted_snapshot": ballots.accepted_snapshot,
    "verdict_summary": ballots.verdict_summary,
    "malformed_quarantine": ballots.malformed_quarantine,
    "bucket_counts": ballots.bucket_counts,
    "payload_size_gate": ballots.payload_size_gate,
    "vote_decode": ballots.vote_decode,
    "vote_encode": ballots.vote_encode,
    "vote_validation": ballots.vote_validation,
    "vote_log_append": ballots.vote_log_append,
    "ballot_intake": ballots.ballot_intake,
    "ballot_intake_stream": streams.ballot_intake_stream,
    "form_verdict_summary": forms.form_verdict_summary,
    "submission_cleaning": forms.submission_cleaning,
    "vote_routing": forms.vote_routing,
    "form_intake": forms.form_intake,
    "viewer_factors": forms.viewer_factors,
    "survey_count_batch": log.survey_count_batch,
    "survey_count_stream": streams.survey_count_stream,
    "survey_snapshot_backfill": log.survey_snapshot_backfill,
    "running_counts": log.running_counts,
    "snapshot_publish": log.snapshot_publish,
    "vote_log_scan": log.vote_log_scan,
    "decade_bucketing": log.decade_bucketing,
    "bucket_ranking": log.bucket_ranking,
    "snapshot_assembly": log.snapshot_assembly,
    "language_labels": log.language_labels,
    "log_export_duplicates": log.log_export_duplicates,
    "snapshot_audit": store.snapshot_audit,
    "bucket_deltas": store.bucket_deltas,
    "stats_as_of": store.stats_as_of,
    "snapshot_store_compact": store.snapshot_store_compact,
    "snapshot_retention": store.snapshot_retention,
    "latest_snapshot": store.latest_snapshot,
    "snapshot_unpack": store.snapshot_unpack,
    "stats_read": store.stats_read,
    "stats_chart": store.stats_chart,
    "viewer_charts": store.viewer_charts,
    "chart_points": store.chart_points,
    "rank_colors": store.rank_colors,
    "snapshot_changes": store.snapshot_changes,
    "stats_change_feed": store.stats_change_feed,
    "stats_change_stream": streams.stats_change_stream,
    "chart_history": store.chart_history,
    "count_once_audit": audits.count_once_audit,
    "publish_lag": audits.publish_lag,
    "intake_audit": audits.intake_audit,
    "session_ballot_counts": audits.session_ballot_counts,
    "one_vote_per_session": audits.one_vote_per_session,
    "live_survey": streams.live_survey,
    "survey_count_recover": streams.survey_count_recover,
}


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the process exit code."""
    parser = argparse.ArgumentParser(prog="ballotbox", description=__doc__.split("\n")[0])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    run = commands.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    output = run.add_mutually_exclusive_group()
    output.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    output.add_argument("--out", metavar="PATH", help="write the result as Parquet")
    live = commands.add_parser("live", help="run the live counting stream until stopped")
    live.add_argument("log_path")
    live.add_argument("store")
    live.add_argument("checkpoint")
    live.add_argument("--starting", choices=("earliest", "latest"), default="earliest")
    live.add_argument("--once", action="store_true", help="process what is available now, then stop")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session(args.master)
    if args.command == "run":
        result = JOBS[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show or 20, truncate=False)
        return 0

    trigger = {"availableNow": True} if args.once else None
    query = survey.run_survey(spark, args.log_path, args.store, args.checkpoint, starting=args.starting,
                              trigger=trigger)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
