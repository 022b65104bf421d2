"""The whole survey live: ballots in, accepted votes logged, and the log counted and published meanwhile."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballotbox.sources import paths
from ballotbox.streaming import intake, survey


def run_live_survey(spark: SparkSession, ballots: DataFrame, out_dir: str, store: str, checkpoint: str,
                    trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start intake of a stream of ballots and counting of its log; returns both running queries.

    They share nothing but the vote log in ``out_dir``. Each has a checkpoint of its own
    under ``checkpoint`` and can be stopped and started by itself.
    """
    log = os.path.join(out_dir, intake.LOG)
    paths.make_folder(spark, log)
    taking_in = intake.run_intake(ballots, out_dir, os.path.join(checkpoint, "intake"), trigger)
    counting = survey.run_survey(spark, os.path.join(log, "*", "*.parquet"), store, os.path.join(checkpoint, "survey"))
    return taking_in, counting


def run_to_the_end(queries: tuple[StreamingQuery, StreamingQuery]) -> None:
    """Wait until a bounded intake has ended and all of its votes are counted, then stop counting."""
    taking_in, counting = queries
    try:
        taking_in.awaitTermination()
        counting.processAllAvailable()
    finally:
        counting.stop()
