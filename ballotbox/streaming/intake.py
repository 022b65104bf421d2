"""The intake job as a stream: ballots in, verdicts out, accepted votes appended to the log.

Ballots are read as a stream with their declared schema; a ballot id seen in
an earlier micro-batch is dropped by a map of the ids seen, which lives
in the checkpoint. Each micro-batch writes its verdicts, log records and
rejects into partitions named by the micro-batch id, replacing them if the
batch is replayed after a failure, so every accepted ballot reaches the log
exactly once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotbox.functions.constants import VERDICT_ACCEPTED
from ballotbox.operators import votes
from ballotbox.plans.ballots import BALLOT_PARTITION, append_accepted
from ballotbox.sources import paths
from ballotbox.streaming.arrivals import first_arrivals

BATCH_COLUMN = "intake_batch"
#: Folder of the vote log within the job's output.
LOG = "vote_log"


def judged_stream(ballots: DataFrame) -> DataFrame:
    """Verdicts of a ballot stream, one per ballot id across all batches.

    The state has one bit for every ballot id seen, so a copy is dropped and a first
    arrival is judged however late it comes.
    """
    judged = votes.judge_ballots(ballots.select("ballot_id", "session_id", "received_at", "body"))
    kept = judged.select("ballot_id", "session_id", "received_at", "language", "age", "verdict")
    return first_arrivals(kept, [], "ballot_id")


def intake_writer(out_dir: str):
    """A ``foreachBatch`` function writing one micro-batch's verdicts, log records and rejects."""

    def write_batch(judged: DataFrame, batch_id: int) -> None:
        """Write one micro-batch into partitions named by its id, replacing a replay's output."""
        spark = judged.sparkSession
        verdicts_dir = os.path.join(out_dir, "verdicts")
        (
            judged.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(verdicts_dir)
        )
        batch_dir = os.path.join(verdicts_dir, f"{BATCH_COLUMN}={batch_id}")
        if not paths.exists(spark, batch_dir):
            return  # Nothing new in this batch: every ballot was a copy.
        written = spark.read.parquet(batch_dir)
        accepted = written.where(F.col("verdict") == VERDICT_ACCEPTED)
        append_accepted(accepted, "ballot_id", "received_at", BALLOT_PARTITION, os.path.join(out_dir, LOG), f"batch-{batch_id}", f"batch-{batch_id - 1}")
        rejected = written.where(F.col("verdict") != VERDICT_ACCEPTED)
        rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", f"{BATCH_COLUMN}={batch_id}"))

    return write_batch


def run_intake(
    ballots: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the intake stream over a streaming ``ballots`` DataFrame; returns the running query."""
    return (
        judged_stream(ballots)
        .writeStream.outputMode("append")
        .foreachBatch(intake_writer(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )


def intake_verdicts(spark, out_dir: str) -> DataFrame:
    """All verdicts the intake stream has written."""
    return spark.read.parquet(os.path.join(out_dir, "verdicts")).drop(BATCH_COLUMN)
