"""Jobs that check the survey from end to end: are votes logged, counted once and published in time?

They compare tables of different steps with each other: posted ballots with the
vote log, the log with the ranges that the live job counted, and both with the
times of publishing. ``plans.store.snapshot_audit`` compares the published counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions.constants import LOG_RECORD_KEY, VERDICT_ACCEPTED
from ballotbox.operators import votes
from ballotbox.operators.coverage import with_batches
from ballotbox.operators.votes import decade_of
from ballotbox.plans.ballots import JUDGED_BALLOTS_SQL, ballots_table, judged_ballots
from ballotbox.plans.log import DECODED_RECORDS_SQL, vote_log
from ballotbox.plans.store import live_store
from ballotbox.sources import tables
from ballotbox.sources.vote_log import distinct_records


def counted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and time of every log record, with the ``batches`` of the live job that counted it."""
    log = vote_log(spark, data_dir).select(*tables.LOG_RECORD_ID, "log_time")
    return with_batches(log, tables.read_table(spark, data_dir, "batch_offsets"))


def count_once_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that the live job never counted, or counted more than once.

    Exported copies are dropped last, when only these records are left.
    """
    times = F.size("batches").cast("long")
    odd = counted_records(spark, data_dir).withColumn("times_counted", times).where(F.col("times_counted") != 1)
    return distinct_records(odd.select("topic", "log_partition", "log_offset", "log_time", "times_counted"))


def publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the newest record that each published ``stats`` batch counted lies behind its publishing."""
    counted = counted_records(spark, data_dir).select(F.explode("batches").alias("batch_id"), "log_time")
    newest = counted.groupBy("batch_id").agg(F.max("log_time").alias("newest_log_time"))
    published = live_store(spark, data_dir).groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    lag = F.unix_micros("written_at") - F.unix_micros("newest_log_time")
    return published.join(newest, "batch_id", "left").select(
        "batch_id", "written_at", "newest_log_time", lag.alias("lag_us")
    )


def intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ballots next to logged votes, per language and exact age, to find votes that never reached the log."""
    accepted = judged_ballots(ballots_table(spark, data_dir)).where(F.col("verdict") == VERDICT_ACCEPTED)
    own = vote_log(spark, data_dir).where(F.col("record_key") == LOG_RECORD_KEY).select(*tables.LOG_RECORD_ID, "value")
    logged = distinct_records(votes.decode_votes(own, "value", "fail").drop("value", "malformed"))
    sides = [
        side.groupBy("language", "age").agg(F.count(F.lit(1)).alias(name))
        for side, name in ((accepted, "accepted"), (logged, "logged"))
    ]
    return sides[0].join(sides[1], ["language", "age"], "full_outer").na.fill(0, ["accepted", "logged"])


def session_ballot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots and accepted ballots per session, with their shares of all, to show how much a session weighs."""
    judged = judged_ballots(ballots_table(spark, data_dir), "session_id")
    sessions = judged.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("ballots"), F.count_if(F.col("verdict") == VERDICT_ACCEPTED).alias("accepted")
    )
    totals = sessions.agg(F.struct(F.sum("ballots").alias("ballots"), F.sum("accepted").alias("accepted")).alias("totals"))
    return sessions.withColumn("totals", totals.scalar()).select(
        "session_id",
        "ballots",
        F.try_divide("ballots", "totals.ballots").alias("share"),
        "accepted",
        F.try_divide("accepted", "totals.accepted").alias("accepted_share"),
    )


def one_vote_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey result next to the one with a single vote per session: its accepted ballot with the lowest id.

    Ballots without a session all count as votes.
    """
    judged = judged_ballots(ballots_table(spark, data_dir), "session_id").where(F.col("verdict") == VERDICT_ACCEPTED)
    ballots = judged.select("ballot_id", "session_id", "language", decade_of("age").alias("age"))
    first = ballots.where("session_id is not null").groupBy("session_id").agg(F.min(F.struct("ballot_id", "language", "age")).alias("vote"))
    alone = F.count_if(F.col("session_id").isNull())
    counted = ballots.groupBy("language", "age").agg(F.count(F.lit(1)).alias("ballots"), alone.alias("votes"))
    votes = first.groupBy("vote.language", "vote.age").agg(F.lit(0).cast("long").alias("ballots"), F.count(F.lit(1)).alias("votes"))
    return counted.union(votes).groupBy("language", "age").agg(F.sum("ballots").alias("ballots"), F.sum("votes").alias("votes"))


# Expected results in DuckDB SQL over ``vote_log``, ``batch_offsets``,
# ``snapshot_store`` and ``ballots``.
_COUNTED_BY = """
    b.topic = r.topic AND b.log_partition = r.log_partition
    AND b.from_offset <= r.log_offset AND r.log_offset < b.until_offset
"""

RECORDS_NOT_COUNTED_ONCE_SQL = f"""
SELECT r.topic, r.log_partition, r.log_offset, r.log_time, count(DISTINCT b.batch_id) AS times_counted
FROM vote_log r LEFT JOIN batch_offsets b ON {_COUNTED_BY}
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT b.batch_id) <> 1
"""

PUBLISHING_LAG_SQL = f"""
WITH published AS (
    SELECT batch_id, max(written_at) AS written_at FROM snapshot_store WHERE store_key = 'stats' GROUP BY 1
),
newest AS (
    SELECT b.batch_id, max(r.log_time) AS newest_log_time
    FROM vote_log r JOIN batch_offsets b ON {_COUNTED_BY} GROUP BY 1
)
SELECT batch_id, written_at, newest_log_time, epoch_us(written_at) - epoch_us(newest_log_time) AS lag_us
FROM published LEFT JOIN newest USING (batch_id)
"""

ACCEPTED_AND_LOGGED_SQL = f"""
SELECT language, age, sum(accepted)::BIGINT AS accepted, sum(logged)::BIGINT AS logged
FROM (
    SELECT language, age, 1 AS accepted, 0 AS logged FROM ({JUDGED_BALLOTS_SQL}) WHERE verdict = 'Thank you!'
    UNION ALL
    SELECT language, age, 0, 1 FROM ({DECODED_RECORDS_SQL}) WHERE record_key = ''
)
GROUP BY 1, 2
"""

SESSION_WEIGHTS_SQL = f"""
SELECT session_id, ballots, ballots / (sum(ballots) OVER ())::DOUBLE AS share,
       accepted, accepted / nullif(sum(accepted) OVER (), 0)::DOUBLE AS accepted_share
FROM (
    SELECT session_id, count(*) AS ballots, count(*) FILTER (verdict = 'Thank you!') AS accepted
    FROM ({JUDGED_BALLOTS_SQL}) GROUP BY 1
)
"""

SESSION_VOTES_SQL = f"""
SELECT language, age - age % 10 AS age, count(*) AS ballots, count(*) FILTER (session_id IS NULL OR nth = 1) AS votes
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ballot_id) AS nth
    FROM ({JUDGED_BALLOTS_SQL}) WHERE verdict = 'Thank you!'
) GROUP BY 1, 2
"""
