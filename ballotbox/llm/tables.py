"""Intermediate tables that cut lineage, and joins that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.sources.paths import run_folder

#: A table of at most this many short rows may be sent to every executor.
BROADCAST_ROWS = 200_000


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share and return the written table."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(written: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcast if it has at most ``rows`` rows; else leave the join to Spark."""
    return F.broadcast(written) if written.count() <= rows else written


def unused(df: DataFrame, *names: str) -> list[str]:
    """The ``names``, each with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free
