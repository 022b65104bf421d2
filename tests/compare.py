"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ("ballots", "vote_log", "form_answers", "viewer_settings", "snapshot_store", "batch_offsets", "language_codes")


def normalize(value):
    """A comparable, hashable form of one result value."""
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def multiset(rows) -> Counter:
    return Counter(normalize(tuple(r)) for r in rows)


def differences(spark_rows, expected_rows, limit: int = 5) -> str:
    """Empty when both are the same multiset of rows, else a short report."""
    got, want = multiset(spark_rows), multiset(expected_rows)
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"{sum(got.values())} rows vs {sum(want.values())} expected; extra {extra}; missing {missing}"
