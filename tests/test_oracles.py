"""Every job with a fixed result against its DuckDB statement, on whole small tables.

The odd tables add nulls, repeated rows and repeated keys.
"""

import os

import pytest

from ballotbox.__main__ import JOBS
from ballotbox.plans import oracles
from compare import differences, duckdb_rows

SQL = oracles.duckdb_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = JOBS[name](spark, data_dir).collect()
    want = duckdb_rows(data_dir, SQL[name])
    assert not differences(got, want)


def test_every_oracle_has_a_job():
    assert set(SQL) - set(JOBS) == {"survey_count_resume"}
