"""Test each job against its reference SQL query. Streaming jobs are compared with theirs in test_streams.py."""

import pytest

from reeltally.plans.plain_sql import plain_sql
from reeltally.plans.registry import JOBS
from tests.support import assert_matches_plain_sql

BATCH_JOBS = [
    name
    for name, job in JOBS.items()
    if plain_sql(job) and not name.startswith("stream_")
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql_on_edge_cases(spark, odd_data, name):
    assert_matches_plain_sql(JOBS[name](spark, odd_data.path), JOBS[name], odd_data)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "generate_stand_in_files"]
)
def test_job_handles_empty_tables(spark, data, name):
    result_df = JOBS[name](spark, data.path)
    if plain_sql(JOBS[name]):
        assert_matches_plain_sql(result_df, JOBS[name], data)
    else:
        assert result_df.collect() == []
