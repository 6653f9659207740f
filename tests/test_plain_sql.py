"""Tests that every job with a reference SQL query matches DuckDB's result for that query."""

import pytest

from tests.support.dataset import assert_rows_equal
from wellfield.jobs import all_jobs
from wellfield.plans import load_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if load_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data, name):
    expected_columns, expected_rows = data.sql(load_reference_sql(JOBS[name]))
    result_df = JOBS[name](spark, data.folder)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
