"""Tests that each job with a reference SQL statement returns the same result as that SQL."""

import pytest

import shelfpulse
from shelfpulse.jobs import JOBS
from shelfpulse.statements import get_sql_statement
from tests.comparison import assert_same, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_sql_statement(job)]


def assert_job_matches_sql(spark, name, data_dir):
    assert_same(
        JOBS[name](spark, data_dir), run_sql(get_sql_statement(JOBS[name]), data_dir)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name, small_dir):
    assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    spark, name, awkward_dir, large_table_plans
):
    assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)
