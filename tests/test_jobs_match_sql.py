"""Test that each job with an equivalent SQL query returns the same rows as that query."""

import pytest

from forecourt.jobs import JOBS
from forecourt.plans.sql import equivalent_sql
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if equivalent_sql(job)]


@pytest.mark.parametrize("tables", ["small", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(tables)
    job = JOBS[name]
    assert_matches_sql(job(spark, source_dir), equivalent_sql(job), source_dir)
