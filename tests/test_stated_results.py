"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from __future__ import annotations

import pytest

from pledgelake.jobs import JOBS
from tests.support import REFERENCE_SQL_FILES, assert_same, run_reference_sql


@pytest.fixture(scope="module")
def empty(make_site):
    return make_site()


@pytest.mark.parametrize("job", sorted(REFERENCE_SQL_FILES))
def test_matches_reference_sql_on_sample_data(spark, sample, job):
    folder = sample("sf0.01")
    expected = run_reference_sql(job, folder)
    assert expected.num_rows > 0
    assert_same(JOBS[job](spark, folder), expected)


@pytest.mark.parametrize("job", sorted(REFERENCE_SQL_FILES))
def test_matches_reference_sql_on_edge_cases(spark, awkward, job):
    assert_same(JOBS[job](spark, awkward), run_reference_sql(job, awkward))


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(spark, empty, job):
    result = JOBS[job](spark, empty)
    if job in REFERENCE_SQL_FILES:
        assert_same(result, run_reference_sql(job, empty))
    elif job == "constraint_summary":
        assert {row.violations for row in result.collect()} == {0}
    else:
        assert result.collect() == []
