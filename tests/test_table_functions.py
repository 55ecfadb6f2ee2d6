"""Tests that each SQL function returns the same rows, in the same order, as its matching job."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from pledgelake import open_tables
from pledgelake.jobs import JOBS
from pledgelake.reports.table_functions import register_views_and_functions
from tests.support import to_multiset, get_query_plan

TODAY = date(2025, 5, 31)


@pytest.fixture(scope="module")
def tables(spark, awkward):
    source_tables = open_tables(spark, awkward)
    register_views_and_functions(spark, source_tables)
    return source_tables


@pytest.mark.parametrize("name", ["find_top_success", "find_top_popular"])
@pytest.mark.parametrize("n", [None, 0, 3, 1001])
def test_ranking_functions_match_jobs(spark, tables, name, n):
    result = spark.sql(f"SELECT * FROM {name}(?, ?, 'Tabletop')", args=[n, TODAY])
    expected = JOBS[name](spark, tables, n=n, today=TODAY, ptype="Tabletop").drop(
        "position"
    )
    assert result.dtypes == expected.dtypes
    assert result.collect() == expected.collect()


@pytest.mark.parametrize("name", ["find_top_success", "find_top_popular"])
def test_rankings_avoid_single_partition_sort(spark, tables, name):
    limited_plan, unlimited_plan = (
        get_query_plan(
            spark.sql(f"SELECT * FROM {name}({n}, DATE '2025-05-31', 'Tabletop')")
        )
        for n in ("3", "NULL")
    )
    assert "TakeOrderedAndProject" in limited_plan
    assert "SinglePartition" not in unlimited_plan


def test_negative_n_raises_error(spark, tables):
    with pytest.raises(PySparkException, match="must not be negative"):
        spark.sql(
            "SELECT * FROM find_top_success(-1, DATE '2025-05-31', 'Tabletop')"
        ).collect()


def test_superbackers_function_matches_job(spark, tables):
    expected = JOBS["find_superbackers"](spark, tables, today=TODAY).collect()
    assert expected
    assert (
        spark.sql("SELECT * FROM find_superbackers('2025-5-31')").collect() == expected
    )


def test_days_to_goal_table_and_scalar_functions_match_job(spark, tables):
    expected = JOBS["days_to_goal"](spark, tables, today=TODAY)
    assert to_multiset(
        spark.sql("SELECT * FROM days_to_goal(?)", args=[TODAY])
    ) == to_multiset(expected)
    scalar_result = spark.sql(
        "SELECT id, project_days_to_goal(id, ?) FROM projects", args=[TODAY]
    )
    assert to_multiset(scalar_result) == to_multiset(expected.drop("reached"))


@pytest.mark.parametrize(
    "call",
    [
        "* FROM find_top_popular(3, DATE '2025-05-31', 'Tabletop')",
        "project_days_to_goal(id, DATE '2025-05-31') FROM projects",
        "project_days_to_goal(7, DATE '2025-05-31')",
        "* FROM projects, LATERAL project_progress(id, DATE '2025-05-31')",
    ],
)
def test_date_filter_is_pushed_down_to_pledge_scan(spark, tables, call):
    assert "LessThanOrEqual(backing,2025-05-31)" in get_query_plan(
        spark.sql(f"SELECT {call}")
    )


def test_correlated_date_argument_avoids_cross_join(spark, tables, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = spark.sql(
        "SELECT id, reached, days, project_days_to_goal(id, deadline) AS scalar"
        " FROM projects, LATERAL project_progress(id, deadline)"
    )
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)
    all_time = JOBS["days_to_goal"](spark, tables, today=date.max).join(
        tables.projects, "id"
    )
    exprs = (
        f"if(reached <= deadline, {column}, NULL)"
        for column in ("reached", "days", "days")
    )
    assert sorted(result.collect()) == sorted(
        all_time.selectExpr("id", *exprs).collect()
    )


@pytest.mark.parametrize("name", ["find_top_success", "find_top_popular"])
def test_large_top_n_uses_window_partitioned_by_band(spark, make_site, name):
    day = date(2025, 1, 1)
    session = spark.newSession()
    folder = make_site(
        projects=[(pid, "maker", "Maps", day, "Atlas", day, 7) for pid in range(1500)],
        backs=[
            ("fan", "", n, day.replace(day=1 + n % 9), None, 7 + n % 40)
            for n in range(1500)
        ],
    )
    register_views_and_functions(session, open_tables(session, folder))
    result = session.sql(f"SELECT id FROM {name}(1234, DATE '2025-05-31', 'Maps')")
    sort_keys = {
        "find_top_success": lambda pid: -(pid % 40),
        "find_top_popular": lambda pid: pid % 9,
    }
    assert "row_number() windowspecdefinition(band" in get_query_plan(result)
    assert [row.id for row in result.collect()] == sorted(
        range(1500), key=sort_keys[name]
    )[:1234]
