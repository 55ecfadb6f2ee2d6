"""Test the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import pytest

from pledgelake.jobs import JOBS
from tests.support import get_query_plan

READ_ONLY = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("reports", "audits")
]


@pytest.mark.parametrize("job", READ_ONLY)
def test_read_only_jobs_need_no_broadcast_cross_join_or_python_udf(
    spark, sample, set_conf, job
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(JOBS[job](spark, sample("sf0.001")))
    for operator in ("Cartesian", "Broadcast", "EvalPython", "InPandas"):
        assert operator not in plan


def test_ranking_uses_column_pruning_predicate_pushdown_and_top_n(spark, sample):
    plan = get_query_plan(JOBS["find_top_success"](spark, sample("sf0.001")))
    assert "ReadSchema: struct<id:bigint,amount:decimal(18,2)>" in plan
    assert "EqualTo(ptype,Tabletop)" in plan
    assert "TakeOrderedAndProject" in plan


def test_leaderboards_apply_window_group_limit_before_shuffle(spark, sample):
    plan = get_query_plan(JOBS["type_leaderboards"](spark, sample("sf0.001")))
    assert "row_number(), 7, Partial" in plan
