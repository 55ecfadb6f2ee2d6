"""Project rankings by funding ratio and by time to reach the goal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from pledgelake.functions.conditions import matching_labels, sql_date
from pledgelake.functions.money import ratio_sort_key
from pledgelake.operators.funding import (
    compute_daily_totals,
    days_until_goal,
    with_goal_progress,
    with_totals,
)
from pledgelake.operators.ordered import rank_rows, top_per_group
from pledgelake.policy import DEFAULT_PROJECT_TYPE, DEFAULT_RANKING_SIZE, DEFAULT_TODAY
from pledgelake.sources.tables import Data, open_tables


def find_top_success(
    spark: SparkSession,
    data: Data,
    *,
    n: int | None = DEFAULT_RANKING_SIZE,
    today: date = DEFAULT_TODAY,
    ptype: str = DEFAULT_PROJECT_TYPE,
) -> DataFrame:
    """Return the top `n` closed projects of a type by ratio of amount raised to goal.

    Projects must have a pledge but need not be funded. Ties are broken by later deadline, then
    lower id. `n=None` ranks all projects; a negative `n` raises ValueError.
    """
    tables = open_tables(spark, data)
    closed = tables.projects.where(col("ptype") == ptype).where(
        f"deadline <= {sql_date(today)}"
    )
    funding_ratios = with_totals(closed, tables.totals).selectExpr(
        "*", f"{ratio_sort_key('total', 'goal')} AS ratio"
    )
    return rank_rows(
        funding_ratios, [desc("ratio"), desc("deadline"), asc("id")], n
    ).selectExpr("position", "id", "name", "email", "total AS amount")


def find_top_popular(
    spark: SparkSession,
    data: Data,
    *,
    n: int | None = DEFAULT_RANKING_SIZE,
    today: date = DEFAULT_TODAY,
    ptype: str = DEFAULT_PROJECT_TYPE,
) -> DataFrame:
    """Return the `n` projects of a type, created before `today`, that reached their goal fastest.

    Open projects are included. Ties are broken by lower id. `n=None` ranks all projects; a
    negative `n` raises ValueError.
    """
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    launched = tables.projects.where(col("ptype") == ptype).where(f"created < {as_of}")
    time_to_goal = (
        with_goal_progress(
            launched, compute_daily_totals(tables.backs.where(f"backing <= {as_of}"))
        )
        .where("reached IS NOT NULL")
        .selectExpr("id", "name", "email", f"{days_until_goal(today)} AS days")
    )
    return rank_rows(time_to_goal, [asc("days"), asc("id")], n).selectExpr(
        "position", "id", "name", "email", "days"
    )


def type_leaderboards(
    spark: SparkSession,
    data: Data,
    *,
    n: int = DEFAULT_RANKING_SIZE,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Compute the `success` and `popular` leaderboards for every project type in one pass."""
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    projects = tables.projects.selectExpr("id", "ptype", "created", "deadline", "goal")
    boards_expr = matching_labels(
        {
            "success": f"deadline <= {as_of}",
            "popular": f"created < {as_of} AND reached <= {as_of}",
        }
    )
    entries = with_goal_progress(
        projects, compute_daily_totals(tables.backs)
    ).selectExpr(
        "*",
        f"{days_until_goal(today)} AS days",
        f"{ratio_sort_key('total', 'goal')} AS ratio",
        f"explode({boards_expr}) AS board",
    )
    order_by = (
        "if(board = 'success', struct(ratio, deadline), NULL) DESC,"
        " if(board = 'popular', days, NULL), id"
    )
    return top_per_group(entries, ["ptype", "board"], order_by, n).selectExpr(
        "ptype", "board", "position", "id", "total AS amount", "days"
    )
