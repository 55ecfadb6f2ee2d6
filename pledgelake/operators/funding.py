"""Project funding totals and the dates on which goals were reached.

Pledges are always aggregated before the join to projects. With map-side partial aggregation, even
a project with a third of all pledges shuffles only one row per task and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import sql_date
from pledgelake.functions.money import MONEY_TOTAL


def with_totals(
    projects: DataFrame, totals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each project's `total` from `Tables.totals`, including refunded pledges, and `funded`.

    Projects without pledges are dropped, or kept with a null total if `how="left"`.
    """
    joined = projects.join(totals.select("id", "total"), "id", how)
    return joined.selectExpr("*", "(total >= goal) IS TRUE AS funded")


def filter_funded(projects: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the projects that met their goal.

    The semi-join tells Spark that the result is no larger than `projects`, so it can be broadcast
    in a later join without first shuffling the other side.
    """
    project_totals = totals.selectExpr("id AS project", "total")
    return projects.join(
        project_totals, expr("id = project AND total >= goal"), "left_semi"
    )


def compute_daily_totals(backs: DataFrame) -> DataFrame:
    """Aggregate the amount `pledged` and the number of `pledges` by project `id` and `day`."""
    return backs.groupBy("id", expr("backing AS day")).agg(
        expr("sum(amount) AS pledged"), expr("count(*) AS pledges")
    )


def with_goal_progress(
    projects: DataFrame, daily: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each project's `total`, `pledges` and the date it met its goal, from its daily totals.

    `reached` is the first day whose end-of-day running total met the goal, or null if none did,
    and `total_then` is that running total. Projects without pledges are dropped, unless `how` is
    "left". Each window partition holds at most one row per calendar day.
    """
    running_totals = projects.join(daily, "id", how).selectExpr(
        "*", "sum(pledged) OVER (PARTITION BY id ORDER BY day) AS running_total"
    )
    goal_met_filter = "FILTER (WHERE running_total >= goal)"
    return running_totals.groupBy(*projects.columns).agg(
        expr(f"min(day) {goal_met_filter} AS reached"),
        expr(
            f"CAST(min_by(running_total, day) {goal_met_filter} AS {MONEY_TOTAL}) AS total_then"
        ),
        expr(f"CAST(sum(pledged) AS {MONEY_TOTAL}) AS total"),
        expr("sum(pledges) AS pledges"),
    )


def days_until_goal(today: date) -> str:
    """Return SQL for the days a project took to reach its goal, or null if not met by `today`.

    Applies to the output of `with_goal_progress`.
    """
    return f"if(reached <= {sql_date(today)}, datediff(reached, created), NULL)"
