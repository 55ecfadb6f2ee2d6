"""Project funding reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import sql_date
from pledgelake.functions.money import total_or_zero
from pledgelake.operators.funding import (
    compute_daily_totals,
    days_until_goal,
    with_goal_progress,
    with_totals,
)
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.ordered import (
    MONEY_BOUNDARIES,
    RunningAggregate,
    with_running_aggregates,
)
from pledgelake.policy import DEFAULT_TODAY, SUPERBACKER_POLICY
from pledgelake.sources.tables import Data, open_tables


def project_funding(spark: SparkSession, data: Data) -> DataFrame:
    """Return the total and funded status of every project with at least one pledge."""
    tables = open_tables(spark, data)
    return with_totals(tables.projects, tables.totals).selectExpr(
        "id", "ptype", "deadline", "goal", "total", "funded"
    )


def recent_successes(
    spark: SparkSession,
    data: Data,
    *,
    today: date = DEFAULT_TODAY,
    days: int = SUPERBACKER_POLICY.recent_days,
) -> DataFrame:
    """Return funded projects whose deadline is 1 to `days` days before `today`."""
    as_of = sql_date(today)
    return (
        project_funding(spark, data)
        .where(
            f"funded AND deadline < {as_of} AND deadline >= date_sub({as_of}, {days:d})"
        )
        .selectExpr("id", "ptype", "deadline", "total")
    )


def days_to_goal(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the date each project reached its goal and the days it took, as of `today`.

    Both are null if the goal wasn't reached. `days` is negative if the pledges predate the project.
    """
    tables = open_tables(spark, data)
    projects = tables.projects.selectExpr("id", "created", "goal")
    daily_totals = compute_daily_totals(
        tables.backs.where(f"backing <= {sql_date(today)}")
    )
    return with_goal_progress(projects, daily_totals, "left").selectExpr(
        "id", "reached", f"{days_until_goal(today)} AS days"
    )


def funding_curve(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return each project's funding progress for every open day, including days without pledges.

    Pledges dated before the project's creation count towards its running total from the start.
    """
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    projects = tables.projects.selectExpr("*", f"least(deadline, {as_of}) AS last_day")
    pledges = tables.backs.where(f"backing <= {as_of}").selectExpr(
        "id", "backing", "amount"
    )
    # Shuffle only pledge dates and each project's creation date, then forward-fill the gaps.
    daily_totals = compute_daily_totals(
        union_all([pledges, projects.selectExpr("id", "created AS backing")])
    )
    project_window = "OVER (PARTITION BY id ORDER BY day)"
    return (
        daily_totals.join(projects, "id")
        .selectExpr(
            "*",
            f"{total_or_zero(f'sum(pledged) {project_window}')} AS running_total",
            f"least(last_day, date_sub(lead(day) {project_window}, 1)) AS until",
        )
        .where("day >= created AND day <= until")
        .withColumnRenamed("day", "since")
        .selectExpr("*", "explode(sequence(since, until)) AS day")
        .selectExpr(
            "id",
            "day",
            f"{total_or_zero('if(day = since, pledged, NULL)')} AS pledged",
            "running_total",
            "running_total >= goal AS funded",
        )
    )


def reward_tier_uptake(spark: SparkSession, data: Data) -> DataFrame:
    """Return pledge counts and totals for each reward.

    `tier` ranks a project's distinct minimum amounts in ascending order. `extra` is the amount
    paid above the minimum, and `could_upgrade` counts pledges that qualify for a higher tier.
    """
    tables = open_tables(spark, data)
    prices = with_running_aggregates(
        tables.rewards.selectExpr("id", "min_amt").distinct(),
        ["id"],
        ["min_amt"],
        {
            "cheaper": RunningAggregate("sum", "1L"),
            "next_price": RunningAggregate("min", "min_amt", later=True),
        },
        MONEY_BOUNDARIES,
    )
    tiers = lookup(tables.rewards, prices, ["id", "min_amt"])
    pledges_by_amount = tables.backs.groupBy("id", "name", "amount").agg(
        expr("count(*) AS pledges"), expr("sum(amount) AS total")
    )
    reward_totals = (
        lookup(pledges_by_amount, tiers, ["id", "name"])
        .groupBy("id", "name")
        .agg(
            expr("sum(pledges) AS pledges"),
            expr("sum(total) AS total"),
            expr("sum(pledges) FILTER (WHERE amount >= next_price) AS could_upgrade"),
        )
    )
    return tiers.join(reward_totals, ["id", "name"], "left").selectExpr(
        "id",
        "name",
        "CAST(coalesce(cheaper, 0) + 1 AS int) AS tier",
        "coalesce(pledges, 0) AS pledges",
        f"{total_or_zero('total')} AS total",
        f"{total_or_zero('total - pledges * min_amt')} AS extra",
        "coalesce(could_upgrade, 0) AS could_upgrade",
    )
