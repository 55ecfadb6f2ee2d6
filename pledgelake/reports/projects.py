"""Project reports over time: update activity, creator history and concurrently open projects.

Rows are aggregated by calendar day before any window function runs, so window partitions have at
most one row per day, regardless of skew by project, creator or type. The only exception is a
window over pledges partitioned by backer and creator.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import sql_date
from pledgelake.functions.money import total_or_zero
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.partitions import join_in_parts, lookup_in_parts, parts_for
from pledgelake.policy import DEFAULT_TODAY, REFUND_PERIOD_DAYS
from pledgelake.sources.tables import Data, open_tables

_EARLIER_DAYS = "ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def silent_projects(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY, max_gap: int = 30
) -> DataFrame:
    """Find funded, closed projects that went more than `max_gap` days without an update.

    Updates are expected from launch until the refund period ends. `gap_start` is the start of the
    longest gap in that interval, `posts` counts the updates in the interval, and `requests`
    counts refund requests as of `today`.
    """
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    pledge_totals = tables.backs.groupBy("id").agg(
        expr("sum(amount) AS total"), expr(f"count_if(request <= {as_of}) AS requests")
    )
    funded_projects = (
        tables.projects.join(pledge_totals, "id")
        .where(f"deadline < {as_of} AND total >= goal")
        .selectExpr(
            "id",
            "requests",
            "created",
            f"least({as_of}, date_add(deadline, {REFUND_PERIOD_DAYS})) AS until",
        )
    )
    daily_posts = tables.updates.groupBy(
        expr("id AS project"), expr("CAST(posted AS date) AS day")
    ).agg(expr("count(*) AS posts"))
    join_condition = expr("id = project AND day >= created AND day <= until")
    gap_boundaries = (
        funded_projects.join(daily_posts, join_condition, "left")
        .groupBy(*funded_projects.columns)
        .agg(
            expr("array_sort(array(created, until) || collect_list(day)) AS marks"),
            expr("coalesce(sum(posts), 0) AS posts"),
        )
    )
    return (
        gap_boundaries.selectExpr(
            "*",
            "transform(marks, (mark, i) -> datediff(get(marks, i + 1), mark)) AS gaps",
        )
        .selectExpr(
            "id",
            "array_max(gaps) AS longest_gap",
            "element_at(marks, CAST(array_position(gaps, array_max(gaps)) AS int)) AS gap_start",
            "posts",
            "requests",
        )
        .where(f"longest_gap > {max_gap:d}")
    )


def pledges_after_updates(spark: SparkSession, data: Data) -> DataFrame:
    """Attribute each pledge and refund request to the project's latest update before that day."""
    tables = open_tables(spark, data)
    events = union_all(
        [
            tables.backs.selectExpr("id", "backing AS day", "amount"),
            tables.backs.where("request IS NOT NULL").selectExpr(
                "id", "request AS day", "request"
            ),
            tables.updates.selectExpr("id", "CAST(posted AS date) AS day", "posted"),
        ]
    )
    per_day = events.groupBy("id", "day").agg(
        expr("count(amount) AS pledges"),
        expr("sum(amount) AS total"),
        expr("count(request) AS requests"),
        expr("max(posted) AS last_post"),
    )
    per_update = (
        per_day.selectExpr(
            "*", f"max(last_post) OVER (PARTITION BY id {_EARLIER_DAYS}) AS posted"
        )
        .where("posted IS NOT NULL")
        .groupBy("id", "posted")
        .agg(
            *(expr(f"sum({col}) AS {col}") for col in ("pledges", "total", "requests"))
        )
    )
    return (
        tables.keys_of("updates")
        .join(per_update, ["id", "posted"], "left")
        .selectExpr(
            "id",
            "posted",
            "coalesce(pledges, 0) AS pledges",
            f"{total_or_zero('total')} AS total",
            "coalesce(requests, 0) AS requests",
        )
    )


def creator_track_record(spark: SparkSession, data: Data) -> DataFrame:
    """Return each project's creator history as of launch and its number of returning backers.

    `earlier_projects` counts the creator's projects that closed before this one was created, and
    `earlier_funded` counts those that met their goal. `returning_backers` counts backers who
    pledged to another of the creator's projects on an earlier day.
    """
    tables = open_tables(spark, data)
    backs = tables.backs.select("email", "id", "backing")
    pledge_partitions = parts_for(backs)
    project_partitions = parts_for(tables.projects, weight=2)
    creators = tables.projects.selectExpr("id", "email AS creator")
    # A backer pledges once per project, so a later pledge to the same creator is repeat backing.
    returning_counts = (
        lookup_in_parts(backs, creators, "id", pledge_partitions)
        .where("email IS NOT NULL AND creator IS NOT NULL")
        .repartition(pledge_partitions, "email", "creator")
        .selectExpr("*", "min(backing) OVER (PARTITION BY email, creator) AS first_day")
        .where("backing > first_day")
        .groupBy("id")
        .agg(expr("count(*) AS returning_backers"))
    )
    pledge_totals = tables.backs.groupBy("id").agg(
        expr("count(*) AS backers"), expr("sum(amount) AS total")
    )
    projects = join_in_parts(
        tables.projects, pledge_totals, ["id"], project_partitions, "left"
    )
    prior_days_window = f"OVER (PARTITION BY email {_EARLIER_DAYS})"
    creator_history = (
        projects.selectExpr(
            "*", "stack(2, created, false, deadline, true) AS (day, closes)"
        )
        .groupBy("email", "day")
        .agg(
            expr("count_if(closes) AS closed"),
            expr("count_if(closes AND total >= goal) AS funded"),
        )
        .repartition(project_partitions, "email")
        .selectExpr(
            "email",
            "day AS created",
            f"sum(closed) {prior_days_window} AS earlier_projects",
            f"sum(funded) {prior_days_window} AS earlier_funded",
        )
    )
    count_cols = ("earlier_projects", "earlier_funded", "backers", "returning_backers")
    projects = join_in_parts(
        projects, returning_counts, ["id"], project_partitions, "left"
    )
    return lookup(projects, creator_history, ["email", "created"]).selectExpr(
        "id", "email", *(f"coalesce({col}, 0) AS {col}" for col in count_cols)
    )


def open_projects_by_day(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the number of open projects and the sum of their goals by type and day.

    Each project emits three events instead of a row per open day: launch, deadline and the day
    after. Running sums over the events are forward-filled until the type's next event.
    """
    events = open_tables(spark, data).projects.selectExpr(
        "ptype",
        "goal",
        "stack(3, created, 1, deadline, 0, date_add(deadline, 1), -1) AS (since, change)",
    )
    type_window = "OVER (PARTITION BY ptype ORDER BY since)"
    return (
        events.where(f"since <= {sql_date(today)}")
        .groupBy("ptype", "since")
        .agg(
            expr("sum(change) AS change"),
            expr("sum(change * goal) AS goal_change"),
            expr("count_if(change = 1) AS launched"),
            expr("count_if(change = 0) AS closing"),
        )
        .selectExpr(
            "*",
            f"sum(change) {type_window} AS open_projects",
            f"sum(goal_change) {type_window} AS open_goal",
            f"coalesce(date_sub(lead(since) {type_window}, 1), {sql_date(today)}) AS until",
        )
        .where("open_projects > 0")
        .selectExpr("*", "explode(sequence(since, until)) AS day")
        .selectExpr(
            "ptype",
            "day",
            "open_projects",
            f"{total_or_zero('open_goal')} AS open_goal",
            "if(day = since, launched, 0) AS launched",
            "if(day = since, closing, 0) AS closing",
        )
    )
