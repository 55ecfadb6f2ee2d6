"""Refund reports: pledge status, creator payouts, request backlog and employee workload."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import is_late_request, sql_date
from pledgelake.functions.money import total_or_zero
from pledgelake.operators.funding import with_totals
from pledgelake.operators.joins import lookup, union_all
from pledgelake.policy import DEFAULT_TODAY
from pledgelake.sources.tables import Data, Tables, open_tables


def pledge_status(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the status of every pledge made by `today`, ignoring later requests and decisions."""
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    projects = with_totals(tables.projects, tables.totals).selectExpr(
        "id", "deadline", "funded"
    )
    pledges = _join_refund_decisions(tables, today).where(f"backing <= {as_of}")
    status_expr = f"""
        CASE WHEN deadline IS NULL THEN 'no_project'
             WHEN accepted THEN 'refunded'
             WHEN NOT accepted THEN 'refund_rejected'
             WHEN request <= {as_of} THEN 'refund_pending'
             WHEN deadline >= {as_of} THEN 'open'
             WHEN funded THEN 'collected'
             ELSE 'unfunded' END"""
    return lookup(pledges, projects, "id", "left").selectExpr(
        "email", "id", "amount", f"{status_expr} AS status"
    )


def project_settlement(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute the creator payout for each closed project.

    `held` is the amount withheld for on-time refund requests awaiting a decision. A project is
    `settled` once its payout can no longer change.
    """
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    # Pre-aggregate pending refunds by request date before joining to check the deadline.
    pledge_totals = (
        _join_refund_decisions(tables, today)
        .groupBy(
            "id",
            expr(
                f"if(accepted IS NULL AND request <= {as_of}, request, NULL) AS claim"
            ),
        )
        .agg(
            expr("sum(amount) AS gross"),
            expr("sum(if(accepted, amount, 0)) AS refunded"),
        )
    )
    held_expr = f"sum(gross) FILTER (WHERE NOT {is_late_request('claim')})"
    return (
        tables.projects.where(f"deadline < {as_of}")
        .join(pledge_totals, "id", "left")
        .groupBy("id", "email", "deadline", "goal")
        .agg(
            expr(f"{total_or_zero('sum(gross)')} AS gross"),
            expr(f"{total_or_zero('sum(refunded)')} AS refunded"),
            expr(f"{total_or_zero(held_expr)} AS held"),
        )
        .selectExpr(
            "id",
            "email",
            "gross",
            "gross >= goal AS funded",
            "refunded",
            "held",
            f"{total_or_zero('if(gross >= goal, gross - refunded - held, 0)')} AS payout",
            f"gross < goal OR ({is_late_request(as_of)} AND held = 0) AS settled",
        )
    )


def refund_backlog(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Summarize pending refund requests by project type and age, with the responsible employee.

    `late` counts requests that are due for automatic rejection.
    """
    tables = open_tables(spark, data)
    as_of = sql_date(today)
    pending_requests = tables.backs.where(f"request <= {as_of}").join(
        tables.refunds.selectExpr("email", "pid AS id"), ["email", "id"], "left_anti"
    )
    age = f"datediff({as_of}, request)"
    age_band = f"CASE WHEN {age} <= 30 THEN '0-30' WHEN {age} <= 90 THEN '31-90' ELSE '91+' END"
    return (
        lookup(
            pending_requests,
            tables.projects.selectExpr("id", "ptype", "deadline"),
            "id",
        )
        .groupBy("ptype", expr(f"{age_band} AS age_band"))
        .agg(
            expr("count(*) AS requests"),
            expr("sum(amount) AS amount"),
            expr("min(request) AS oldest"),
            expr(f"count_if({is_late_request()}) AS late"),
        )
        .join(
            tables.project_types.selectExpr("name AS ptype", "id AS eid"),
            "ptype",
            "left",
        )
        .selectExpr("ptype", "age_band", "eid", "requests", "amount", "oldest", "late")
    )


def employee_workload(spark: SparkSession, data: Data) -> DataFrame:
    """Count each employee's verifications, supervised types and projects, and refund decisions.

    `median_wait` is the exact median number of days from request to decision. It is computed from
    a histogram of wait times to avoid shuffling all of an employee's decisions to a single task.
    """
    tables = open_tables(spark, data)
    per_type = tables.projects.groupBy(expr("ptype AS name")).agg(
        expr("count(*) AS projects")
    )
    requests = tables.backs.where("request IS NOT NULL").selectExpr(
        "email", "id AS pid", "request"
    )
    wait_histogram = (
        tables.refunds.join(requests, ["email", "pid"], "left")
        .groupBy(expr("eid AS id"), expr("datediff(decided, request) AS wait"))
        .agg(expr("count(*) AS decisions"), expr("count_if(accepted) AS approvals"))
    )
    partial_counts = union_all(
        [
            tables.verifies.groupBy("id").agg(expr("count(*) AS verifications")),
            tables.project_types.join(per_type, "name", "left").selectExpr(
                "id", "1L AS types", "projects"
            ),
            wait_histogram,
        ]
    )
    count_cols = ["verifications", "types", "projects", "decisions", "approvals"]
    workload = partial_counts.groupBy("id").agg(
        *(expr(f"sum({col}) AS {col}") for col in count_cols),
        expr("percentile(wait, 0.5, decisions) AS median_wait"),
    )
    return (
        tables.keys_of("employees").join(workload, "id", "left").fillna(0, count_cols)
    )


def _join_refund_decisions(tables: Tables, today: date) -> DataFrame:
    """Left-join pledges to refund decisions as of `today`; `accepted` is null if there is none."""
    decisions = tables.refunds.where(f"decided <= {sql_date(today)}")
    return tables.backs.join(
        decisions.selectExpr("email", "pid AS id", "accepted"), ["email", "id"], "left"
    )
