"""Backer reports: portfolios, pledge breakdowns and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.money import total_or_zero
from pledgelake.operators.funding import with_totals
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize
from pledgelake.operators.partitions import join_in_parts, lookup_in_parts, parts_for
from pledgelake.sources.tables import Data, open_tables


def backer_portfolio(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize each backer's pledges to known projects.

    `favourite_type` is the project type to which they pledged the most money.
    """
    tables = open_tables(spark, data)
    backs = tables.backs.select("email", "id", "backing", "amount")
    num_partitions = max(parts_for(backs), parts_for(tables.backers))
    projects = with_totals(tables.projects, tables.totals).selectExpr(
        "id", "ptype", "funded"
    )
    refunds = tables.refunds.where("accepted").selectExpr(
        "email", "pid AS id", "true AS paid_back"
    )
    pledges = lookup_in_parts(backs, materialize(projects), "id", num_partitions)
    # Both aggregations, the type ranking and the join with backers reuse one shuffle by email.
    per_type = (
        join_in_parts(pledges, refunds, ["email", "id"], num_partitions, "left")
        .repartition(num_partitions, "email")
        .groupBy("email", "ptype")
        .agg(
            expr("count(*) AS pledges"),
            expr("sum(amount) AS given"),
            expr("count_if(funded) AS funded_pledges"),
            expr("sum(amount) FILTER (WHERE paid_back) AS refunded"),
            expr("min(backing) AS first_backing"),
            expr("max(backing) AS last_backing"),
        )
    )
    type_rank_expr = "row_number() OVER (PARTITION BY email ORDER BY given DESC, ptype)"
    per_backer = (
        per_type.selectExpr("*", f"{type_rank_expr} AS liking")
        .groupBy("email")
        .agg(
            expr("sum(pledges) AS pledges"),
            expr("sum(given) AS total"),
            expr("sum(funded_pledges) AS funded_pledges"),
            expr("sum(refunded) AS refunded"),
            expr("min(first_backing) AS first_backing"),
            expr("max(last_backing) AS last_backing"),
            expr("min_by(ptype, liking) AS favourite_type"),
        )
    )
    backers = tables.backers.repartition(num_partitions, "email")
    return backers.join(per_backer, "email", "left").selectExpr(
        "email",
        "coalesce(pledges, 0) AS pledges",
        f"{total_or_zero('total')} AS total",
        "coalesce(funded_pledges, 0) AS funded_pledges",
        f"{total_or_zero('refunded')} AS refunded",
        "first_backing",
        "last_backing",
        "favourite_type",
    )


def pledge_cube(spark: SparkSession, data: Data) -> DataFrame:
    """Cube pledges by project type, backer country and month; a null dimension means "all".

    `cross_border` is the amount pledged to creators in another country. Flagging each backer's
    first row per type, per month, per both and overall turns exact distinct counts into sums.
    The cube can then run on a small pre-aggregated table instead of eight copies of every pledge.
    """
    tables = open_tables(spark, data)
    creator_countries = tables.creators.selectExpr(
        "email", "country AS creator_country"
    )
    projects = lookup(tables.projects, creator_countries, "email", "left").selectExpr(
        "id", "ptype", "creator_country"
    )
    # This aggregation bounds the rows per backer, so the join and the distinct backer count
    # can share one shuffle by email.
    activity = (
        lookup(tables.backs, projects, "id")
        .groupBy(
            "email",
            "ptype",
            expr("trunc(backing, 'month') AS month"),
            "creator_country",
        )
        .agg(expr("count(*) AS pledges"), expr("sum(amount) AS total"))
        .repartition("email")
        .join(tables.backers, "email")
    )
    windows = {
        "in_cell": "email, ptype, month ORDER BY pledges",
        "in_type": "email, ptype ORDER BY month",
        "in_all": "email ORDER BY ptype, month",
        "in_month": "email, month ORDER BY ptype",
    }
    pre_aggregated = (
        activity.selectExpr(
            "*",
            *(
                f"row_number() OVER (PARTITION BY {windows[col]}) AS {col}"
                for col in windows
            ),
        )
        .groupBy("ptype", "country", "month")
        .agg(
            expr("sum(pledges) AS pledges"),
            expr("sum(total) AS total"),
            expr(
                "sum(total) FILTER (WHERE creator_country <> country) AS cross_border"
            ),
            *(expr(f"count_if({col} = 1) AS {col}") for col in windows),
        )
    )
    backer_count_expr = """
        CASE WHEN grouping(ptype) = 0 AND grouping(month) = 0 THEN sum(in_cell)
             WHEN grouping(ptype) = 0 THEN sum(in_type)
             WHEN grouping(month) = 0 THEN sum(in_month)
             ELSE sum(in_all) END"""
    return pre_aggregated.cube("ptype", "country", "month").agg(
        expr("sum(pledges) AS pledges"),
        expr(f"{backer_count_expr} AS backers"),
        expr(f"{total_or_zero('sum(total)')} AS total"),
        expr(f"{total_or_zero('sum(cross_border)')} AS cross_border"),
    )


def backer_cohort_retention(spark: SparkSession, data: Data) -> DataFrame:
    """Compute monthly backer retention by `cohort`, the month of a backer's first pledge."""
    active_months = (
        open_tables(spark, data)
        .backs.groupBy("email", expr("trunc(backing, 'month') AS month"))
        .agg(expr("sum(amount) AS total"))
        .selectExpr("*", "min(month) OVER (PARTITION BY email) AS cohort")
    )
    return (
        active_months.groupBy(
            "cohort", expr("CAST(months_between(month, cohort) AS int) AS months_after")
        )
        .agg(
            expr("count(*) AS active"), expr(f"{total_or_zero('sum(total)')} AS total")
        )
        .selectExpr("*", "max(active) OVER (PARTITION BY cohort) AS cohort_size")
        .selectExpr("*", "active / cohort_size AS retention")
    )
