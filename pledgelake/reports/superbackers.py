"""Superbackers: verified backers with significant support for recently funded projects.

A *broad* backer supported many such projects across several types. A *high-value* backer pledged
a large total to them and has no recent refund request or decision on any project; future-dated
refund activity counts as recent. `SuperbackerPolicy` defines the thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import sql_date
from pledgelake.operators.funding import filter_funded
from pledgelake.operators.joins import lookup
from pledgelake.policy import DEFAULT_TODAY, SUPERBACKER_POLICY, SuperbackerPolicy
from pledgelake.sources.tables import Data, Tables, open_tables


def verified_backers(
    spark: SparkSession, data: Data, *, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return backers whose identity was verified on or before `today`."""
    return _get_verified_backers(open_tables(spark, data), today).selectExpr(
        "email", "country", "verified"
    )


def broad_backers(
    spark: SparkSession,
    data: Data,
    *,
    today: date = DEFAULT_TODAY,
    policy: SuperbackerPolicy = SUPERBACKER_POLICY,
) -> DataFrame:
    """Return broad backers with their counts of recently funded projects and distinct types."""
    criteria_df = _evaluate_pledge_criteria(open_tables(spark, data), [today], policy)
    return criteria_df.where("broad").selectExpr("email", "projects", "types")


def high_value_backers(
    spark: SparkSession,
    data: Data,
    *,
    today: date = DEFAULT_TODAY,
    policy: SuperbackerPolicy = SUPERBACKER_POLICY,
) -> DataFrame:
    """Return high-value backers with their total pledged to recently funded projects."""
    status_df = _get_superbacker_status(open_tables(spark, data), [today], policy)
    return status_df.where("high_value").selectExpr("email", "total")


def find_superbackers(
    spark: SparkSession,
    data: Data,
    *,
    today: date = DEFAULT_TODAY,
    policy: SuperbackerPolicy = SUPERBACKER_POLICY,
) -> DataFrame:
    """Return the email and name of every broad or high-value backer, ordered by email."""
    tables = open_tables(spark, data)
    superbackers_df = _get_superbacker_status(tables, [today], policy).join(
        tables.users, "email"
    )
    return superbackers_df.selectExpr("email", "name").orderBy("email")


def superbacker_history(
    spark: SparkSession,
    data: Data,
    *,
    today: date = DEFAULT_TODAY,
    months: int = 18,
    policy: SuperbackerPolicy = SUPERBACKER_POLICY,
) -> DataFrame:
    """Return the superbackers as of the first day of each of the last `months` months.

    All months are computed in one pass over the pledges. `streak` counts the consecutive months,
    up to `as_of`, in which the backer qualified.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, got {months}")
    tables = open_tables(spark, data)
    current_month = today.year * 12 + today.month - 1
    month_starts = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(current_month, current_month - months, -1)
    ]
    superbackers_df = _get_superbacker_status(tables, month_starts, policy).join(
        tables.users, "email", "left_semi"
    )
    backer_window = "OVER (PARTITION BY email ORDER BY as_of)"
    return superbackers_df.selectExpr(
        "*",
        f"if(lag(as_of) {backer_window} = add_months(as_of, -1), NULL, as_of) AS entered",
    ).selectExpr(
        "as_of",
        "email",
        "broad",
        "high_value",
        f"CAST(months_between(as_of, max(entered) {backer_window}) AS int) + 1 AS streak",
    )


def _get_verified_backers(tables: Tables, as_of: date) -> DataFrame:
    return tables.backers.join(
        tables.verifies.where(f"verified <= {sql_date(as_of)}"), "email"
    )


def _evaluate_pledge_criteria(
    tables: Tables, as_of_dates: Sequence[date], policy: SuperbackerPolicy
) -> DataFrame:
    """Return verified backers who meet the `broad` or `generous` criteria on each `as_of` date."""
    lookback_days = policy.recent_days
    closed_projects_df = tables.projects.where(
        f"deadline >= date_sub({sql_date(min(as_of_dates))}, {lookback_days:d})"
        f" AND deadline < {sql_date(max(as_of_dates))}"
    )
    matching_dates_expr = (
        f"filter(array({', '.join(map(sql_date, as_of_dates))}),"
        f" day -> deadline < day AND datediff(day, deadline) <= {lookback_days:d})"
    )
    funded_projects_df = filter_funded(closed_projects_df, tables.totals).selectExpr(
        "id", "ptype", f"explode({matching_dates_expr}) AS as_of"
    )
    return (
        lookup(tables.backs, funded_projects_df, "id")
        .groupBy("email", "as_of")
        .agg(
            expr("count(*) AS projects"),
            expr("count(DISTINCT ptype) AS types"),
            expr("sum(amount) AS total"),
        )
        .selectExpr(
            "*",
            f"projects >= {policy.min_projects:d} AND types >= {policy.min_types:d} AS broad",
            f"total >= {policy.min_total:f} AS generous",
        )
        .where("broad OR generous")
        .join(_get_verified_backers(tables, max(as_of_dates)), "email")
        .where("verified <= as_of")
    )


def _get_superbacker_status(
    tables: Tables, as_of_dates: Sequence[date], policy: SuperbackerPolicy
) -> DataFrame:
    """Return verified backers who qualify as `broad` or `high_value` on each `as_of` date."""
    refund_dates_df = tables.backs.selectExpr("email", "request AS day").unionByName(
        tables.refunds.selectExpr("email", "decided AS day")
    )
    latest_refunds_df = (
        refund_dates_df.where(
            f"day >= date_sub({sql_date(min(as_of_dates))}, {policy.recent_days:d})"
        )
        .groupBy("email")
        .agg(expr("max(day) AS last_refund"))
    )
    has_recent_refund = f"last_refund >= date_sub(as_of, {policy.recent_days:d})"
    return (
        _evaluate_pledge_criteria(tables, as_of_dates, policy)
        .join(latest_refunds_df, "email", "left")
        .selectExpr(
            "*", f"generous AND ({has_recent_refund}) IS NOT TRUE AS high_value"
        )
        .where("broad OR high_value")
    )
