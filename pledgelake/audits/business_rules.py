"""Business rule audits for pending and stored pledges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import any_of, is_late_request, matching_labels
from pledgelake.functions.money import MONEY_TOTAL
from pledgelake.functions.verdicts import SKIPPED, Rule, with_verdict
from pledgelake.operators.funding import with_totals
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.ordered import (
    MONEY_BOUNDARIES,
    RunningAggregate,
    with_running_aggregates,
)
from pledgelake.sources.journal import pending, read_journal
from pledgelake.sources.tables import Data, open_tables
from pledgelake.writes.context import with_project_dates
from pledgelake.writes.rules import BELOW_MINIMUM

_WINDOW_VIOLATION_RULES = (
    Rule(SKIPPED, "no_project", "project_created IS NULL"),
    Rule(SKIPPED, "no_date", "backing IS NULL"),
    Rule(SKIPPED, "early", "backing < project_created"),
    Rule(SKIPPED, "late", "backing > project_deadline"),
)

_VIOLATION_CONDITIONS = {
    "minimum": "amount < min_amt",
    "window": "backing < created OR backing > deadline",
    "request_early": "request <= deadline",
    "request_unfunded": "request IS NOT NULL AND NOT funded",
    "decision_unrequested": "decided IS NOT NULL AND request IS NULL",
    "decision_early": "decided < request",
    "late_accepted": f"accepted AND {is_late_request()}",
}


def check_pledge_window(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Validate pending pledges against the project's funding window only.

    `days_off` is the number of days by which the pledge falls outside the window.
    """
    pledges = pending(
        read_journal(spark, data, journal), "add_pledge", ["id", "backing"]
    )
    df = with_project_dates(open_tables(spark, data), pledges).selectExpr(
        "*",
        "greatest(datediff(project_created, backing), datediff(backing, project_deadline)) AS miss",
    )
    return with_verdict(df, _WINDOW_VIOLATION_RULES, ["seq", "id", "miss"]).selectExpr(
        "seq", "id AS pid", "outcome", "reason", "if(miss < 0, 0, miss) AS days_off"
    )


def check_pledge_minimum(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Validate pending pledges against the reward's minimum amount only.

    `shortfall` is the amount below the minimum. `best_reward` is the project's most expensive
    tier that the pledge covers, with ties broken by ascending name.
    """
    rewards = open_tables(spark, data).rewards
    pledges = pending(
        read_journal(spark, data, journal), "add_pledge", ["name", "id", "amount"]
    )
    # Use a running aggregate over each project's distinct tier prices and pledge amounts to
    # avoid joining every pledge to all of its project's tiers.
    tiers = rewards.selectExpr("id", "min_amt AS amount", "name AS tier")
    prices = (
        union_all([tiers, pledges.selectExpr("id", "amount").dropna()])
        .groupBy("id", "amount")
        .agg(expr("min(tier) AS tier"))
    )
    previous_tier = RunningAggregate(
        "max", "if(tier IS NULL, NULL, struct(amount, tier))"
    )
    best_tiers = with_running_aggregates(
        prices, ["id"], ["amount"], {"cheaper": previous_tier}, MONEY_BOUNDARIES
    ).selectExpr("id", "amount", "coalesce(tier, cheaper.tier) AS best_reward")
    minimums = rewards.selectExpr("name", "id", "min_amt AS reward_min_amt")
    df = lookup(
        lookup(pledges, minimums, ["name", "id"], "left"),
        best_tiers,
        ["id", "amount"],
        "left",
    )
    shortfall = "if(amount < reward_min_amt, reward_min_amt - amount, NULL)"
    return with_verdict(df, [BELOW_MINIMUM], df.columns).selectExpr(
        "seq",
        "outcome",
        "reward_min_amt AS min_amt",
        f"CAST({shortfall} AS {MONEY_TOTAL}) AS shortfall",
        "best_reward",
    )


def stored_rule_breaches(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row per stored pledge and violated business rule, for known projects only.

    Each rule is enforced on only one type of write, so a later update to the project or pledge
    can leave rows that would no longer pass validation.
    """
    tables = open_tables(spark, data)
    projects = with_totals(tables.projects, tables.totals).selectExpr(
        "id", "created", "deadline", "funded"
    )
    decisions = tables.refunds.selectExpr("email", "pid AS id", "decided", "accepted")
    pledges = lookup(
        lookup(tables.backs, projects, "id"), tables.rewards, ["name", "id"], "left"
    )
    return (
        pledges.join(decisions, ["email", "id"], "left")
        .where(any_of(_VIOLATION_CONDITIONS.values()))
        .selectExpr(
            "email", "id", f"explode({matching_labels(_VIOLATION_CONDITIONS)}) AS rule"
        )
    )
