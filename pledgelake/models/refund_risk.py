"""Predict refund requests for pledges to funded projects."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import is_late_request, sql_date
from pledgelake.models.regression import fit_and_predict
from pledgelake.operators.funding import filter_funded
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize
from pledgelake.policy import REFUND_PERIOD_DAYS
from pledgelake.sources.tables import Data, Tables, open_tables

_REFUND_REQUESTED = f"((request > deadline AND NOT {is_late_request()}) IS TRUE)"
_FEATURES = (
    "ln(amount)",
    "coalesce(type_risk, 0)",
    "ln(1 + earlier_requests)",
    "(request <= deadline) IS TRUE",
    "ln(1 + posts)",
    "ln(1 + quiet_days)",
)


def predict_refund_requests(
    spark: SparkSession,
    data: Data,
    *,
    train_until: date = date(2024, 10, 1),
    score_from: date = date(2025, 1, 1),
    score_until: date = date(2025, 3, 1),
) -> DataFrame:
    """Predict each pledge's `probability` that a refund is `requested` within the refund period.

    The model is trained on funded projects that closed before `train_until`, and scores those that
    closed in [`score_from`, `score_until`). Features cover the amount, the project type's refund
    history, the backer's requests and the creator's updates, all as of the project's deadline.
    """
    if train_until + timedelta(days=REFUND_PERIOD_DAYS) > score_from:
        raise ValueError(
            "the refund period of the training projects must end before score_from"
        )
    tables = open_tables(spark, data)
    is_training = f"deadline < {sql_date(train_until)}"
    is_scoring = (
        f"deadline >= {sql_date(score_from)} AND deadline < {sql_date(score_until)}"
    )
    funded = filter_funded(
        tables.projects.where(f"{is_training} OR {is_scoring}"), tables.totals
    )
    projects = materialize(_with_update_features(tables, funded))
    type_risks = _compute_type_log_odds(tables.backs, projects.where(is_training))
    pledges = lookup(tables.backs, lookup(projects, type_risks, "ptype", "left"), "id")
    # The collected set is bounded by the number of dates, however many pledges a backer has.
    request_days = (
        tables.backs.where(f"request < {sql_date(score_until)}")
        .groupBy("email")
        .agg(expr("collect_set(request) AS request_days"))
    )
    prior_request_count = (
        "size(filter(coalesce(request_days, array()), day -> day <= deadline))"
    )
    examples = lookup(pledges, request_days, "email", "left").selectExpr(
        "*",
        f"{is_training} AS training",
        f"{_REFUND_REQUESTED} AS requested",
        f"{prior_request_count} AS earlier_requests",
    )
    output_cols = ["email", "id", "requested"]
    scored = fit_and_predict(examples, output_cols, "requested", _FEATURES, "binomial")
    return scored.withColumnRenamed("prediction", "probability")


def _compute_type_log_odds(backs: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute refund request log odds per type, relative to a 5% prior weighted as 100 pledges."""
    positives, negatives = (
        f"sum(if({condition}, count, 0))"
        for condition in (_REFUND_REQUESTED, f"NOT {_REFUND_REQUESTED}")
    )
    return (
        projects.join(backs.groupBy("id", "request").count(), "id")
        .groupBy("ptype")
        .agg(expr(f"ln(({positives} + 5) / ({negatives} + 95) * 19) AS type_risk"))
    )


def _with_update_features(tables: Tables, projects: DataFrame) -> DataFrame:
    """Add the update count (`posts`) and days since last activity (`quiet_days`) at the deadline."""
    daily_updates = tables.updates.groupBy(
        "id", expr("CAST(posted AS date) AS day")
    ).count()
    last_activity_date = "max(if(day <= deadline, greatest(day, created), created))"
    return (
        projects.join(daily_updates, "id", "left")
        .groupBy("id", "ptype", "deadline")
        .agg(
            expr("sum(if(day <= deadline, count, 0)) AS posts"),
            expr(f"datediff(deadline, {last_activity_date}) AS quiet_days"),
        )
    )
