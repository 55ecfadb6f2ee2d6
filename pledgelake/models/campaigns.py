"""Predict project outcomes from the first week of pledges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import sql_date
from pledgelake.functions.money import total_or_zero
from pledgelake.models.regression import fit_and_predict
from pledgelake.operators.funding import compute_daily_totals
from pledgelake.policy import DEFAULT_TODAY, DEFAULT_TRAINING_END
from pledgelake.sources.tables import Data, Tables, open_tables

EARLY_DAYS = 7

_OUTPUT_COLUMNS = ("id", "goal", "early_total", "total")
_FEATURES = (
    "ln(1 + early_total)",
    "ln(1 + early_pledges)",
    "ln(1 + pledges_after_launch)",
    "early_pledges = 0",
    "least(double(early_total) / double(goal), 1)",
    "ln(goal)",
    "ln(datediff(deadline, created))",
    "ln(1 + coalesce(tiers, 0))",
    "ln(1 + coalesce(cheapest_tier, 0))",
)


def predict_project_success(
    spark: SparkSession,
    data: Data,
    *,
    train_until: date = DEFAULT_TRAINING_END,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Predict the `probability` that a project will be `funded`, based on its first week."""
    projects = _build_first_week_examples(open_tables(spark, data), train_until, today)
    return fit_and_predict(
        projects, _OUTPUT_COLUMNS, "total >= goal", _FEATURES, "binomial"
    ).selectExpr(
        "id",
        "total >= goal AS funded",
        "if(early_total >= goal, 1D, prediction) AS probability",
    )


def forecast_final_total(
    spark: SparkSession,
    data: Data,
    *,
    train_until: date = DEFAULT_TRAINING_END,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Return a `forecast` of each project's final `total`, based on its first week.

    The regression target is the log growth factor over the first week's total, `early_total`.
    """
    projects = _build_first_week_examples(open_tables(spark, data), train_until, today)
    log_growth = "ln(1 + total) - ln(1 + early_total)"
    # e^64 exceeds any possible total; the cap only keeps extreme predictions finite.
    forecast = "greatest(double(early_total), (1 + early_total) * exp(least(prediction, 64)) - 1)"
    return fit_and_predict(
        projects, _OUTPUT_COLUMNS, log_growth, _FEATURES, "gaussian"
    ).selectExpr("id", "early_total", "total", f"{forecast} AS forecast")


def _build_first_week_examples(
    tables: Tables, train_until: date, today: date
) -> DataFrame:
    """Build first-week features and the final `total` for projects lasting at least two weeks.

    Projects that closed before `train_until` are flagged as `training`. The holdout set contains
    those created on or after that date and closed before `today`.
    """
    cutoff = sql_date(train_until)
    projects = tables.projects.where(
        f"datediff(deadline, created) >= {2 * EARLY_DAYS}"
        f" AND (deadline < {cutoff} OR created >= {cutoff} AND deadline < {sql_date(today)})"
    ).selectExpr(
        "id", "created", "deadline", "goal", f"deadline < {cutoff} AS training"
    )
    tiers = tables.rewards.groupBy("id").agg(
        expr("count(*) AS tiers"), expr("min(min_amt) AS cheapest_tier")
    )
    is_early = f"datediff(day, created) < {EARLY_DAYS}"
    is_after_launch = f"{is_early} AND datediff(day, created) >= 3"
    return (
        projects.join(compute_daily_totals(tables.backs), "id", "left")
        .groupBy(*projects.columns)
        .agg(
            expr(f"{total_or_zero('sum(pledged)')} AS total"),
            expr(f"{total_or_zero(f'sum(if({is_early}, pledged, 0))')} AS early_total"),
            expr(f"sum(if({is_early}, pledges, 0)) AS early_pledges"),
            expr(f"sum(if({is_after_launch}, pledges, 0)) AS pledges_after_launch"),
        )
        .join(tiers, "id", "left")
    )
