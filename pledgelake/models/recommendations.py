"""Recommend open projects to repeat backers.

Projects are grouped into categories (the `shelf` column): one per type, one per creator, and a
global one. A backer's score for a project is its *appeal*, the expected remaining pledges, times
the backer's highest *lift* among its categories: their affinity for a category relative to the
population.

The ranking within a category is the same for every backer, so a backer's top `n` are among the
top `n` projects they haven't backed in each of their categories. Using only those candidates
gives the exact result without a cross join of backers and projects.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from pledgelake.functions.conditions import sql_date
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize
from pledgelake.operators.ordered import with_row_number, top_per_group
from pledgelake.sources.tables import Data, open_tables

_CATEGORY_STACK_EXPR = (
    "stack(3, 'all', 0L, 'type', xxhash64(ptype), 'creator', xxhash64(creator))"
)


def recommend_projects(
    spark: SparkSession,
    data: Data,
    *,
    cutoff: date = date(2025, 2, 1),
    n: int = 10,
    min_pledges: int = 3,
) -> DataFrame:
    """Recommend `n` projects open at `cutoff` to backers with at least `min_pledges` before it."""
    tables = open_tables(spark, data)
    cutoff_sql = sql_date(cutoff)
    history = tables.backs.where(f"backing < {cutoff_sql}").selectExpr("email", "id")
    projects = tables.projects.selectExpr(
        "id",
        "ptype",
        "email AS creator",
        f"created < {cutoff_sql} AND deadline >= {cutoff_sql} AS is_open",
        f"(datediff(deadline, {cutoff_sql}) + 1) / (abs(datediff({cutoff_sql}, created)) + 1) AS time_left",
    )
    open_projects = (
        projects.where("is_open")
        .join(history.groupBy("id").count(), "id", "left")
        .selectExpr(
            "id",
            "(coalesce(count, 0) + 1) * sqrt(time_left) AS appeal",
            f"{_CATEGORY_STACK_EXPR} AS (kind, shelf)",
        )
    )
    category_order = [col("kind"), col("shelf"), desc("appeal"), col("id")]
    ranked = with_row_number(open_projects, category_order, "slot")
    scores = (
        _select_candidates(_compute_lifts(history, projects, min_pledges), ranked, n)
        .groupBy("email", "id")
        .agg(expr("max(score) AS score"))
        .join(history, ["email", "id"], "left_anti")
    )
    return top_per_group(scores, ["email"], "score DESC, id", n).selectExpr(
        "email", "position", "id", "score"
    )


def _select_candidates(lifts: DataFrame, ranked: DataFrame, n: int) -> DataFrame:
    """Return the `id` and `score` of the projects that could be in each backer's top `n`.

    A category with `n` projects the backer hasn't backed gives a score threshold (`bar`), which
    is used to prune candidates from their other categories.
    """
    category_bounds = ranked.groupBy("kind", "shelf").agg(
        expr("min(slot) AS first_slot"),
        expr("max(slot) AS last_slot"),
        expr("max(appeal) AS top_appeal"),
    )
    backer_categories = materialize(
        lookup(lifts, category_bounds, ["kind", "shelf"]).selectExpr(
            "*", f"first_slot + backed + {n - 1:d} AS enough"
        )
    )
    large_categories = backer_categories.where("enough <= last_slot")
    thresholds = (
        lookup(
            large_categories, ranked.selectExpr("slot AS enough", "appeal"), "enough"
        )
        .groupBy("email")
        .agg(expr("max(lift * appeal) AS bar"))
    )
    candidates = (
        lookup(backer_categories, thresholds, "email", "left")
        .fillna(0, ["bar"])
        .where("lift * top_appeal >= bar")
        .selectExpr(
            "*", "explode(sequence(first_slot, least(last_slot, enough))) AS slot"
        )
    )
    scored = lookup(candidates, ranked.selectExpr("slot", "id", "appeal"), "slot")
    return scored.selectExpr("email", "id", "bar", "lift * appeal AS score").where(
        "score >= bar"
    )


def _compute_lifts(
    history: DataFrame, projects: DataFrame, min_pledges: int
) -> DataFrame:
    """Compute `lift` and the number of open projects `backed` per repeat backer and used category.

    The weight given to a short pledge history is estimated per kind of category, as the `loyalty`
    of a Dirichlet-multinomial model: how much more often than by chance two pledges by the same
    backer fall in the same category.
    """
    repeat_backers = (
        history.groupBy("email")
        .agg(expr("count(*) AS basket"))
        .where(f"basket >= {min_pledges:d}")
    )
    backer_counts = materialize(
        lookup(lookup(history, projects, "id", "left"), repeat_backers, "email")
        .selectExpr(
            "email", "basket", "is_open", f"{_CATEGORY_STACK_EXPR} AS (kind, shelf)"
        )
        .groupBy("email", "basket", "kind", "shelf")
        .agg(expr("count(*) AS pledges"), expr("count_if(is_open) AS backed"))
    )
    category_stats = backer_counts.groupBy("kind", "shelf").agg(
        expr("double(sum(pledges)) AS crowd"),
        expr("sum(double(pledges) * (pledges - 1)) AS same_shelf"),
        expr("sum(double(pledges) * (basket - 1)) AS any_shelf"),
    )
    excess = "try_divide(sum(same_shelf), sum(any_shelf)) - sum(crowd * crowd) / pow(sum(crowd), 2)"
    kind_stats = category_stats.groupBy("kind").agg(
        expr("sum(crowd) AS everyone"), expr(f"greatest({excess}, 0.001D) AS loyalty")
    )
    weights = lookup(category_stats, kind_stats, "kind").selectExpr(
        "kind", "shelf", "loyalty / (1 - loyalty) * everyone / crowd AS weight"
    )
    return lookup(backer_counts, weights, ["kind", "shelf"]).selectExpr(
        "email", "kind", "shelf", "backed", "1 + weight * pledges AS lift"
    )
