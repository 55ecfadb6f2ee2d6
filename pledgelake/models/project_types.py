"""Predict a new project's type from its name so it can be routed to the right employee."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from pledgelake.functions.conditions import sql_date
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.ordered import top_per_group
from pledgelake.policy import DEFAULT_TRAINING_END
from pledgelake.sources.tables import Data, open_tables

# The distinct words in a name, plus an empty-string sentinel added to every name.
_WORDS = r"array_union(regexp_extract_all(lower(name), r'[\p{L}\p{M}\p{N}\p{So}]+', 0), array(''))"

# Log odds are stored as fixed-point millionths, so sums don't depend on aggregation order.
_SCALE = 1_000_000


def suggest_project_type(
    spark: SparkSession,
    data: Data,
    *,
    train_until: date = DEFAULT_TRAINING_END,
    smoothing: float = 4.0,
) -> DataFrame:
    """Predict a `suggested` type with naive Bayes for projects created on or after `train_until`.

    Each word's type distribution is smoothed towards the prior with `smoothing` pseudo-counts.
    Unseen (word, type) pairs then have zero weight, so the model is a sparse table of weights
    that is joined rather than held in memory. Names with no known words fall back to the most
    common type. `suggested` is null only if there are no training projects.
    """
    projects = open_tables(spark, data).projects
    cutoff = sql_date(train_until)
    counts = materialize(
        projects.where(f"created < {cutoff}")
        .selectExpr("ptype AS suggested", f"explode({_WORDS}) AS word")
        .groupBy("word", "suggested")
        .count()
    )
    priors = counts.where("word = ''").selectExpr(
        "suggested", "count / sum(count) OVER (PARTITION BY word) AS prior"
    )
    fallback = priors.orderBy(desc("prior"), "suggested").limit(1)
    weights = union_all(
        [
            lookup(counts.where("word <> ''"), priors, "suggested"),
            fallback.selectExpr("*", "'' AS word", "0L AS count"),
        ]
    ).selectExpr(
        "word",
        "suggested",
        f"bigint({_SCALE} * ln(prior)) AS base",
        f"bigint({_SCALE} * ln(1 + count / ({smoothing!r} * prior))) AS weight",
    )
    words = projects.where(f"created >= {cutoff}").selectExpr(
        "id", "ptype", f"explode({_WORDS}) AS word"
    )
    scores = (
        lookup(words, weights, "word", "left")
        .groupBy("id", "ptype", "suggested")
        .agg(expr("max(base) + sum(weight) AS score"))
    )
    return top_per_group(scores, ["id"], "score DESC, suggested", 1).selectExpr(
        "id", "ptype", "suggested"
    )
