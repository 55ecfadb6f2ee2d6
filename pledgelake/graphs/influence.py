"""Influence metrics for the pledge graph: creator PageRank and the backer-project k-core."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pledgelake.functions.money import total_or_zero
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import (
    materialize,
    materialize_with_metrics,
    materialize_split,
)
from pledgelake.operators.partitions import lookup_in_parts, parts_for
from pledgelake.sources.tables import Data, open_tables

_STEPS_PER_PASS = 8


def creator_influence(
    spark: SparkSession, data: Data, *, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank on the backer-to-creator graph, weighted by pledge amount.

    Scores sum to the number of users with an edge, and each is accurate to the relative
    `tolerance`. `supporters` is the number of other users who pledged to the user.

    Dangling nodes (users who back nobody) distribute their score uniformly. This only rescales
    the result, so a final normalisation handles it. Score can circulate only among relay nodes,
    the few users with both incoming and outgoing edges. The iteration uses only their edges; all
    other edges are read twice.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    tables = open_tables(spark, data)
    backs = tables.backs.select("email", "id", "amount")
    num_partitions = parts_for(backs)
    edges = materialize(
        lookup_in_parts(
            backs,
            tables.projects.selectExpr("id", "email AS creator"),
            "id",
            num_partitions,
        )
        .where("email <> creator")
        .repartition(num_partitions, "email")
        .groupBy("email", "creator")
        .agg(expr("sum(amount) AS amount"))
        .selectExpr("*", "sum(amount) OVER (PARTITION BY email) AS spent")
        .selectExpr(
            "email",
            "creator",
            f"{damping!r}D * double(amount) / double(spent) AS share",
        )
    )
    # Sum incoming contributions with every score set to 1. Only relays have more to propagate.
    users = materialize(
        edges.selectExpr("stack(2, email, NULL, creator, share) AS (email, share)")
        .groupBy("email")
        .agg(
            expr("sum(share) AS received"),
            expr("count(share) AS supporters"),
            expr("count(share) < count(*) AS gives"),
        )
    )
    relays = users.where("gives AND received IS NOT NULL")
    relays = materialize(
        relays.selectExpr("email", "1D AS score", "received AS moving")
    )
    relay_edges = lookup_in_parts(
        edges, relays.select("email"), "email", num_partitions, "left_semi"
    )
    relay_edges = materialize(relay_edges)
    deltas = lookup_in_parts(
        relay_edges,
        _propagate_scores(relays, relay_edges, tolerance),
        "email",
        num_partitions,
    )
    deltas = deltas.selectExpr(
        "creator AS email", "share * (coalesce(score, 1) - 1) AS received"
    )
    scores, metrics = materialize_with_metrics(
        union_all([users, deltas])
        .groupBy("email")
        .agg(
            expr("1 + coalesce(sum(received), 0) AS score"),
            expr("sum(supporters) AS supporters"),
        ),
        mean="coalesce(avg(score), 1)",
    )
    return scores.withColumn("score", col("score") / metrics["mean"])


def _propagate_scores(
    relays: DataFrame, relay_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve score = 1 + incoming contributions for relays by propagating residuals (`moving`).

    `relay_edges` contains the outgoing edges of the relay nodes.
    """
    internal_edges = lookup(
        relay_edges, relays.selectExpr("email AS creator"), "creator", "left_semi"
    )
    # Self-loops with a null share carry scores forward, so each step is one join and one sum.
    edges = materialize(
        union_all([internal_edges, relays.selectExpr("email", "email AS creator")])
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            relays = (
                lookup(edges, relays, "email")
                .groupBy(expr("creator AS email"))
                .agg(
                    expr("sum(if(share IS NULL, score + moving, 0)) AS score"),
                    expr("sum(coalesce(share, 0) * moving) AS moving"),
                )
            )
        relays, metrics = materialize_with_metrics(
            relays, moving="coalesce(max(moving), 0)"
        )
        if metrics["moving"] <= tolerance:
            return relays.selectExpr("email", "score + moving AS score")


def committed_core(spark: SparkSession, data: Data, *, k: int = 5) -> DataFrame:
    """Return the projects in the k-core, where every backer and project has at least `k` pledges.

    Iterations alternate between pruning backers and projects with degree below `k`, subtracting
    the pruned nodes' pledges from the other side's counts. Once over half of the scanned pledges
    have been removed, the rest are materialized so later iterations scan less data.
    """
    backs = open_tables(spark, data).backs.selectExpr("email", "id", "amount")
    scanned_count = backs.count()

    def aggregate_pledges(pledges: DataFrame, side: str) -> DataFrame:
        return pledges.groupBy(side).agg(
            expr("count(*) AS pledges"), expr("sum(amount) AS total")
        )

    nodes = {
        side: aggregate_pledges(backs, side).selectExpr("*", "pledges AS all_pledges")
        for side in ("email", "id")
    }
    for iteration, (side, other) in enumerate(
        itertools.cycle([("email", "id"), ("id", "email")])
    ):
        retained, pruned = materialize_split(nodes[side], f"pledges >= {k:d}")
        nodes[side] = retained.read(spark)
        if iteration and not pruned.paths:
            break
        pruned_totals = aggregate_pledges(
            lookup(backs, pruned.read(spark), side, "left_semi"), other
        )
        nodes[other] = (
            nodes[other]
            .join(
                pruned_totals.toDF(other, "lost_pledges", "lost_total"), other, "left"
            )
            .selectExpr(
                other,
                "pledges - coalesce(lost_pledges, 0) AS pledges",
                f"{total_or_zero('total - coalesce(lost_total, 0)')} AS total",
                "all_pledges",
            )
        )
        remaining_count = nodes[side].selectExpr("coalesce(sum(pledges), 0)").first()[0]
        if 2 * remaining_count < scanned_count:
            for key, remaining_nodes in nodes.items():
                backs = lookup(backs, remaining_nodes, key, "left_semi")
            backs, scanned_count = materialize(backs), remaining_count
    return nodes["id"].selectExpr(
        "id",
        "pledges AS core_backers",
        "total AS core_total",
        "all_pledges AS all_backers",
    )
