"""Exact top-N project similarity based on backer overlap.

Generating project pairs is quadratic in each backer's basket size (the number of projects
backed), so a single matching fund or bot can make it too expensive. To handle this skew, backers
are split into two groups:

* Ordinary backers have at most `max_basket` projects, which bounds the work per pledge. Their
  baskets generate the pairs that share at least one ordinary backer.
* Prolific backers' baskets are never expanded this way. They are looked up for existing candidate
  pairs. `_find_prolific_only_pairs` adds pairs that share only prolific backers, but only where
  they could still enter a project's top N. `_find_seed_pairs` seeds the rankings first, so the
  pruning threshold is high even for a project with no ordinary backers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.operators.audiences import (
    AUDIENCE_FINGERPRINT,
    MAX_BASKET,
    count_shared,
    meetings,
    get_prolific_pledges,
    with_pair_attributes,
)
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize, materialize_with_metrics
from pledgelake.operators.ordered import top_per_group
from pledgelake.sources.tables import Data, open_tables


def co_backed_projects(
    spark: SparkSession,
    data: Data,
    *,
    n: int = 5,
    min_shared: int = 3,
    max_basket: int = MAX_BASKET,
) -> DataFrame:
    """Return the top `n` matches for each project by Jaccard similarity of their backers.

    Matches must share at least `min_shared` backers. Ties go to the lower id. `max_basket`
    affects the execution strategy but not the result.
    """
    pledges = open_tables(spark, data).keys_of("backs")
    prolific = materialize(get_prolific_pledges(pledges, max_basket))
    sizes = (
        pledges.groupBy("id")
        .agg(expr("count(*) AS size"))
        .where(f"size >= {min_shared:d}")
    )
    prolific_stats = prolific.groupBy("id").agg(
        expr("count(*) AS prolific"),
        expr(f"{AUDIENCE_FINGERPRINT} AS lookalikes"),
        expr("min(struct(basket, email)).email AS rarest"),
    )
    projects, metrics = materialize_with_metrics(
        sizes.join(prolific_stats, "id", "left").fillna(0, ["prolific"]),
        most_prolific="coalesce(max(prolific), 0)",
    )

    ordinary = lookup(
        pledges, prolific.selectExpr("email").distinct(), "email", "left_anti"
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        pairs = materialize(
            with_pair_attributes(pairs, projects.selectExpr("id", "size", "prolific"))
        )
        return (
            count_shared(pairs, prolific, "prolific_a <= prolific_b")
            .selectExpr(
                "a", "b", "size_a + size_b AS sizes", "ordinary + shared AS shared"
            )
            .where(f"shared >= {min_shared:d}")
            .selectExpr(
                "stack(2, a, b, b, a) AS (id, other_id)",
                "shared",
                "shared / (sizes - shared) AS jaccard",
            )
        )

    def select_top_n(matches: DataFrame) -> DataFrame:
        return top_per_group(matches, ["id"], "jaccard DESC, other_id", n)

    needs_prolific_pass = metrics["most_prolific"] >= min_shared
    candidates = _find_ordinary_backer_pairs(ordinary, projects, min_shared)
    if needs_prolific_pass:
        seed_pairs = _find_seed_pairs(
            prolific, projects.where(f"prolific >= {min_shared:d}"), n
        )
        candidates = candidates.join(seed_pairs, ["a", "b"], "full").fillna(
            0, ["ordinary"]
        )
    candidates = materialize(candidates)
    top_matches = select_top_n(score_pairs(candidates))
    if needs_prolific_pass:
        top_matches = materialize(top_matches)
        thresholds = top_matches.where(f"position = {n:d}").selectExpr(
            "id", "jaccard AS bar"
        )
        new_pairs = _find_prolific_only_pairs(
            prolific, projects.join(thresholds, "id", "left"), n, min_shared
        )
        new_pairs = new_pairs.join(candidates, ["a", "b"], "left_anti").selectExpr(
            "*", "0L AS ordinary"
        )
        top_matches = select_top_n(
            top_matches.drop("position").unionByName(score_pairs(new_pairs))
        )
    return top_matches.selectExpr("id", "position", "other_id", "shared", "jaccard")


def _find_ordinary_backer_pairs(
    pledges: DataFrame, projects: DataFrame, min_shared: int
) -> DataFrame:
    """Count shared `ordinary` backers for pairs `a` < `b` whose overlap could reach `min_shared`."""
    baskets = (
        lookup(pledges, projects, "id")
        .groupBy("email")
        .agg(expr("sort_array(collect_list(struct(id, prolific))) AS basket"))
    )
    return (
        baskets.selectExpr("basket", "posexplode(basket) AS (place, one)")
        .selectExpr("one", "explode(slice(basket, place + 2, size(basket))) AS other")
        .groupBy(expr("one.id AS a"), expr("other.id AS b"))
        .agg(
            expr("count(*) AS ordinary"),
            expr("max(least(one.prolific, other.prolific)) AS possible"),
        )
        .where(f"ordinary + possible >= {min_shared:d}")
        .drop("possible")
    )


def _find_seed_pairs(pledges: DataFrame, projects: DataFrame, n: int) -> DataFrame:
    """Pair each project (`a` < `b`) with the smallest projects sharing its rarest prolific backer."""
    with_sizes = lookup(pledges, projects.selectExpr("id", "size"), "id")
    smallest = top_per_group(with_sizes, ["email"], "size, id", n + 1)
    return (
        lookup(
            projects, smallest.selectExpr("email AS rarest", "id AS other"), "rarest"
        )
        .where("id <> other")
        .selectExpr("least(id, other) AS a", "greatest(id, other) AS b")
        .distinct()
    )


def _find_prolific_only_pairs(
    pledges: DataFrame, projects: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Find all pairs `a` < `b` that could rank in the top `n` on prolific backers alone.

    Projects with the same prolific backers share a `lookalikes` fingerprint, and each such group
    uses one representative. Within a group, projects with fewer backers always rank higher, so
    only the `n + 1` smallest are candidates. Prefix filtering excludes the largest baskets from
    candidate generation: projects that share `min_shared` backers still share one after each
    drops its `min_shared - 1` most prolific.

    `bar` is a project's pruning threshold, the score of its current `n`th match. No more matches
    are searched for if sharing all of its prolific backers would still score below that.
    """
    eligible = materialize(
        projects.where(f"prolific >= {min_shared:d}").fillna(0, ["bar"])
    )
    probe_projects = eligible.where("prolific / size >= bar")
    smallest = materialize(top_per_group(eligible, ["lookalikes"], "size, id", n + 1))
    representatives = smallest.where("position = 1").selectExpr(
        "id", "lookalikes", "size"
    )
    group_pledges = lookup(pledges, representatives, "id")
    suffix_pledges = top_per_group(
        group_pledges, ["id"], "basket DESC, email", min_shared - 1
    )
    prefix_pledges = _with_overlap_bound(group_pledges).join(
        suffix_pledges, ["email", "id"], "left_anti"
    )
    group_pairs = _find_candidate_pairs(materialize(prefix_pledges), probe_projects)
    members = smallest.selectExpr(
        "lookalikes AS b", "struct(id, size, prolific) AS partner"
    )
    candidates = lookup(
        group_pairs.selectExpr("a AS lookalikes", "b").distinct(), members, "b"
    )
    max_overlap = "least(prolific, partner.prolific)"
    return (
        lookup(probe_projects, candidates, "lookalikes")
        .where(
            f"id <> partner.id AND {max_overlap} / (size + partner.size - {max_overlap}) >= bar"
        )
        .selectExpr("least(id, partner.id) AS a", "greatest(id, partner.id) AS b")
        .distinct()
    )


def _with_overlap_bound(pledges: DataFrame) -> DataFrame:
    """Add `reach`, an upper bound on the project's overlap if this is the rarest shared backer.

    The window runs over distinct basket sizes, so it stays small even for very popular projects.
    """
    running_count = "sum(count) OVER (PARTITION BY id ORDER BY basket DESC) AS reach"
    bounds = (
        pledges.groupBy("id", "basket")
        .count()
        .selectExpr("id", "basket", running_count)
    )
    return lookup(pledges, bounds, ["id", "basket"])


def _find_candidate_pairs(pledges: DataFrame, probe_projects: DataFrame) -> DataFrame:
    """Pair each probe fingerprint `a` with the fingerprints `b` that could meet its threshold.

    Two projects only need to join on their rarest shared backer, where `reach / size` on either
    side bounds their similarity. Pledges whose bound is below the threshold are pruned before the
    join, so a bot that backs everything generates pairs only for projects with no better matches.
    """
    thresholds = probe_projects.groupBy("lookalikes").agg(
        expr("min(bar) AS bar"), expr("min(size) AS size_a")
    )
    probes = materialize(
        lookup(pledges, thresholds, "lookalikes")
        .where("reach / size_a >= bar")
        .selectExpr("email", "lookalikes AS a", "size_a", "reach AS reach_a", "bar")
    )
    candidates = (
        lookup(pledges, probes.groupBy("email").agg(expr("min(bar) AS bar")), "email")
        .where("reach / size >= bar")
        .selectExpr("email", "lookalikes AS b", "size AS size_b", "reach AS reach_b")
    )
    max_overlap = "least(reach_a, reach_b)"
    pairs = meetings(probes, candidates, "email")
    return pairs.where(f"{max_overlap} / (size_a + size_b - {max_overlap}) >= bar")
