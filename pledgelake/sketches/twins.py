"""Set similarity join that finds projects with similar backers without comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.operators.audiences import (
    AUDIENCE_FINGERPRINT,
    count_shared,
    meetings,
    with_backer_ids,
    with_pair_attributes,
)
from pledgelake.operators.joins import lookup, semi_join
from pledgelake.operators.lineage import materialize, materialize_split
from pledgelake.operators.ordered import (
    CROWD,
    RunningAggregate,
    with_running_aggregates,
)
from pledgelake.operators.partitions import lookup_in_parts, parts_for
from pledgelake.sources.tables import Data, open_tables


def approx_twin_audiences(
    spark: SparkSession, data: Data, *, min_backers: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find project pairs with near-duplicate backer sets, such as sequels or purchased support.

    Similar projects must share one of their least active backers, so only those backers generate
    candidate pairs (prefix filtering). Each pair is then verified exactly, so there are no false
    negatives or false positives. A bot that backs everything generates candidates only for projects
    with few other backers. Identical audiences are compared once, using the lowest project id.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    pledges_df = open_tables(spark, data).keys_of("backs")
    projects_df = materialize(
        pledges_df.groupBy("id")
        .agg(expr("count(*) AS size"), expr(f"{AUDIENCE_FINGERPRINT} AS audience"))
        .where(f"size >= {min_backers:d}")
    )
    representatives_df = (
        projects_df.groupBy("audience", "size")
        .agg(expr("min(id) AS id"))
        .drop("audience")
    )
    num_partitions = parts_for(pledges_df)
    indexed_df = with_backer_ids(pledges_df.dropna(), num_partitions).select(
        "id", "backer", "basket"
    )
    members_df = materialize(
        lookup_in_parts(
            indexed_df, materialize(representatives_df), "id", num_partitions
        )
    )
    verified_pairs_df = (
        _with_shared_backer_count(
            _get_candidate_pairs(members_df, min_jaccard), members_df
        )
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
        .where(f"jaccard >= {min_jaccard!r}")
    )
    similar_df = with_pair_attributes(
        verified_pairs_df, projects_df.selectExpr("id", "audience")
    )
    for side in "ab":
        audience_projects_df = projects_df.selectExpr(
            f"audience AS audience_{side}", f"id AS {side}"
        )
        similar_df = lookup(
            audience_projects_df, similar_df.drop(side), f"audience_{side}"
        )
    identical_df = meetings(
        projects_df.selectExpr(
            "audience", "id AS a", "size AS shared", "1D AS jaccard"
        ),
        projects_df.selectExpr("audience", "id AS b"),
        "audience",
    ).where("a < b")
    output_exprs = [
        "least(a, b) AS id_a",
        "greatest(a, b) AS id_b",
        "shared",
        "jaccard",
    ]
    return similar_df.selectExpr(*output_exprs).unionByName(
        identical_df.selectExpr(*output_exprs)
    )


def _with_shared_backer_count(pairs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Add `shared`, the number of backers common to `a` and `b`. Requires `size_a <= size_b`.

    Small audiences are collected into arrays. Large ones are compared row by row across many tasks.
    """
    split_files = materialize_split(pairs_df, f"size_b <= {CROWD}")
    small_pairs_df, large_pairs_df = (
        files.read(pairs_df.sparkSession) for files in split_files
    )

    def get_members(pair_subset_df: DataFrame) -> DataFrame:
        return semi_join(
            members_df, pair_subset_df.selectExpr("explode(array(a, b)) AS id")
        )

    backer_arrays = get_members(small_pairs_df).repartition("id").groupBy("id")
    backer_arrays = materialize(
        backer_arrays.agg(expr("sort_array(collect_list(backer)) AS backers"))
    )
    small_counts_df = with_pair_attributes(small_pairs_df, backer_arrays).selectExpr(
        *pairs_df.columns,
        "bigint(size(array_intersect(backers_a, backers_b))) AS shared",
    )
    large_members_df = get_members(large_pairs_df).selectExpr("backer AS email", "id")
    return small_counts_df.unionByName(
        count_shared(large_pairs_df, large_members_df, "size_a <= size_b")
    )


def _get_candidate_pairs(members_df: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the pairs `a`, `b` that pass prefix filtering, with their audience sizes.

    Each audience is sorted by ascending backer frequency. The overlap of two projects is bounded
    by the suffix length of either audience at their first common backer. `reach` is the largest
    size of the other audience for which that bound can still meet `min_jaccard`.
    """
    threshold = Fraction(min_jaccard).limit_denominator(10**6)
    # The hash fraction breaks frequency ties, spreading a very large audience across range buckets.
    rarity_expr = "basket + pmod(xxhash64(backer), 65536) / 65536 AS rarity"
    rarity_df = members_df.selectExpr("id", "size", "backer", rarity_expr)
    aggregates = {"before": RunningAggregate("sum", "1")}
    scaled_suffix_size = (
        f"(size - coalesce(before, 0)) * {threshold.numerator + threshold.denominator}"
    )
    prefix_df = materialize(
        with_running_aggregates(
            rarity_df,
            ["id"],
            ["rarity", "backer"],
            aggregates,
            crowded=f"size > {CROWD}",
        )
        .withColumn(
            "reach", expr(f"{scaled_suffix_size} DIV {threshold.numerator} - size")
        )
        .where(
            f"rarity >= 2 AND reach * {threshold.denominator} >= size * {threshold.numerator}"
        )
        .selectExpr("backer", "id", "size", "reach")
    )
    smaller_side_df = prefix_df.where("reach >= size").toDF(
        "backer", "a", "size_a", "reach_a"
    )
    return (
        meetings(
            smaller_side_df,
            prefix_df.toDF("backer", "b", "size_b", "reach_b"),
            "backer",
        )
        .where("size_a < size_b OR size_a = size_b AND a < b")
        .where("size_b <= reach_a AND size_a <= reach_b")
        .selectExpr("a", "b", "size_a", "size_b")
        .distinct()
    )
