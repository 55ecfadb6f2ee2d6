"""Approximate distinct backer counts by project type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pledgelake.operators.audiences import with_pair_attributes
from pledgelake.operators.joins import lookup
from pledgelake.operators.ordered import with_row_number
from pledgelake.sources.tables import Data, Tables, open_tables

# Base-2 logarithms of the sketch sizes. They give standard errors of 1.2% and 0.8%.
_HLL_BITS = 13
_THETA_BITS = 14


def get_pledges_with_type(tables: Tables) -> DataFrame:
    """Return pledges to known projects with `ptype` and `backer`, a 64-bit hash of the email.

    The hash is used because it is cheap to shuffle, and the sketches would skip an empty email.
    """
    pledges_df = tables.backs.selectExpr(
        "id", "xxhash64(email) AS backer", "backing", "amount"
    )
    return lookup(pledges_df, tables.projects.selectExpr("id", "ptype"), "id")


def approx_active_backers(
    spark: SparkSession, data: Data, *, days: int = 30
) -> DataFrame:
    """Count `pledges` and estimate distinct `backers` over a rolling window of `days` days.

    Returns one row per project type and day with a pledge. Each day's backers are aggregated into
    a HyperLogLog sketch first, so the window merges sketches instead of processing raw rows.
    """
    rolling_window = (
        f"OVER (PARTITION BY ptype ORDER BY day RANGE {days - 1:d} PRECEDING)"
    )
    return (
        get_pledges_with_type(open_tables(spark, data))
        .groupBy("ptype", expr("backing AS day"))
        .agg(
            expr("count(*) AS pledges"),
            expr(f"hll_sketch_agg(backer, {_HLL_BITS}) AS sketch"),
        )
        .selectExpr(
            "ptype",
            "day",
            f"sum(pledges) {rolling_window} AS pledges",
            f"hll_sketch_estimate(hll_union_agg(sketch) {rolling_window}) AS backers",
        )
    )


def approx_audience_overlap(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the backer union (`reach`) and intersection (`shared`) for each pair of types.

    Each type's backers are aggregated into one Theta sketch, which supports both set operations.
    """
    sketches_df = (
        get_pledges_with_type(open_tables(spark, data))
        .groupBy("ptype")
        .agg(expr(f"theta_sketch_agg(backer, {_THETA_BITS}) AS sketch"))
    )
    indexed_df = with_row_number(sketches_df, [col("ptype")], "id")
    pairs_df = indexed_df.where("id > 1").selectExpr(
        "explode(sequence(1L, id - 1)) AS a", "id AS b"
    )
    return (
        with_pair_attributes(pairs_df, indexed_df)
        .selectExpr(
            "ptype_a",
            "ptype_b",
            f"theta_sketch_estimate(theta_union(sketch_a, sketch_b, {_THETA_BITS})) AS reach",
            "theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)) AS shared",
        )
        .withColumn("shared", expr("least(shared, reach)"))
    )
