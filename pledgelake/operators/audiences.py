"""Building blocks for comparing projects by their audience, the set of their backers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.ordered import ROW_BITS

# An order-independent 128-bit hash aggregate over a set of emails.
AUDIENCE_FINGERPRINT = "array(bit_xor(xxhash64(1, email)), bit_xor(xxhash64(2, email)))"

# Backers with more projects than this are prolific: too expensive for candidate pair generation.
MAX_BASKET = 128

_TILE_ROWS = 256


def get_prolific_pledges(pledges: DataFrame, max_basket: int = MAX_BASKET) -> DataFrame:
    """Return the pledges of prolific backers, with each backer's pledge count as `basket`."""
    basket_sizes = pledges.groupBy("email").agg(expr("count(*) AS basket"))
    return lookup(
        pledges, materialize(basket_sizes.where(f"basket > {max_basket:d}")), "email"
    )


def with_backer_ids(pledges: DataFrame, num_partitions: int) -> DataFrame:
    """Add `backer`, a numeric surrogate key that is cheaper to shuffle than the email.

    `basket` is the backer's pledge count and `is_first` flags one pledge per backer. The result
    is materialized to keep the IDs stable.
    """
    # Interleaving IDs across partitions keeps them small, so that they compress well.
    row_id = f"monotonically_increasing_id() % {1 << ROW_BITS} * {num_partitions} + spark_partition_id()"
    return materialize(
        pledges.repartition(num_partitions, "email")
        .selectExpr("*", f"{row_id} AS place")
        .selectExpr(
            "*",
            "min(place) OVER (PARTITION BY email) AS backer",
            "count(*) OVER (PARTITION BY email) AS basket",
        )
        .selectExpr(*pledges.columns, "backer", "basket", "place = backer AS is_first")
    )


def meetings(seekers: DataFrame, offers: DataFrame, bucket: str) -> DataFrame:
    """Pair each project `a` in `seekers` with every project `b` in `offers` in the same bucket.

    Callers choose a blocking key, `bucket`, that only likely matches share. Buckets that are still
    large are salted: their `offers` are split by `tile`, so each salted key can get its own task.
    """
    salt_counts = offers.groupBy(bucket).agg(
        expr(f"ceil(count(*) / {_TILE_ROWS}) AS tiles")
    )
    replicated = lookup(seekers, salt_counts, bucket).selectExpr(
        *seekers.columns, "explode(sequence(0L, tiles - 1)) AS tile"
    )
    salted = lookup(offers, salt_counts, bucket).selectExpr(
        *offers.columns, "pmod(xxhash64(b), tiles) AS tile"
    )
    # A broadcast join would leave each bucket's work in the task that read it.
    return replicated.join(salted.hint("merge"), [bucket, "tile"]).drop("tile")


def count_shared(pairs: DataFrame, pledges: DataFrame, from_a: str) -> DataFrame:
    """Add `shared`, the number of emails in `pledges` backing both `a` and `b`, to distinct pairs.

    One project's backers are looked up in the other's. The probe side is `a` where the SQL
    condition `from_a` holds, so the caller can pick the smaller side. Spark can only split a hot
    project's backers in an inner join, so pairs with no overlap are unioned back in afterwards.
    """
    keys = pledges.selectExpr("email", "id")
    pair_backers = lookup(
        pairs.selectExpr("*", f"if({from_a}, a, b) AS id"), keys, "id"
    )
    probes = pair_backers.selectExpr(
        *pairs.columns, "email", f"if({from_a}, b, a) AS id"
    )
    return (
        union_all([pairs, lookup(probes, keys, keys.columns, "left_semi")])
        .groupBy(*pairs.columns)
        .agg(expr("count(email) AS shared"))
    )


def with_pair_attributes(pairs: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the non-key columns of `projects` for both sides of a pair, suffixed `_a` and `_b`."""
    attribute_cols = [column for column in projects.columns if column != "id"]
    for side in "ab":
        renamed = (f"{column} AS {column}_{side}" for column in attribute_cols)
        pairs = lookup(pairs, projects.selectExpr(f"id AS {side}", *renamed), side)
    return pairs
