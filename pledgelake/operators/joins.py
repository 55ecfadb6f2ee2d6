"""Joins between a skewed DataFrame and one with few rows per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on shared column names, in a way that lets Spark split a hot key of `rows`.

    Spark broadcasts `other` if it is small enough. Otherwise it shuffles, and adaptive query
    execution (AQE) splits skewed partitions, but only when both sides come directly from a shuffle
    and no later step relies on the join's partitioning. Aggregating on the join key just before
    or after the join silently disables this. Joining on the key plus its hash gives the join its
    own partitioning, so the skew join optimisation still applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_expr = f"hash({', '.join(keys)}) AS _spread"
    joined = rows.selectExpr("*", hash_expr).join(
        other.selectExpr("*", hash_expr), [*keys, "_spread"], how
    )
    return joined.drop("_spread")


def with_match_flag(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`: true where the row matches one of the distinct `keys`, otherwise null."""
    return lookup(
        rows, keys.selectExpr("*", f"true AS {flag_col}"), keys.columns, "left"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match one of `keys`, which may contain duplicates.

    Spark can't broadcast the preserved side of an outer join. Filtering a large table to a
    batch's keys first means that a small batch scans the table without shuffling it.
    """
    return lookup(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match none of `keys`, preserving column order."""
    return lookup(rows, keys.distinct(), keys.columns, "left_anti").select(rows.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
