"""Pledge counts and sums per project, maintained incrementally as `backs` changes.

The refund rules and most reports need these totals, and recomputing them scans the largest
table. They are stored as additive deltas: every commit that changes `backs` appends the net
effect of its inserted and deleted rows. Writing a delta doesn't require reading existing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pledgelake.functions.money import MONEY_TOTAL
from pledgelake.operators.joins import union_all

PLEDGE_TOTALS = "pledge_totals"
TOTALS_SCHEMA = f"id bigint, pledges bigint, total {MONEY_TOTAL}"


def entries(pledges_df: DataFrame, sign_expr: str = "1") -> DataFrame:
    """Return one delta per pledge, negated where the SQL expression `sign_expr` is -1."""
    return pledges_df.selectExpr(
        "id",
        f"bigint({sign_expr}) AS pledges",
        f"if({sign_expr} < 0, -amount, amount) AS total",
    )


def net(*delta_dfs: DataFrame) -> DataFrame:
    """Sum the deltas per project, dropping projects whose count and total are both zero."""
    return (
        union_all(delta_dfs)
        .groupBy("id")
        .agg(
            expr("sum(pledges) AS pledges"),
            F.sum("total").cast(MONEY_TOTAL).alias("total"),
        )
        .where("pledges <> 0 OR total <> 0")
    )
