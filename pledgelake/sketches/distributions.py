"""Approximate distributions of pledge amounts and write traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from pledgelake.operators.joins import union_all
from pledgelake.sketches.audiences import get_pledges_with_type
from pledgelake.sources.journal import read_journal
from pledgelake.sources.tables import Data, open_tables

_MIN_SHARE = 2e-4


def approx_pledge_quantiles(
    spark: SparkSession, data: Data, *, accuracy: int = 5000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile pledge per type, to guide reward pricing.

    Each value is an observed amount, with a relative rank error of at most 1 / `accuracy`.
    """
    return (
        get_pledges_with_type(open_tables(spark, data))
        .groupBy("ptype")
        .agg(
            expr("count(*) AS pledges"),
            expr(
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {accuracy:d}) AS at"
            ),
        )
        .selectExpr("ptype", "pledges", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def approx_heavy_hitters(
    spark: SparkSession, data: str, *, journal: str | None = None, share: float = 0.002
) -> DataFrame:
    """Find project ids and emails making up at least `share` of their non-null journal values.

    A fixed-size frequent-items sketch selects candidates, and a second scan counts only those,
    so the long tail of senders is never shuffled. Duplicate deliveries are counted.
    """
    if not _MIN_SHARE <= share <= 1:
        raise ValueError(f"share must be from {_MIN_SHARE} to 1, got {share}")
    journal_df = read_journal(spark, data, journal)

    def find_heavy_hitters(column: str) -> DataFrame:
        items_df = journal_df.selectExpr(f"{column} AS item").dropna()
        # At most 2 / share rows, regardless of the journal size.
        candidates_df = items_df.freqItems(["item"], share / 2).selectExpr(
            "explode(item_freqItems) AS nominee"
        )
        counts_df = (
            items_df.join(broadcast(candidates_df), expr("item = nominee"), "left")
            .groupBy("nominee")
            .count()
            .selectExpr("collect_list(struct(*)) AS counts", "sum(count) AS field_rows")
        )
        return (
            counts_df.selectExpr("inline(counts)", "field_rows")
            .where(f"nominee IS NOT NULL AND count >= {share!r} * field_rows")
            .selectExpr(
                f"'{column}' AS field",
                "CAST(nominee AS string) AS item",
                "count AS estimate",
                "field_rows",
            )
        )

    return union_all(find_heavy_hitters(column) for column in ("pid", "email"))
