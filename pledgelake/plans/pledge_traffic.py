"""Job that applies all of a journal's pledge writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.verdicts import IS_KEPT
from pledgelake.plans.steps import commit_journal, action_filter, run_steps, get_step
from pledgelake.sources.journal import DELETE
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS, net
from pledgelake.sources.snapshots import Draft

PLEDGE_STEPS = ("add_pledge", "edit_pledge", DELETE, "request_refund")


def pledge_cycle(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Insert, update and delete pledges, then apply refund requests, all in one snapshot.

    Each step sees the totals from earlier steps, so an insert or delete can change whether a
    project is funded when its refund requests are validated. A store is updated incrementally:
    no step re-aggregates or rewrites unaffected pledges.

    Returns the stored totals of every project with a pledge, whether it is `funded` (null for an
    unknown project), and the number of `requests` that this run accepted.
    """

    def run_cycle(draft: Draft, writes_df: DataFrame) -> None:
        draft.copy_in("backs")
        for action in PLEDGE_STEPS:
            run_steps(draft, writes_df, [get_step(action)])
            draft.write_tables(f"after/{action}")

    predicate = (
        f"{action_filter(PLEDGE_STEPS)} AND (action <> '{DELETE}' OR target = 'backs')"
    )
    commit = commit_journal(
        spark, "pledge_cycle", data, out, journal, run_cycle, predicate
    )
    request_counts_df = (
        commit.outcomes("request_refund").where(IS_KEPT).groupBy("id").count()
    )
    return (
        net(commit.table(PLEDGE_TOTALS))
        .join(commit.table("projects"), "id", "left")
        .join(request_counts_df, "id", "left")
        .selectExpr(
            "id",
            "pledges",
            "total",
            "total >= goal AS funded",
            "coalesce(count, 0) AS requests",
        )
    )
