"""A table of project totals, updated incrementally without rescanning earlier pledges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pledgelake.functions.money import MONEY_TOTAL, total_or_zero
from pledgelake.sources.snapshots import Draft, SnapshotStore
from pledgelake.sources.upserts import KeyedTable

PROJECT_TOTALS = KeyedTable(
    "project_totals",
    f"id bigint, pledges bigint, total {MONEY_TOTAL}, last_backing date, batches int",
    ("id",),
)


def upsert_pledge_batch(
    store: SnapshotStore, batch_id: str, pledges: DataFrame
) -> bool:
    """Merge a batch of pledges into the stored project totals.

    `batch_id` is committed together with the totals. An already applied batch is skipped and
    returns False, so an interrupted loader can safely restart from the first batch.
    """
    base = store.current()
    run_id = f"{PROJECT_TOTALS.name}-{batch_id}"
    if run_id in base.applied:
        return False
    draft = Draft(store, base, run_id)
    batch_totals = pledges.groupBy("id").agg(
        expr("count(*) AS pledges"),
        expr("sum(amount) AS total"),
        expr("max(backing) AS last_backing"),
        expr("1 AS batches"),
    )
    merged_totals = (
        PROJECT_TOTALS.rows_for(draft, pledges.selectExpr("id"))
        .unionByName(batch_totals)
        .groupBy("id")
        .agg(
            expr("sum(pledges) AS pledges"),
            expr(f"{total_or_zero('sum(total)')} AS total"),
            expr("max(last_backing) AS last_backing"),
            expr("CAST(sum(batches) AS int) AS batches"),
        )
    )
    PROJECT_TOTALS.upsert(draft, merged_totals)
    draft.commit({run_id: draft.version})
    return True


def get_current_funding(store: SnapshotStore, projects: DataFrame) -> DataFrame:
    """Return the stored totals with a `funded` flag, which is null for unknown projects.

    Goals can be edited, so the flag is computed at read time rather than stored.
    """
    totals = PROJECT_TOTALS.current(store)
    return totals.join(projects.selectExpr("id", "goal"), "id", "left").selectExpr(
        *totals.columns, "total >= goal AS funded"
    )
