"""Streaming jobs that ingest pledges and report projects that reach their funding goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.money import MONEY_TOTAL, total_or_zero
from pledgelake.functions.verdicts import IS_KEPT
from pledgelake.operators.funding import compute_daily_totals, with_goal_progress
from pledgelake.operators.lineage import materialize, materialize_files
from pledgelake.operators.screens import bloom_prefilter
from pledgelake.schema import TABLES
from pledgelake.session import run_concurrently
from pledgelake.sources.journal import select_action_rows
from pledgelake.sources.snapshots import Draft, SnapshotStore
from pledgelake.sources.tables import open_tables, get_table_files
from pledgelake.sources.upserts import KeyedTable
from pledgelake.streaming.feeds import Feed, journal_feed, prune_tables_for_pledges
from pledgelake.writes.inserts import vet_inserts

_PLEDGE_SCHEMA = f"seq bigint, {TABLES['backs'].schema}"
ACCEPTED_PLEDGES = KeyedTable("accepted_pledges", _PLEDGE_SCHEMA, ("email", "id"))
REJECTED_PLEDGES = KeyedTable(
    "quarantine/pledge_intake",
    f"{_PLEDGE_SCHEMA}, outcome string, reason string",
    ("seq",),
)

DAILY_TOTALS = KeyedTable(
    "daily_totals",
    f"id bigint, day date, pledged {MONEY_TOTAL}, pledges bigint",
    ("id",),
)
GOAL_PROGRESS = KeyedTable(
    "goal_progress",
    f"id bigint, reached date, total_then {MONEY_TOTAL}, total {MONEY_TOTAL}, pledges bigint",
    ("id",),
)


def stream_pledge_intake(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming pledges and keep the valid one with lowest `seq` per backer and project.

    New pledges are validated together with the accepted rows for the same keys, so a late-arriving
    pledge can replace one. Duplicate and invalid pledges are quarantined in `REJECTED_PLEDGES`.
    """
    tables = open_tables(spark, data)

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        existing = ACCEPTED_PLEDGES.rows_for(draft, batch.selectExpr("email", "id"))
        candidates = existing.unionByName(batch).distinct()
        validated = materialize(
            vet_inserts(prune_tables_for_pledges(tables, batch), candidates, "backs")
        )
        outputs = {
            ACCEPTED_PLEDGES: validated.where(IS_KEPT).drop("outcome", "reason"),
            REJECTED_PLEDGES: validated.where(f"NOT {IS_KEPT}"),
        }
        run_concurrently(
            spark, lambda table: table.upsert(draft, outputs[table]), outputs
        )

    feed = journal_feed(spark, data, source, files_per_batch)
    stream = select_action_rows(feed.rows, "add_pledge")
    return ACCEPTED_PLEDGES.current(
        feed.consume(stream, "pledge_intake", out, merge_batch)
    ).selectExpr("email", "id AS pid", "seq", "name", "backing", "request", "amount")


def stream_goal_alerts(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate a stream of stored pledges by project and return the projects that met their goal.

    Totals are stored per day so that a late-arriving pledge can move `reached` to an earlier date.
    Pledges are read from the `source` directory if given, otherwise from `data`.
    """
    goals = open_tables(spark, data).projects.selectExpr("id", "goal")

    def merge_batch(draft: Draft, pledges: DataFrame) -> None:
        merged = (
            DAILY_TOTALS.rows_for(draft, pledges.selectExpr("id"))
            .unionByName(compute_daily_totals(pledges))
            .groupBy("id", "day")
            .agg(
                expr(f"{total_or_zero('sum(pledged)')} AS pledged"),
                expr("sum(pledges) AS pledges"),
            )
        )
        daily_totals = DAILY_TOTALS.upsert(draft, merged)
        progress = with_goal_progress(
            bloom_prefilter(goals, daily_totals.select("id")), daily_totals
        )
        GOAL_PROGRESS.upsert(draft, progress.drop("goal"))

    path = source or _get_pledges_path(spark, data, resumable=out is not None)
    feed = Feed(spark, TABLES["backs"].columns, path, files_per_batch)
    store = feed.consume(
        feed.rows.select("id", "backing", "amount"), "goal_alerts", out, merge_batch
    )
    return GOAL_PROGRESS.current(store).where("reached IS NOT NULL")


def _get_pledges_path(spark: SparkSession, data: str, resumable: bool) -> str:
    """Return a single path or glob for the `backs` files, as a file stream accepts only one."""
    store = SnapshotStore(spark, data)
    files = get_table_files(spark, data)["backs"]
    if not store.owns(files):
        return files.paths[0]
    if resumable:
        raise ValueError(
            "name a source: on resuming, a store's rewritten files would count twice"
        )
    if files.removed:
        return materialize_files(files.read(spark)).paths[0]
    relative_paths = ",".join(
        path.removeprefix(f"{store.folder}/") for path in files.paths
    )
    return f"{store.folder}/{{{relative_paths}}}"
