"""Streaming jobs for refund requests and their decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pledgelake.functions.conditions import is_late_request, is_one_of
from pledgelake.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from pledgelake.operators.joins import lookup, semi_join, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.ordered import RunningAggregate, with_running_aggregates
from pledgelake.sources.journal import select_action_rows
from pledgelake.sources.snapshots import Draft
from pledgelake.sources.tables import open_tables
from pledgelake.sources.upserts import KeyedTable
from pledgelake.streaming.feeds import (
    deduplicate_across_batches,
    journal_feed,
    get_time_bounds,
    prune_tables_for_pledges,
)
from pledgelake.writes.context import get_project_funding
from pledgelake.writes.updates import get_latest_updates, vet_updates

CURRENT_REQUESTS = KeyedTable(
    "current_requests",
    "email string, id bigint, seq bigint, request date, late boolean, replaced date",
    ("email", "id"),
)
REFUND_WRITES = KeyedTable(
    "refund_writes",
    "seq bigint, email string, pid bigint, micros bigint, is_decision boolean, accepted boolean",
    ("seq",),
    time="micros",
)
TURNAROUNDS = KeyedTable(
    "turnarounds",
    "seq bigint, email string, pid bigint, answer_seq bigint, accepted boolean,"
    " wait_seconds bigint",
    ("seq",),
)


def stream_refund_requests(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest valid refund request (by `seq`) for each pledge.

    `late` flags a request made after the refund period. `replaced` is the stored request date.
    """
    tables = open_tables(spark, data)
    funding_df = materialize(get_project_funding(tables))

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        existing_df = CURRENT_REQUESTS.rows_for(
            draft, batch_df.selectExpr("email", "id")
        )
        candidates_df = existing_df.selectExpr(*batch_df.columns).unionByName(batch_df)
        batch_funding_df = semi_join(funding_df, batch_df.selectExpr("id"))
        validated_df = vet_updates(
            prune_tables_for_pledges(tables, batch_df),
            candidates_df,
            "backs",
            batch_funding_df,
        )
        latest_df = get_latest_updates(validated_df, "backs")
        current_df = lookup(latest_df, batch_funding_df, "id").selectExpr(
            "email",
            "id",
            "last.seq",
            "last.request",
            f"{is_late_request('last.request', 'project_deadline')} AS late",
            "last.previous.request AS replaced",
        )
        CURRENT_REQUESTS.upsert(draft, current_df)

    feed = journal_feed(spark, data, source, files_per_batch)
    requests_df = select_action_rows(feed.rows, "request_refund")
    store = feed.consume(requests_df, "refund_requests", out, merge_batch)
    return CURRENT_REQUESTS.current(store).withColumnRenamed("id", "pid")


def stream_refund_turnaround(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    within_days: int = 14,
) -> DataFrame:
    """Match each refund request with the first decision sent for its pledge within `within_days`.

    The decision columns are null for unmatched requests. Events may arrive out of order, so each
    batch rematches the requests that it could affect. It reads only the events sent within
    `within_days` of its own time range, regardless of how much history is stored.
    """
    window_micros = within_days * MICROS_PER_DAY

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df = deduplicate_across_batches(draft, REFUND_WRITES, batch_df.distinct())
        min_micros, max_micros = get_time_bounds(new_df, "micros", "micros")
        in_range = col("micros").between(
            min_micros - window_micros, max_micros + window_micros
        )
        history_df = REFUND_WRITES.rows_for(
            draft, new_df.selectExpr("email", "pid"), in_range
        )
        # Don't rematch later requests: their decisions may fall outside the range that was read.
        relevant_df = history_df.where(
            col("is_decision") | (col("micros") <= max_micros)
        )
        TURNAROUNDS.upsert(
            draft, match_refund_decisions(union_all([relevant_df, new_df]), within_days)
        )

    feed = journal_feed(spark, data, source, files_per_batch)
    events_df = (
        feed.rows.where(is_one_of("action", ["request_refund", "decide_refund"]))
        .where("email IS NOT NULL AND pid IS NOT NULL")
        .selectExpr(
            "seq",
            "email",
            "pid",
            f"{epoch_micros('sent')} AS micros",
            "action = 'decide_refund' AS is_decision",
            "accepted",
        )
    )
    return TURNAROUNDS.current(
        feed.consume(events_df, "refund_turnaround", out, merge_batch)
    )


def match_refund_decisions(events_df: DataFrame, within_days: int) -> DataFrame:
    """Match each request in `REFUND_WRITES` rows to the next decision, by event time then `seq`."""
    timeline_df = events_df.groupBy("email", "pid", "micros").agg(
        expr("min(if(is_decision, struct(micros, seq, accepted), NULL)) AS decision")
    )
    next_decision = RunningAggregate("min", "decision", later=True)
    in_window = f"later.micros - micros <= {within_days * MICROS_PER_DAY}"
    decisions_df = with_running_aggregates(
        timeline_df, ["email", "pid"], ["micros"], {"later": next_decision}
    ).selectExpr(
        "email",
        "pid",
        "micros",
        f"coalesce(decision, if({in_window}, later, NULL)) AS answer",
    )
    return lookup(
        events_df.where("NOT is_decision"), decisions_df, ["email", "pid", "micros"]
    ).selectExpr(
        "seq",
        "email",
        "pid",
        "answer.seq AS answer_seq",
        "answer.accepted",
        f"(answer.micros - micros) div {MICROS_PER_SECOND} AS wait_seconds",
    )
