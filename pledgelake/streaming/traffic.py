"""Streaming metrics on write traffic: submission rates, trending projects and backer sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window

from pledgelake.functions.money import MONEY_TOTAL, total_or_zero
from pledgelake.functions.times import MICROS_PER_SECOND, epoch_micros, start_of_hour
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.operators.ordered import top_per_group
from pledgelake.policy import DEFAULT_RANKING_SIZE
from pledgelake.schema import MONEY
from pledgelake.sources.snapshots import Draft
from pledgelake.sources.upserts import KeyedTable
from pledgelake.streaming.feeds import (
    deduplicate_across_batches,
    journal_feed,
    get_time_bounds,
)

SEEN_WRITES = KeyedTable(
    "seen_writes", "seq bigint, hour timestamp_ntz, action string", ("seq",)
)
HOURLY_RATES = KeyedTable(
    "hourly_rates",
    "hour timestamp_ntz, action string, deliveries bigint, writes bigint, last_seq bigint",
    ("hour", "action"),
)

_ATTEMPT_SCHEMA = f"seq bigint, sent timestamp_ntz, pid bigint, amount {MONEY}"
PROJECT_ATTEMPTS = KeyedTable("project_attempts", _ATTEMPT_SCHEMA, ("seq",))
WINDOW_TOTALS = KeyedTable(
    "window_totals",
    f"window_start timestamp_ntz, pid bigint, attempts bigint, offered {MONEY_TOTAL}",
    ("window_start", "pid"),
)

BACKER_ATTEMPTS = KeyedTable(
    "visit_attempts",
    f"{_ATTEMPT_SCHEMA}, email string, micros bigint",
    ("seq",),
    time="micros",
)
SESSIONS = KeyedTable(
    "visits",
    "email string, started timestamp_ntz, ended timestamp_ntz, attempts bigint, projects bigint,"
    f" offered {MONEY_TOTAL}, since bigint, until bigint",
    ("email", "since", "until"),
    time="until",
)


def stream_submission_rates(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count total `deliveries` and deduplicated `writes` by event-time hour and action."""

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        new_writes = deduplicate_across_batches(draft, SEEN_WRITES, batch.distinct())
        counts = union_all(
            [
                HOURLY_RATES.rows_for(draft, batch.selectExpr("hour", "action")),
                batch.selectExpr(
                    "hour", "action", "1L AS deliveries", "seq AS last_seq"
                ),
                new_writes.selectExpr("hour", "action", "1L AS writes"),
            ]
        )
        rates = counts.groupBy("hour", "action").agg(
            expr("sum(deliveries) AS deliveries"),
            expr("sum(writes) AS writes"),
            expr("max(last_seq) AS last_seq"),
        )
        HOURLY_RATES.upsert(draft, rates)

    feed = journal_feed(spark, data, source, files_per_batch)
    stream = feed.rows.selectExpr(
        "seq",
        f"{start_of_hour('sent')} AS hour",
        "coalesce(action, '(none)') AS action",
    )
    return HOURLY_RATES.current(
        feed.consume(stream, "submission_rates", out, merge_batch)
    )


def stream_trending_projects(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    n: int = DEFAULT_RANKING_SIZE,
) -> DataFrame:
    """Return the top `n` projects by pledge attempts per 24-hour window, sliding every 6 hours.

    Attempts need not be valid pledges. Ties are broken by higher total offered, then lower id.
    Totals are stored for all projects because late data can move any of them into the top `n`.
    """

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        batch_totals = (
            deduplicate_across_batches(draft, PROJECT_ATTEMPTS, batch.distinct())
            .groupBy(
                window("sent", "24 hours", "6 hours").start.alias("window_start"), "pid"
            )
            .agg(expr("count(*) AS attempts"), expr("sum(amount) AS offered"))
        )
        totals = (
            WINDOW_TOTALS.rows_for(draft, batch_totals.selectExpr(*WINDOW_TOTALS.key))
            .unionByName(batch_totals)
            .groupBy(*WINDOW_TOTALS.key)
            .agg(
                expr("sum(attempts) AS attempts"),
                expr(f"{total_or_zero('sum(offered)')} AS offered"),
            )
        )
        WINDOW_TOTALS.upsert(draft, totals)

    feed = journal_feed(spark, data, source, files_per_batch)
    stream = feed.rows.where(
        "action = 'add_pledge' AND pid IS NOT NULL AND amount > 0"
    ).selectExpr("seq", "sent", "pid", "amount")
    totals = WINDOW_TOTALS.current(
        feed.consume(stream, "trending_projects", out, merge_batch)
    )
    top_projects = top_per_group(
        totals, ["window_start"], "attempts DESC, offered DESC, pid", n
    )
    return top_projects.selectExpr(
        "window_start", "position", "pid", "attempts", "offered"
    )


def stream_backer_sessions(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    source: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each backer's pledge attempts, splitting on gaps longer than `gap_minutes`.

    A late-arriving attempt can merge two sessions, so each batch recomputes the sessions within
    one gap of the backer's new time range. Other sessions are neither read nor written.
    """
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND

    def merge_batch(draft: Draft, batch: DataFrame) -> None:
        new_attempts = deduplicate_across_batches(
            draft, BACKER_ATTEMPTS, batch.distinct()
        )
        intervals = new_attempts.selectExpr(
            "email", f"micros - {gap_us} AS since", f"micros + {gap_us} AS until"
        )
        stale_sessions = materialize(
            _read_overlapping_rows(draft, SESSIONS, "since", "until", intervals)
        )
        stored_attempts = _read_overlapping_rows(
            draft, BACKER_ATTEMPTS, "micros", "micros", stale_sessions
        )
        SESSIONS.upsert(
            draft,
            sessionize(union_all([stored_attempts, new_attempts]), gap_minutes),
            dropped=stale_sessions,
        )

    feed = journal_feed(spark, data, source, files_per_batch)
    stream = feed.rows.where("action = 'add_pledge' AND email IS NOT NULL").selectExpr(
        "seq", "sent", "pid", "amount", "email", f"{epoch_micros('sent')} AS micros"
    )
    return SESSIONS.current(
        feed.consume(stream, "backer_visits", out, merge_batch)
    ).drop("since", "until")


def _read_overlapping_rows(
    draft: Draft, table: KeyedTable, start_col: str, end_col: str, intervals: DataFrame
) -> DataFrame:
    """Read the stored rows that overlap the overall time range of each email's `intervals`."""
    min_time, max_time = get_time_bounds(intervals, "since", "until")
    overlaps = (col(end_col) >= min_time) & (col(start_col) <= max_time)
    stored = table.rows_for(draft, intervals.selectExpr("email"), overlaps)
    email_bounds = intervals.groupBy("email").agg(
        expr("min(since) AS first"), expr("max(until) AS last")
    )
    overlapping = lookup(stored, email_bounds, "email").where(
        f"{end_col} >= first AND {start_col} <= last"
    )
    return overlapping.select(stored.columns)


def sessionize(attempts: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate `BACKER_ATTEMPTS` rows into one row per session.

    Attempts are grouped into time buckets as wide as the gap. A bucket can't span two sessions,
    so gap detection processes one row per bucket, however many attempts a single client sends.
    """
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    bucketed = attempts.selectExpr("*", f"micros - pmod(micros, {gap_us}) AS slot")
    over_clause = "OVER (PARTITION BY email ORDER BY slot)"
    session_ids = (
        bucketed.groupBy("email", "slot")
        .agg(expr("min(micros) AS first"), expr("max(micros) AS last"))
        .selectExpr("*", f"first - lag(last) {over_clause} > {gap_us} AS after_gap")
        .selectExpr("email", "slot", f"count_if(after_gap) {over_clause} AS visit")
    )
    return (
        lookup(bucketed, session_ids, ["email", "slot"])
        .groupBy("email", "visit")
        .agg(
            expr("min(sent) AS started"),
            expr("max(sent) AS ended"),
            expr("count(*) AS attempts"),
            expr("count(DISTINCT pid) AS projects"),
            expr(f"{total_or_zero('sum(amount)')} AS offered"),
            expr("min(micros) AS since"),
            expr("max(micros) AS until"),
        )
        .drop("visit")
    )
