"""Jobs that record refund requests and decisions, and automatically reject late requests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.conditions import is_late_request, sql_date
from pledgelake.functions.verdicts import IS_KEPT
from pledgelake.operators.joins import lookup, union_all
from pledgelake.plans.steps import (
    commit_action,
    commit_journal,
    commit_once,
    action_filter,
    run_steps,
    get_step,
)
from pledgelake.policy import DEFAULT_TODAY
from pledgelake.sources.snapshots import Draft
from pledgelake.sources.tables import Tables
from pledgelake.writes.inserts import vet_inserts
from pledgelake.writes.rules import NO_PROJECT
from pledgelake.writes.updates import with_final_value

_AUTO_REJECT = "auto_reject"


class UnknownEmployeeError(ValueError):
    """Raised when rejections are due but the employee to attribute them to doesn't exist."""


def request_refunds(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Set the refund request of pledges whose project is funded and past its deadline.

    A request can be overwritten but never cleared. `final_request` is the pledge's request after
    the whole batch.
    """
    outcomes_df = commit_action(spark, "request_refund", data, out, journal).outcomes(
        "request_refund"
    )
    return with_final_value(outcomes_df, "backs", "request").selectExpr(
        "seq", "email", "id AS pid", "outcome", "reason", "final_request"
    )


def decide_refunds(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Record one decision per refund request, storing decisions on late requests as rejections."""
    commit = commit_action(spark, "decide_refund", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("decide_refund")
    stored_accepted_expr = f"if({IS_KEPT}, accepted, NULL) AS stored_accepted"
    return outcomes_df.selectExpr(
        "seq", "email", "pid", "outcome", "reason", stored_accepted_expr
    )


def find_overdue_requests(tables: Tables, today: date) -> DataFrame:
    """Return the `email` and `pid` of late, undecided requests made on or before `today`."""
    requests_df = tables.backs.where(f"request <= {sql_date(today)}")
    late_df = lookup(
        requests_df, tables.projects.selectExpr("id", "deadline"), "id"
    ).where(is_late_request())
    return late_df.selectExpr("email", "id AS pid").join(
        tables.refunds, ["email", "pid"], "left_anti"
    )


def auto_reject(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    employee: int | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Reject every undecided request made after the refund period; return the new decisions.

    Decisions are attributed to `employee`, by default the one with the lowest id. If rejections
    are due and the employee doesn't exist, raises UnknownEmployeeError and writes nothing.
    """
    apply_rejections = partial(_reject_overdue, employee=employee, today=today)
    job = f"{_AUTO_REJECT}-{today}-{employee}"
    return commit_once(spark, job, data, out, apply_rejections).outcomes(_AUTO_REJECT)


def refund_cycle(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    employee: int | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Merge requests, record decisions and reject undecided late requests, all in one snapshot.

    Returns the pledges to known projects that have a request or a decision after the run. `source`
    is the decision's origin: stored, submitted, auto, or pending if there is none. A decision on a
    pledge to an unknown project is quarantined as `no_project` instead of being stored.
    """
    validate = partial(vet_inserts, table="refunds", first=[NO_PROJECT])
    decision_step = replace(get_step("decide_refund"), vet=validate)

    def run_cycle(draft: Draft, writes_df: DataFrame) -> None:
        run_steps(draft, writes_df, [get_step("request_refund")])
        draft.write_tables("requested")
        run_steps(draft, writes_df, [decision_step])
        _reject_overdue(draft, employee, today)

    predicate = action_filter(["request_refund", "decide_refund"])
    settings = f"{today}-{employee}"
    commit = commit_journal(
        spark, "refund_cycle", data, out, journal, run_cycle, predicate, settings
    )
    decisions_by_source = {
        "submitted": commit.outcomes("decide_refund").where(IS_KEPT),
        "auto": commit.outcomes(_AUTO_REJECT),
    }
    sources_df = union_all(
        df.selectExpr("email", "pid", f"'{source}' AS source")
        for source, df in decisions_by_source.items()
    )
    decisions_df = commit.table("refunds").join(sources_df, ["email", "pid"], "left")
    refund_pledges_df = (
        commit.table("backs")
        .join(decisions_df.withColumnRenamed("pid", "id"), ["email", "id"], "left")
        .where("request IS NOT NULL OR decided IS NOT NULL")
    )
    source_expr = "coalesce(source, if(decided IS NULL, 'pending', 'stored')) AS source"
    return lookup(
        refund_pledges_df, commit.table("projects"), "id", "left_semi"
    ).selectExpr("email", "id", "request", "eid", "decided", "accepted", source_expr)


def _reject_overdue(draft: Draft, employee: int | None, today: date) -> None:
    tables = Tables.drafted(draft)
    overdue_df = find_overdue_requests(tables, today)
    employees_df = (
        tables.employees
        if employee is None
        else tables.employees.where(f"id = {employee:d}")
    )
    employee_id = employees_df.selectExpr("min(id)").first()[0]
    if employee_id is None and not overdue_df.isEmpty():
        raise UnknownEmployeeError(
            f"rejections are due, but the employee is unknown: {employee}"
        )
    rejections_df = overdue_df.selectExpr(
        "email",
        "pid",
        f"CAST({'NULL' if employee_id is None else employee_id} AS bigint) AS eid",
        f"{sql_date(today)} AS decided",
        "false AS accepted",
    )
    rejection_files = draft.write(f"outcomes/{_AUTO_REJECT}", rejections_df)
    draft.replace(f"outcomes/{_AUTO_REJECT}", rejection_files)
    draft.append("refunds", rejection_files.read(draft.spark))
