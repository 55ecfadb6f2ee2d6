"""Jobs that apply the journal's updates, key changes and deletes to stored rows.

All of them validate their writes against the pre-batch state of the tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.verdicts import FAILED, IS_KEPT
from pledgelake.operators.joins import union_all
from pledgelake.plans.steps import (
    Step,
    commit_action,
    commit_actions,
    commit_journal,
    run_steps,
)
from pledgelake.sources.journal import DELETE, UPDATES
from pledgelake.writes.deletes import apply_project_removals, vet_project_removals
from pledgelake.writes.updates import get_latest_updates, with_final_value

EDIT_ACTIONS = ("edit_user", "edit_project", "edit_pledge")


def edit_users(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Merge name and card changes into users, and return only the users whose values changed."""
    commit = commit_action(spark, "edit_user", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("edit_user")
    return (
        get_latest_updates(outcomes_df, "users")
        .selectExpr("email", "last.*")
        .selectExpr(
            "email",
            "seq AS applied_seq",
            "name",
            "cc1",
            "cc2",
            "name <> previous.name AS name_changed",
            "NOT (cc1 <=> previous.cc1 AND cc2 <=> previous.cc2) AS cards_changed",
        )
        .where("name_changed OR cards_changed")
    )


def edit_projects(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Merge edits into projects, and return all projects after the merge.

    `applied_seq` is the latest accepted edit, if any, and `failed_edits` counts the invalid ones.
    Existing pledges aren't revalidated against new dates.
    """
    commit = commit_action(spark, "edit_project", data, out, journal, limit_lengths)
    edit_stats_df = (
        commit.outcomes("edit_project")
        .groupBy("id")
        .agg(
            expr(f"max(seq) FILTER (WHERE {IS_KEPT}) AS applied_seq"),
            expr(f"count_if(outcome = '{FAILED}') AS failed_edits"),
        )
    )
    return (
        commit.table("projects")
        .join(edit_stats_df, "id", "left")
        .fillna(0, ["failed_edits"])
    )


def edit_pledges(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Merge edits into pledges. `final_amount` is the pledge's amount after the whole batch.

    Every change to a pledge must pass the refund request rule, so an edit without a valid
    request is skipped. The rules for new pledges aren't reapplied.
    """
    commit = commit_action(spark, "edit_pledge", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("edit_pledge")
    return with_final_value(outcomes_df, "backs", "amount").selectExpr(
        "seq", "email", "id AS pid", "outcome", "reason", "final_amount"
    )


def update_rows(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Apply user, project and pledge edits in one snapshot, and return each edit's outcome."""
    commit = commit_actions(
        spark, "update_rows", EDIT_ACTIONS, data, out, journal, limit_lengths
    )
    return union_all(
        commit.outcomes(action).selectExpr(
            "seq", f"'{UPDATES[action].table}' AS table_name", "outcome", "reason"
        )
        for action in EDIT_ACTIONS
    )


def rekey_users(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Change emails and cascade to roles and projects, unless a user is verified or has pledges."""
    outcomes_df = commit_action(spark, "rekey_user", data, out, journal).outcomes(
        "rekey_user"
    )
    cascaded_expr = "backers_moved + creators_moved + projects_moved AS cascaded"
    return outcomes_df.selectExpr(
        "seq", "email", "new_key", "outcome", "reason", cascaded_expr
    )


def rekey_project_types(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Rename project types and cascade the change to their projects."""
    outcomes_df = commit_action(spark, "rekey_type", data, out, journal).outcomes(
        "rekey_type"
    )
    return outcomes_df.selectExpr(
        "seq", "name", "new_key", "outcome", "reason", "projects_moved AS cascaded"
    )


def rekey_projects(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Change project ids and cascade to rewards and updates, unless a project has pledges."""
    outcomes_df = commit_action(spark, "rekey_project", data, out, journal).outcomes(
        "rekey_project"
    )
    return outcomes_df.selectExpr(
        "seq",
        "id AS pid",
        "new_pid",
        "outcome",
        "reason",
        "rewards_moved",
        "updates_moved",
    )


def delete_rows(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Delete rows by key from any table. `blockers` counts the rows that prevent a delete."""
    outcomes_df = commit_action(spark, DELETE, data, out, journal).outcomes(DELETE)
    return outcomes_df.selectExpr("seq", "target", "outcome", "blockers")


def delete_projects_cascade(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Delete projects together with their rewards and updates, unless they have pledges."""

    def select_project_ids(writes_df: DataFrame) -> DataFrame:
        return writes_df.where("pid IS NOT NULL").selectExpr("pid AS id").distinct()

    job = "remove_project"
    predicate = f"action = '{DELETE}' AND target = 'projects'"
    step = Step(job, select_project_ids, vet_project_removals, apply_project_removals)
    apply_batch = partial(run_steps, steps=[step])
    outcomes_df = commit_journal(
        spark, job, data, out, journal, apply_batch, predicate
    ).outcomes(job)
    return outcomes_df.selectExpr(
        "id AS pid", "outcome", "rewards_deleted", "updates_deleted", "blocking_pledges"
    )
