"""Jobs that insert the journal's new rows into the stored tables.

Each returns one row per write, with the `outcome` and the first `reason` that applies.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.conditions import earns_role, is_one_of
from pledgelake.functions.money import MONEY_TOTAL, total_or_zero
from pledgelake.functions.verdicts import IS_KEPT, SKIPPED, Rule, with_verdict
from pledgelake.operators.joins import union_all
from pledgelake.operators.lineage import materialize
from pledgelake.plans.steps import (
    Step,
    commit_action,
    commit_actions,
    commit_journal,
    action_filter,
    own_all_tables,
    run_steps,
    get_step,
)
from pledgelake.schema import group_by_dependency_level
from pledgelake.session import run_concurrently
from pledgelake.sources.journal import (
    INSERTS,
    ROW_INSERT_TARGETS,
    ROW_INSERTS,
    to_table_exprs,
    pending,
    read_journal,
)
from pledgelake.sources.snapshots import Draft
from pledgelake.sources.tables import Changes, Tables, open_tables
from pledgelake.writes.ids import with_ids
from pledgelake.writes.inserts import apply_inserts, vet_inserts
from pledgelake.writes.lengths import apply_table_length_limits
from pledgelake.writes.rules import TIER_MINIMUMS

# Parents load before their children. Actions within a stage are independent of each other.
LOAD_STAGES = (
    ("add_user", "add_employee"),
    ("add_verification", "add_type"),
    ("add_project",),
    ("add_pledge",),
)

SINGLE_ROW_INSERTS = tuple(
    name for name in INSERTS if name not in ("add_user", "add_project")
)
AUTO_ID_INSERTS = ("add_employee", "add_project")


def add_users(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Atomically insert each new user together with the role rows for their user kind."""
    commit = commit_action(spark, "add_user", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("add_user")
    return outcomes_df.selectExpr(
        "seq",
        "email",
        "outcome",
        "reason",
        f"{IS_KEPT} AND {earns_role('backers')} AS is_backer",
        f"{IS_KEPT} AND {earns_role('creators')} AS is_creator",
    )


def add_projects(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Atomically insert each new project together with its reward tiers.

    `tiers` counts the inserted rewards and `tier_total` sums their minimum amounts.
    """
    commit = commit_action(spark, "add_project", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("add_project")
    tier_total_expr = (
        f"aggregate({TIER_MINIMUMS}, CAST(0 AS {MONEY_TOTAL}),"
        f" (total, min_amt) -> CAST(total + min_amt AS {MONEY_TOTAL}))"
    )
    return outcomes_df.selectExpr(
        "seq",
        "id AS pid",
        "outcome",
        "reason",
        f"if({IS_KEPT}, size(names), 0) AS tiers",
        f"{total_or_zero(f'if({IS_KEPT}, {tier_total_expr}, NULL)')} AS tier_total",
    )


def add_pledges(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Insert pledges that fall within their project's dates and meet their reward's minimum.

    A backer can pledge once per project. A `request` on a new pledge isn't validated.
    """
    commit = commit_action(spark, "add_pledge", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("add_pledge")
    return outcomes_df.selectExpr("seq", "email", "id AS pid", "outcome", "reason")


def verify_users(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Insert identity verifications, at most one per user. The user and employee must exist."""
    commit = commit_action(spark, "add_verification", data, out, journal, limit_lengths)
    return commit.outcomes("add_verification").selectExpr(
        "seq", "email", "id AS eid", "outcome", "reason"
    )


def post_updates(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Insert creators' project updates. `chars` is the length of each stored message."""
    outcomes_df = commit_action(spark, "add_update", data, out, journal).outcomes(
        "add_update"
    )
    length_expr = f"if({IS_KEPT}, char_length(message), NULL) AS chars"
    return outcomes_df.selectExpr(
        "seq", "id AS pid", "posted", "outcome", "reason", length_expr
    )


def add_employees(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Insert new employees that have a unique id and a positive salary."""
    commit = commit_action(spark, "add_employee", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("add_employee")
    return outcomes_df.selectExpr("seq", "id AS eid", "outcome", "reason")


def add_project_types(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Insert new project types that have a unique name and reference an existing employee."""
    commit = commit_action(spark, "add_type", data, out, journal, limit_lengths)
    outcomes_df = commit.outcomes("add_type")
    return outcomes_df.selectExpr("seq", "name", "id AS eid", "outcome", "reason")


def append_rows(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Apply all single-row inserts in one snapshot, validated against the pre-batch tables."""
    commit = commit_actions(
        spark, "append_rows", SINGLE_ROW_INSERTS, data, out, journal, limit_lengths
    )
    return union_all(
        commit.outcomes(action).selectExpr(
            "seq", f"'{INSERTS[action].table}' AS table_name", "outcome", "reason"
        )
        for action in SINGLE_ROW_INSERTS
    )


def bulk_load(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Load users, employees, verifications, types, projects and pledges, in that order.

    Each stage sees the rows inserted by earlier stages, so a new user can launch a project that
    another new user backs. Stores all eleven tables and returns the counts per action.
    """

    def run_stages(draft: Draft, writes_df: DataFrame) -> None:
        for stage in LOAD_STAGES:
            run_steps(
                draft, writes_df, [get_step(action, limit_lengths) for action in stage]
            )
        own_all_tables(draft)

    actions = [action for stage in LOAD_STAGES for action in stage]
    commit = commit_journal(
        spark,
        "bulk_load",
        data,
        out,
        journal,
        run_stages,
        action_filter(actions),
        f"{limit_lengths=}",
    )
    return union_all(
        commit.outcomes(action).selectExpr(
            f"'{action}' AS action",
            "count(*) AS offered",
            f"count_if({IS_KEPT}) AS accepted",
            f"count_if(NOT {IS_KEPT}) AS rejected",
        )
        for action in actions
    )


def assign_ids(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Assign sequential ids to new employees and projects that don't have one.

    Nothing is validated or stored, so a write that later fails still consumes its id.
    """
    tables = open_tables(spark, data)
    writes_df = read_journal(spark, data, journal)

    def generate_ids(action: str) -> DataFrame:
        table = INSERTS[action].table
        return with_ids(tables, pending(writes_df, action, ["id"]), table).selectExpr(
            "seq", f"'{table}' AS table_name", "id", "assigned"
        )

    return union_all(run_concurrently(spark, generate_ids, AUTO_ID_INSERTS).values())


def load_with_generated_ids(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Insert new employees and projects, generating missing ids as `assign_ids` does.

    `generated` flags generated ids, and `tiers` counts the rewards inserted for each project.
    """

    def build_auto_id_step(action: str) -> Step:
        step = get_step(action, limit_lengths)
        table = INSERTS[action].table

        def validate_with_ids(tables: Tables, batch_df: DataFrame) -> DataFrame:
            return step.vet(tables, materialize(with_ids(tables, batch_df, table)))

        return replace(step, vet=validate_with_ids)

    job = "load_with_generated_ids"
    predicate = action_filter(AUTO_ID_INSERTS)
    apply_batch = partial(
        run_steps, steps=[build_auto_id_step(action) for action in AUTO_ID_INSERTS]
    )
    commit = commit_journal(
        spark, job, data, out, journal, apply_batch, predicate, f"{limit_lengths=}"
    )
    tier_count_exprs = {
        "add_employee": "0",
        "add_project": f"if({IS_KEPT}, size(names), 0)",
    }
    return union_all(
        commit.outcomes(action).selectExpr(
            "seq",
            f"'{INSERTS[action].table}' AS table_name",
            "id",
            "assigned AS generated",
            "outcome",
            "reason",
            f"{tier_count_exprs[action]} AS tiers",
        )
        for action in AUTO_ID_INSERTS
    )


def insert_rows(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Insert individual rows, such as an additional project reward or a second user role.

    The `journal`, by default `<data>/row_inserts.parquet`, names each row's table in `target`;
    unknown targets are skipped. The result is equivalent to inserting row by row in `seq` order,
    so a parent must already be stored or be accepted at a lower `seq`. A role or reward can't
    precede its parent, so a user or project is accepted only if such a child is already stored
    as an orphan.
    """

    def build_insert_step(table: str, inserted_dfs: dict[str, DataFrame]) -> Step:
        def select_rows(writes_df: DataFrame) -> DataFrame:
            df = writes_df.where(f"target = '{table}'")
            df = df.selectExpr("seq", "target", *to_table_exprs(table)).distinct()
            return apply_table_length_limits(table, df) if limit_lengths else df

        validate = partial(vet_inserts, table=table, added=inserted_dfs)
        return Step(
            f"insert_{table}",
            select_rows,
            validate,
            partial(apply_inserts, table=table),
        )

    is_unknown_target = f"({is_one_of('target', ROW_INSERT_TARGETS)}) IS NOT TRUE"
    unknown_target_step = Step(
        "insert_unknown",
        lambda writes_df: writes_df.where(is_unknown_target).distinct(),
        lambda _, df: with_verdict(
            df, [Rule(SKIPPED, "unknown_target", "true")], df.columns
        ),
        lambda *_: Changes(),
    )

    def run_inserts(draft: Draft, writes_df: DataFrame) -> None:
        inserted_dfs: dict[str, DataFrame] = {}
        for level in group_by_dependency_level(ROW_INSERT_TARGETS):
            steps = [build_insert_step(table, inserted_dfs) for table in level]
            run_steps(
                draft,
                writes_df,
                steps if inserted_dfs else [*steps, unknown_target_step],
            )
            inserted_dfs |= {
                name: draft.read(f"outcomes/insert_{name}").where(IS_KEPT)
                for name in level
            }

    options = {"settings": f"{limit_lengths=}", "kind": ROW_INSERTS}
    commit = commit_journal(
        spark, "insert_rows", data, out, journal, run_inserts, **options
    )
    return union_all(
        commit.outcomes(f"insert_{target}").select("seq", "target", "outcome", "reason")
        for target in (*ROW_INSERT_TARGETS, "unknown")
    )
