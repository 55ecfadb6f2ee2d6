"""String length limits from the strict schema, applied to table rows and journal writes.

Lengths are measured in code points. As with VARCHAR(n), a value is truncated if only trailing
spaces exceed the limit, and rejected otherwise. Keys used to look up the target row aren't checked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from pledgelake.functions.conditions import case_when, earns_role, matching_labels
from pledgelake.policy import ROLE_KINDS
from pledgelake.schema import TABLES
from pledgelake.sources.journal import (
    ACTIONS,
    INSERTS,
    REKEYS,
    ROW_INSERT_TARGETS,
    SUBMISSIONS,
    JournalKind,
    journal_field,
)


def apply_length_limits(
    writes: DataFrame, limits: Mapping[str, int | str]
) -> DataFrame:
    """Truncate excess trailing spaces and add the sorted field-name arrays `refused` and `cut`.

    Each limit is an integer or a SQL expression that is null for rows where no limit applies.
    """
    reject_conditions = {}
    truncate_conditions = {}
    select_exprs = {}
    for field, limit in sorted(limits.items()):
        value = "tier" if field == "names" else field
        too_long = f"char_length(rtrim({value})) > {limit}"
        is_padded = f"char_length({value}) > {limit} AND NOT {too_long}"
        truncated = f"if({is_padded}, left({value}, {limit}), {value})"
        if field == "names":
            too_long, is_padded = (
                f"exists(names, tier -> {cond})" for cond in (too_long, is_padded)
            )
            truncated = f"transform(names, tier -> {truncated})"
        reject_conditions[field], truncate_conditions[field], select_exprs[field] = (
            too_long,
            is_padded,
            f"{truncated} AS {field}",
        )
    return writes.selectExpr(
        *(select_exprs.get(field, field) for field in writes.columns),
        f"{matching_labels(reject_conditions)} AS refused",
        f"{matching_labels(truncate_conditions)} AS cut",
    )


def apply_table_length_limits(table: str, df: DataFrame) -> DataFrame:
    """Apply a table's length limits to new rows and add a `too_long` flag for validation."""
    truncated = apply_length_limits(df, TABLES[table].max_chars)
    return truncated.selectExpr(*df.columns, "size(refused) > 0 AS too_long")


def pending_within_limits(journal: DataFrame, action: str) -> DataFrame:
    """Like `journal.pending`, but apply length limits and add a `too_long` flag for validation."""
    table = ACTIONS[action].table
    columns = ACTIONS[action].columns
    select_exprs = (f"{journal_field(table, column)} AS {column}" for column in columns)
    writes = apply_length_limits(
        journal.where(f"action = '{action}'"), journal_limits(SUBMISSIONS)
    )
    return writes.selectExpr(
        "seq", *select_exprs, "size(refused) > 0 AS too_long"
    ).distinct()


def journal_limits(kind: JournalKind) -> dict[str, str]:
    """Map each journal text field to a SQL expression for its target column's length limit."""
    limits = _limits_by_action() if kind == SUBMISSIONS else _limits_by_target()
    return {field: case_when(kind.selector, cases) for field, cases in limits.items()}


def _limits_by_target() -> dict[str, dict[str, object]]:
    limits: dict[str, dict[str, object]] = defaultdict(dict)
    for table in ROW_INSERT_TARGETS:
        for column, max_length in TABLES[table].max_chars.items():
            limits[column][table] = max_length
    return limits


def _limits_by_action() -> dict[str, dict[str, object]]:
    limits: dict[str, dict[str, object]] = defaultdict(dict)
    for name, action in ACTIONS.items():
        table = TABLES[action.table]
        for column, max_length in table.max_chars.items():
            if name in REKEYS and column in table.key:
                limits[action.columns[-1]][name] = max_length
            elif column in action.columns and (
                name in INSERTS or column not in table.key
            ):
                limits[column][name] = max_length
    for role in ROLE_KINDS:
        for column in TABLES[role].values:
            max_length = TABLES[role].max_chars[column]
            fallback = limits[column].get("add_user", "NULL")
            limits[column][
                "add_user"
            ] = f"if({earns_role(role)}, {max_length}, {fallback})"
    limits["names"]["add_project"] = TABLES["rewards"].max_chars["name"]
    return limits
