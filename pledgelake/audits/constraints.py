"""Audits of the stored tables against the declared schema.

Parquet does not enforce constraints, and tables exported separately from a live site can be
inconsistent. A `row_key` is the row's primary key as a '|'-delimited string.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.conditions import any_null, any_of
from pledgelake.functions.keys import row_key
from pledgelake.operators.joins import lookup, union_all
from pledgelake.policy import ROLE_KINDS
from pledgelake.schema import FOREIGN_KEYS, TABLES, ForeignKey, Table
from pledgelake.sources.tables import Data, Tables, open_tables

MAX_CHARS = {name: table.max_chars for name, table in TABLES.items() if table.max_chars}


def find_orphans(tables: Tables, fk: ForeignKey, child_df: DataFrame) -> DataFrame:
    """Return child rows with no matching parent, ignoring foreign keys that contain a null."""
    non_null_df = child_df.dropna(subset=list(fk.columns))
    return lookup(non_null_df, tables.parent_keys(fk), fk.columns, "left_anti")


def foreign_key_violations(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row per stored row and missing parent. Orphaned parents count as present."""
    tables = open_tables(spark, data)
    return union_all(
        find_orphans(tables, fk, tables[fk.child]).selectExpr(
            f"'{fk.child}' AS table_name",
            f"{row_key(TABLES[fk.child])} AS row_key",
            f"'{fk.parent}' AS parent",
        )
        for fk in FOREIGN_KEYS
    )


def length_violations(
    spark: SparkSession,
    data: Data,
    *,
    limits: Mapping[str, Mapping[str, int]] = MAX_CHARS,
) -> DataFrame:
    """Find stored strings that exceed the length `limits`, keyed by table and column.

    Trailing spaces are ignored because a length-limited column truncates them instead of failing.
    """
    tables = open_tables(spark, data)

    def check_lengths(name: str, columns: Mapping[str, int]) -> DataFrame:
        # Prefilter on byte length, which is cheap and drops almost every row before the explode.
        prefilter = any_of(
            f"octet_length({column}) > {limit}" for column, limit in columns.items()
        )
        lengths = ", ".join(
            f"'{column}', char_length(rtrim({column})), {limit}"
            for column, limit in columns.items()
        )
        return (
            tables[name]
            .where(prefilter)
            .selectExpr(
                f"'{name}' AS table_name",
                f"{row_key(TABLES[name])} AS row_key",
                f"stack({len(columns)}, {lengths}) AS (column_name, chars, max_chars)",
            )
            .where("chars > max_chars")
        )

    return union_all(check_lengths(name, columns) for name, columns in limits.items())


def users_without_role(spark: SparkSession, data: Data) -> DataFrame:
    """Find users who are neither backers nor creators, which can happen after role deletions."""
    tables = open_tables(spark, data)
    with_role = union_all(tables.keys_of(role) for role in ROLE_KINDS)
    return tables.users.join(with_role, "email", "left_anti").selectExpr(
        "email", "name"
    )


def projects_without_reward(spark: SparkSession, data: Data) -> DataFrame:
    """Find projects that have no reward tier and therefore cannot accept pledges."""
    tables = open_tables(spark, data)
    with_reward = tables.rewards.selectExpr("id").distinct()
    return tables.projects.join(with_reward, "id", "left_anti").selectExpr(
        "id", "name", "email", "deadline"
    )


def constraint_violations(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row per stored row and violated schema constraint.

    `kind` is not_null, check, primary_key or foreign_key, and `subject` names the column, check,
    key or parent. A duplicate primary key is reported once. `row_key` is null if any key column
    is null.
    """
    tables = open_tables(spark, data)

    def find_table_violations(table: Table) -> DataFrame:
        df = tables[table.name]
        constraints = _get_row_constraints(table)
        stack_args = ", ".join(
            f"'{kind}', '{subject}', {expr}" for kind, subject, expr in constraints
        )
        row_violations = (
            df.where(any_of(expr for *_, expr in constraints))
            .selectExpr(
                *table.key,
                f"stack({len(constraints)}, {stack_args}) AS (kind, subject, is_broken)",
            )
            .where("is_broken")
        )
        duplicate_keys = (
            df.groupBy(*table.key)
            .count()
            .where(f"count > 1 AND NOT {any_null(table.key)}")
            .selectExpr(
                *table.key,
                "'primary_key' AS kind",
                f"'{'|'.join(table.key)}' AS subject",
            )
        )
        return union_all([row_violations, duplicate_keys]).selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_key(table)} AS row_key",
            "kind",
            "subject",
        )

    fk_violations = foreign_key_violations(spark, tables).selectExpr(
        "table_name", "row_key", "'foreign_key' AS kind", "parent AS subject"
    )
    return union_all([*map(find_table_violations, TABLES.values()), fk_violations])


def constraint_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Count violations per schema constraint, including zeros, as a quality gate for exports.

    `kind` and `subject` are as in `constraint_violations`. For duplicate primary keys, every row
    after the first counts as a violation.
    """
    tables = open_tables(spark, data)

    def count_table_violations(table: Table) -> DataFrame:
        constraints = _get_row_constraints(table)
        duplicate_count = f"count_if(NOT {any_null(table.key)}) - count(DISTINCT {', '.join(table.key)})"
        counts = [
            (kind, subject, f"count_if({expr})") for kind, subject, expr in constraints
        ]
        counts.append(("primary_key", "|".join(table.key), duplicate_count))
        structs = ", ".join(
            f"struct('{kind}' AS kind, '{subject}' AS subject, {count} AS violations)"
            for kind, subject, count in counts
        )
        summary = tables[table.name].selectExpr(f"array({structs}) AS found")
        return summary.selectExpr(f"'{table.name}' AS table_name", "inline(found)")

    def count_orphans(fk: ForeignKey) -> DataFrame:
        key_counts = tables[fk.child].groupBy(*fk.columns).count()
        return find_orphans(tables, fk, key_counts).selectExpr(
            f"'{fk.child}' AS table_name",
            "'foreign_key' AS kind",
            f"'{fk.parent}' AS subject",
            "coalesce(sum(count), 0) AS violations",
        )

    return union_all(
        [
            *map(count_table_violations, TABLES.values()),
            *map(count_orphans, FOREIGN_KEYS),
        ]
    )


def _get_row_constraints(table: Table) -> list[tuple[str, str, str]]:
    """Return (kind, subject, violation condition) for each row-level constraint."""
    null_checks = [
        ("not_null", column, f"{column} IS NULL") for column in table.required
    ]
    return null_checks + [
        ("check", name, f"NOT ({expr})") for name, expr in table.checks.items()
    ]
