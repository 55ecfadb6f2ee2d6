"""Jobs that diff the stored tables against a newer export, or one snapshot against another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.functions.conditions import (
    any_null,
    case_when,
    is_one_of,
    matching_labels,
)
from pledgelake.functions.keys import row_key
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize
from pledgelake.plans.steps import commit_once
from pledgelake.schema import TABLES, Table
from pledgelake.sources import folders
from pledgelake.sources.files import Files, read_validated
from pledgelake.sources.journal import to_table_exprs, key_fields
from pledgelake.sources.raw_export import (
    RAW_EXPORT_COLUMNS,
    export_path,
    split_by_table,
)
from pledgelake.sources.snapshots import Draft, Snapshot, SnapshotStore


def diff_export(
    spark: SparkSession, data: str, *, out: str | None = None, export: str | None = None
) -> DataFrame:
    """List the inserts, updates and deletes that sync the stored tables to an unvalidated export.

    The `export`, by default `<data>/raw_export.parquet`, contains rows for all tables. They are
    deduplicated by key, keeping the highest `row_id`. Superseded rows, and rows with an unknown
    table or a null key column, go to `quarantine/raw_export` with their reason. The stored tables
    are not modified; `changes/<table>` in `out` has each change with its `old` and `new` values.
    """
    path = export_path(data, export)
    raw = read_validated(spark, path, RAW_EXPORT_COLUMNS)

    def write_changes(draft: Draft) -> None:
        excluded = draft.write("uncounted", _find_excluded_rows(raw))
        draft.append("quarantine/raw_export", excluded)
        superseded = excluded.read(spark).where("reason = 'superseded'")
        exported = split_by_table(draft, raw)
        for name, table in TABLES.items():
            rows = exported[name].selectExpr("row_id", *to_table_exprs(name))
            rows = rows.where(f"NOT {any_null(table.key)}").join(
                superseded, "row_id", "left_anti"
            )
            draft.replace(f"changes/{name}", _diff_rows(table, draft.read(name), rows))

    batch_id = folders.fingerprint(spark, path)
    committed = commit_once(spark, "diff_export", data, out, write_changes, batch_id)
    return union_all(
        committed.table(f"changes/{name}").selectExpr(
            *_get_output_columns(table), "row_id"
        )
        for name, table in TABLES.items()
    )


def snapshot_changes(
    spark: SparkSession,
    data: str,
    *,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """List the inserts, updates and deletes between two versions of a store.

    Defaults to the previous and current versions; version 0 is the empty store. Only net changes
    are listed, and a key change appears as a delete and an insert.
    """
    store = SnapshotStore(spark, data)
    after = store.current() if until is None else store.at(until)
    before = store.at(max(after.version - 1, 0) if since is None else since)
    return union_all(
        get_table_changes(spark, name, before, after).selectExpr(
            *_get_output_columns(table)
        )
        for name, table in TABLES.items()
    )


def get_table_changes(
    spark: SparkSession, name: str, before: Snapshot, after: Snapshot
) -> DataFrame:
    """Return a table's changed keys with their `old` and `new` values, for downstream replication.

    Unless the table was rewritten between the snapshots, only the changed rows are read.
    """
    table = TABLES[name]
    old, new = (
        snapshot.tables.get(name, Files(table.schema)) for snapshot in (before, after)
    )
    net_delta = (
        new.since(spark, old).groupBy(*table.columns).agg(expr("sum(sign) AS sign"))
    )
    return _diff_rows(
        table, net_delta.where("sign < 0"), net_delta.where("sign > 0").drop("sign")
    )


def _get_output_columns(table: Table) -> list[str]:
    key_exprs = [f"'{table.name}' AS table_name", f"{row_key(table)} AS row_key"]
    return [*key_exprs, "change", "changed_columns"]


def _find_excluded_rows(raw: DataFrame) -> DataFrame:
    """Return rows to quarantine, with their `reason`. Only keys are grouped to find duplicates."""
    key_exprs = {
        name: row_key(table, key_fields(name)) for name, table in TABLES.items()
    }
    keyed = raw.selectExpr("*", f"{case_when('table_name', key_exprs)} AS row_key")
    duplicate_keys = materialize(
        keyed.groupBy("table_name", "row_key")
        .agg(expr("max(row_id) AS last_row"), expr("count(*) AS rows"))
        .where("rows > 1")
    )
    reason = f"""
        CASE WHEN ({is_one_of("table_name", TABLES)}) IS NOT TRUE THEN 'unknown_table'
             WHEN row_key IS NULL THEN 'null_key'
             WHEN row_id < last_row THEN 'superseded' END"""
    joined = lookup(keyed, duplicate_keys, ["table_name", "row_key"], "left")
    return joined.selectExpr(*raw.columns, f"{reason} AS reason").where(
        "reason IS NOT NULL"
    )


def _diff_rows(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff rows by key. Columns of `after` that aren't in the table's schema pass through."""
    value_struct = f"struct({', '.join(table.values)})"
    passthrough_cols = [
        column for column in after.columns if column not in table.columns
    ]
    old = before.selectExpr(*table.key, f"{value_struct} AS old")
    new = after.selectExpr(*table.key, f"{value_struct} AS new", *passthrough_cols)
    diff_conditions = {
        name: f"NOT old.{name} <=> new.{name}" for name in sorted(table.values)
    }
    change_type = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    changed_cols = f"if(change = 'update', array_join({matching_labels(diff_conditions)}, ','), '')"
    return (
        old.join(new, list(table.key), "full")
        .where("NOT old <=> new")
        .selectExpr("*", f"{change_type} AS change")
        .selectExpr("*", f"{changed_cols} AS changed_columns")
    )
