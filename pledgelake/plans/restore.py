"""Job that restores an unvalidated export into a store, enforcing every declared constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.verdicts import IS_KEPT
from pledgelake.operators.joins import union_all
from pledgelake.plans.steps import StoreInUseError, commit_once
from pledgelake.schema import TABLES, group_by_dependency_level
from pledgelake.session import run_concurrently
from pledgelake.sources import folders
from pledgelake.sources.files import Files, read_validated
from pledgelake.sources.journal import to_journal_exprs, to_table_exprs
from pledgelake.sources.raw_export import (
    RAW_EXPORT_COLUMNS,
    UNKNOWN_TABLE,
    export_path,
    split_by_table,
)
from pledgelake.sources.snapshots import Draft
from pledgelake.sources.tables import Tables
from pledgelake.writes.inserts import validate_constraints
from pledgelake.writes.lengths import apply_table_length_limits

QUARANTINE_PATH = "quarantine/restore_export"


def restore_export(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    export: str | None = None,
    limit_lengths: bool = False,
) -> DataFrame:
    """Load an unvalidated export into a new store, and return the quarantined rows.

    `export` defaults to `<data>/raw_export.parquet`. Parents load first, and each table loads in
    `row_id` order. A row's `reason` is the first match among unknown_table, too_long (only with
    `limit_lengths`), not_null, check, primary_key and foreign_key. A later row may reuse a rejected
    row's key; otherwise the rejection cascades to its children. Business rules aren't applied.

    `quarantine/restore_export` holds the rejected rows with their values.
    """
    path = export_path(data, export)
    raw_df = read_validated(spark, path, RAW_EXPORT_COLUMNS)

    def restore_tables(draft: Draft) -> None:
        if draft.base.version:
            raise StoreInUseError(
                f"{out} already holds tables: restore into a new store"
            )
        export_dfs = split_by_table(draft, raw_df)
        loaded_dfs = {}
        rejected_dfs = [
            export_dfs[UNKNOWN_TABLE].selectExpr("*", f"'{UNKNOWN_TABLE}' AS reason")
        ]

        def validate_table(name: str) -> tuple[Files, Files]:
            df = export_dfs[name].selectExpr(
                "row_id AS seq", "table_name", *to_table_exprs(name)
            )
            df = apply_table_length_limits(name, df) if limit_lengths else df
            validated_df = validate_constraints(
                Tables.of(spark, **loaded_dfs), df, name
            )
            return draft.write_split(f"vetted/{name}", validated_df, IS_KEPT)

        for level in group_by_dependency_level(TABLES):
            for name, (valid_files, rejected_files) in run_concurrently(
                spark, validate_table, level
            ).items():
                loaded_dfs[name] = valid_files.read(spark).select(*TABLES[name].columns)
                draft.replace(name, loaded_dfs[name])
                select_exprs = [
                    "seq AS row_id",
                    "table_name",
                    *to_journal_exprs(name),
                    "reason",
                ]
                rejected_dfs.append(
                    rejected_files.read(spark).selectExpr(*select_exprs)
                )
        draft.append(QUARANTINE_PATH, union_all(rejected_dfs))

    batch_id = f"{folders.fingerprint(spark, path)} {limit_lengths=}"
    commit = commit_once(spark, "restore_export", None, out, restore_tables, batch_id)
    return commit.table(QUARANTINE_PATH).select("row_id", "table_name", "reason")
