"""Jobs that load, profile, store and compact a full table set, and purge its orphan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.conditions import any_of, matching_labels
from pledgelake.functions.money import MONEY_TOTAL
from pledgelake.operators.joins import lookup, union_all
from pledgelake.plans.steps import (
    CommitResult,
    commit_once,
    own_all_tables,
    record_outcomes,
)
from pledgelake.schema import MONEY, TABLES, Table, group_by_dependency_level
from pledgelake.session import run_concurrently, new_scratch_folder
from pledgelake.sources.files import Files
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS
from pledgelake.sources.snapshots import Draft, SnapshotStore
from pledgelake.sources.tables import (
    get_expected_schemas,
    get_table_files,
    verify_schemas,
)

# The column used to report each table's date range.
_PRIMARY_DATE_COLUMNS = {
    "verifies": "verified",
    "projects": "created",
    "updates": "posted",
    "backs": "backing",
    "refunds": "decided",
}


def load_tables(spark: SparkSession, data: str) -> DataFrame:
    """Validate all table schemas and return row, null and exact distinct counts per column.

    Raises a SchemaError that names any missing table, and any file with its missing or mistyped
    columns.
    """
    verify_schemas(spark, data)
    files = get_table_files(spark, data)

    def profile_table(table: Table) -> DataFrame:
        stats_exprs = ", ".join(
            f"struct('{column}' AS column_name, {position} AS position,"
            f" '{data_type}' AS data_type, count(*) AS n_rows,"
            f" count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct)"
            for position, (column, data_type) in enumerate(
                table.columns.items(), start=1
            )
        )
        stats_df = (
            files[table.name].read(spark).selectExpr(f"array({stats_exprs}) AS columns")
        )
        return stats_df.selectExpr(f"'{table.name}' AS table_name", "inline(columns)")

    return union_all(profile_table(table) for table in TABLES.values())


def inspect_files(spark: SparkSession, data: str) -> DataFrame:
    """Report each export file's row count, row groups and `faults`, reading only the footers.

    A load stops at a table's first few invalid files, whereas this reports all of them.
    """
    return union_all(
        expected.report(spark) for expected in get_expected_schemas(spark, data)
    )


def store_tables(spark: SparkSession, data: str, out: str) -> CommitResult:
    """Validate the tables in `data` and commit a copy as the current snapshot of `out`."""
    batch_id = f"version {SnapshotStore(spark, out).current().version}"
    return commit_once(
        spark, "store_tables", data, out, own_all_tables, batch_id, replace=True
    )


def compact_tables(spark: SparkSession, store: str) -> CommitResult:
    """Compact all of a store's tables into evenly sized files, sorted per `sources.layout`."""

    def compact(draft: Draft) -> None:
        # Pledge totals are recomputed along with their source table.
        for name in draft.base.tables.keys() - {PLEDGE_TOTALS}:
            draft.compact(name)

    return commit_once(spark, "compact_tables", store, store, compact)


def compact_store(spark: SparkSession, data: str) -> DataFrame:
    """Compact a store's small files and deletes into clustered files, and summarise each table."""
    return _summarize_commit(compact_tables(spark, data))


def save_tables(spark: SparkSession, data: str, *, out: str | None = None) -> DataFrame:
    """Store the tables as a snapshot, cluster it in place, and summarise what was written.

    Clustering lets filters on dates, project types and keys skip most files. The summary gives
    each table's row count, money column total and date range, for reconciliation against the
    source.
    """
    store_path = out or new_scratch_folder(spark, "save_tables")
    store_tables(spark, data, store_path)
    return compact_store(spark, store_path)


def purge_orphans(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Remove rows whose parent is missing, and cascade the removal to their descendants.

    Removed rows go to `quarantine/orphans/<table>` with the names of their missing parents.
    Returns per-table counts of `direct` orphans, `indirect` orphans and retained rows.
    """

    def purge(draft: Draft) -> None:
        for level in group_by_dependency_level(TABLES):
            splits = run_concurrently(
                spark, lambda name: _split_valid_rows(draft, name), level
            )
            for name, (valid_files, orphan_files) in splits.items():
                record_outcomes(draft, f"orphans/{name}", valid_files, orphan_files)
                draft.replace(name, valid_files)

    commit = commit_once(spark, "purge_orphans", data, out, purge)
    return union_all(
        commit.outcomes(f"orphans/{name}").selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            "count_if(direct) AS direct",
            "count_if(lost_parents <> '' AND NOT direct) AS indirect",
            "count_if(lost_parents = '') AS kept",
        )
        for name in TABLES
    )


def _summarize_commit(commit: CommitResult) -> DataFrame:
    def summarize_table(table: Table) -> DataFrame:
        money_expr = next(
            (name for name, dtype in table.columns.items() if dtype == MONEY), "NULL"
        )
        date_expr = f"CAST({_PRIMARY_DATE_COLUMNS.get(table.name, 'NULL')} AS date)"
        return commit.table(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS n_rows",
            f"CAST(sum({money_expr}) AS {MONEY_TOTAL}) AS money_total",
            f"min({date_expr}) AS first_day",
            f"max({date_expr}) AS last_day",
        )

    return union_all(summarize_table(table) for table in TABLES.values())


def _split_valid_rows(draft: Draft, table_name: str) -> tuple[Files, Files]:
    """Split a table into valid and orphan rows. Its parent tables must be processed first."""
    table = TABLES[table_name]
    df = draft.read(table_name)
    for fk in table.parents:
        parent_df = draft.read(f"outcomes/orphans/{fk.parent}").selectExpr(
            *fk.parent_key, f"lost_parents = '' AS {fk.parent}_kept"
        )
        df = lookup(df, parent_df, fk.columns, "left")
    missing_parents = matching_labels(
        {fk.parent: f"{fk.parent}_kept IS NOT TRUE" for fk in table.parents}
    )
    flagged_df = df.selectExpr(
        *table.columns,
        f"array_join({missing_parents}, ',') AS lost_parents",
        f"{any_of(f'{fk.parent}_kept IS NULL' for fk in table.parents)} AS direct",
    )
    return draft.write_split(f"tables/{table_name}", flagged_df, "lost_parents = ''")
