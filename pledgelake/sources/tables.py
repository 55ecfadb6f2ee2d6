"""Access to the stored tables, from either a plain export or a snapshot store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pledgelake.operators.joins import anti_join
from pledgelake.schema import TABLES, ForeignKey
from pledgelake.sources import folders
from pledgelake.sources.files import Files
from pledgelake.sources.footers import ExpectedSchema, validate_tables
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS, entries, net
from pledgelake.sources.snapshots import Draft, SnapshotStore


class Patch(NamedTuple):
    """A table update whose `edit` function modifies only the rows matching `keys`."""

    keys: DataFrame
    edit: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Changes:
    """Appends, overwrites, updates and keys to delete, grouped by table name."""

    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    patched: Mapping[str, Patch] = field(default_factory=dict)
    removed: Mapping[str, DataFrame] = field(default_factory=dict)

    def touch(self, name: str) -> bool:
        return name in {*self.appended, *self.replaced, *self.patched, *self.removed}


class Tables:
    """An immutable set of the stored tables, accessed as `tables.backs` or `tables["backs"]`.

    Tables are loaded lazily, so a job only requires the ones that it reads.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        open_totals: Callable[[], DataFrame] | None = None,
    ):
        self._open = cache(open_table)
        self._open_totals = open_totals

    @classmethod
    def drafted(cls, draft: Draft) -> Tables:
        """Return a draft's tables, each reflecting the changes made before its first access."""
        return cls(draft.read, draft.totals)

    @classmethod
    def of(cls, spark: SparkSession, **dfs: DataFrame) -> Tables:
        """Build a table set from arbitrary DataFrames. Omitted tables are empty."""
        return cls(
            lambda name: (
                dfs[name] if name in dfs else Files(TABLES[name].schema).read(spark)
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(TABLES[name].name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self[name]

    @cached_property
    def totals(self) -> DataFrame:
        """The count (`pledges`) and sum (`total`) for each project `id` that has pledges.

        Uses the store's precomputed totals if available, and otherwise aggregates `backs`.
        """
        return self._open_totals() if self._open_totals else net(entries(self.backs))

    def keys_of(self, name: str) -> DataFrame:
        return self[name].selectExpr(*TABLES[name].key)

    def parent_keys(self, foreign_key: ForeignKey) -> DataFrame:
        """Return the parent keys for a foreign key, aliased to the child's column names."""
        return self[foreign_key.parent].selectExpr(*foreign_key.parent_key)

    def changed(self, changes: Changes) -> Tables:
        """Return the tables with `changes` applied lazily. Nothing is computed or written."""

        def open_table(name: str) -> DataFrame:
            df = changes.replaced[name] if name in changes.replaced else self[name]
            df = changes.patched[name].edit(df) if name in changes.patched else df
            df = anti_join(df, changes.removed[name]) if name in changes.removed else df
            return (
                df.unionByName(changes.appended[name])
                if name in changes.appended
                else df
            )

        return Tables(open_table, None if changes.touch("backs") else self._open_totals)


Data = str | Tables


def get_table_files(spark: SparkSession, folder: str) -> dict[str, Files]:
    """Return each table's files from the current snapshot, falling back to `<name>.parquet`."""
    store = SnapshotStore(spark, folder)
    export_files = {
        name: Files(table.schema, (f"{store.folder}/{name}.parquet",))
        for name, table in TABLES.items()
    }
    return {**export_files, **store.current().tables}


def open_tables(spark: SparkSession, data: Data) -> Tables:
    """Open a directory's tables with their declared schemas, or return a `Tables` input as is.

    The first access to a table raises a SchemaError if one of its files lacks a declared column.
    """
    if isinstance(data, Tables):
        return data
    files = get_table_files(spark, data)
    external_schemas = _get_external_schemas(SnapshotStore(spark, data), files)

    def open_table(name: str) -> DataFrame:
        if name in external_schemas:
            validate_tables(spark, external_schemas[name])
        return files[name].read(spark)

    def open_totals() -> DataFrame:
        return net(files[PLEDGE_TOTALS].read(spark))

    return Tables(open_table, open_totals if PLEDGE_TOTALS in files else None)


def get_expected_schemas(
    spark: SparkSession, folder: str, *, all_tables: bool = True
) -> list[ExpectedSchema]:
    """Return an export's expected schemas, skipping missing tables unless `all_tables` is set."""
    schemas = _get_external_schemas(
        SnapshotStore(spark, folder), get_table_files(spark, folder)
    ).values()
    return [
        schema
        for schema in schemas
        if all_tables or folders.exists(spark, schema.paths[0])
    ]


def verify_schemas(
    spark: SparkSession, folder: str, *, all_tables: bool = True
) -> None:
    """Raise a SchemaError listing any export files with a missing column or a type mismatch.

    If `all_tables` is set, missing tables are also reported.
    """
    validate_tables(spark, *get_expected_schemas(spark, folder, all_tables=all_tables))


def _get_external_schemas(
    store: SnapshotStore, files: Mapping[str, Files]
) -> dict[str, ExpectedSchema]:
    """Return expected schemas for external tables. Files the store wrote need no validation."""
    return {
        name: ExpectedSchema(name, files[name].paths, table.columns)
        for name, table in TABLES.items()
        if not store.owns(files[name])
    }
