"""Merge-on-read tables that support upserts without a full rewrite for each batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.screens import narrowed
from pledgelake.sources import folders
from pledgelake.sources.files import Files
from pledgelake.sources.snapshots import Draft, SnapshotStore

# An upsert that would exceed this many parts compacts the newest ones.
MAX_PARTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table in a snapshot store that supports upserts by key.

    An upsert writes only its own rows, tagged with the snapshot version, and readers select the
    latest version of each key. A key may have several rows, which are replaced together. A row
    with a negative version is a tombstone: its key was deleted in that version.

    Attributes:
        time: a column that no upsert changes. Compacted parts are sorted by it and then by key,
            so that a time range query skips files outside the range.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time: str | None = None

    def current(self, store: SnapshotStore) -> DataFrame:
        """Return all rows as of the store's current snapshot."""
        return self._read(store.spark, store.current().tables.get(self.name))

    def rows_for(
        self, draft: Draft, keys: DataFrame, period: Column | None = None
    ) -> DataFrame:
        """Return the rows in the draft's base snapshot that match `keys` and the `period` filter.

        Both may only reference columns that no upsert changes.
        """
        return self._read(draft.spark, draft.base.tables.get(self.name), keys, period)

    def upsert(
        self, draft: Draft, rows: DataFrame, dropped: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with the same keys, and return them as written.

        Stored rows with a key in `dropped` are also deleted, even if no new row replaces them.
        """
        versioned_dfs = [rows.selectExpr("*", f"{draft.version}L AS _version")]
        if dropped is not None:
            versioned_dfs.append(
                dropped.selectExpr(*self.key, f"{-draft.version}L AS _version")
            )
        new_files = draft.write(f"upserts/{self.name}", union_all(versioned_dfs))
        all_files = (
            draft.base.tables.get(self.name, Files(new_files.schema)) + new_files
        )
        draft.replace(self.name, self._merged(draft, all_files))
        return self._read(draft.spark, new_files)

    def _read(
        self,
        spark: SparkSession,
        files: Files | None,
        keys: DataFrame | None = None,
        period: Column | None = None,
    ) -> DataFrame:
        if files is None:
            return Files(self.schema).read(spark)
        df = files.read(spark)
        if period is not None:
            df = df.where(period)
        if keys is not None:
            df = narrowed(df, keys).select(df.columns)
        if len(files.paths) > 1:
            df = self._latest(df)
        return df.where("_version > 0").drop("_version")

    def _latest(self, rows: DataFrame) -> DataFrame:
        versioned_df = rows.selectExpr("*", "abs(_version) AS _written")
        latest_df = versioned_df.groupBy(*self.key).agg(
            expr("max(_written) AS _written")
        )
        return lookup(versioned_df, latest_df, latest_df.columns, "left_semi").select(
            rows.columns
        )

    def _merged(self, draft: Draft, files: Files) -> Files:
        """Compact the newest parts if there are more than `MAX_PARTS`.

        Compaction stops at a part larger than all newer ones combined. This limits write
        amplification: a row is rewritten when its part doubles in size, not every few batches.
        """
        if len(files.paths) <= MAX_PARTS:
            return files
        sizes = [folders.size(draft.spark, path) for path in files.paths]
        start_index = len(sizes) - 2
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        df = self._latest(
            Files(files.schema, files.paths[start_index:]).read(draft.spark)
        )
        if not start_index:
            df = df.where("_version > 0")
        sort_cols = [self.time, *self.key] if self.time else self.key
        clustered_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        compacted_files = draft.write(f"merged/{self.name}", clustered_df)
        return Files(files.schema, files.paths[:start_index]) + compacted_files
