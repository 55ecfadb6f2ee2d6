"""Versioned snapshots of a set of Parquet tables.

Parquet has no transactions, and overwriting a directory that a job also reads destroys it. Data
directories are therefore immutable, and a snapshot is a small JSON manifest that lists each
table's directories. Publishing the manifest commits all tables atomically: a job that fails
before then leaves no changes visible to readers.

    <store>/snapshots/00000002.json
    <store>/data/<draft>/<step>/attempt-0/part-*.parquet

Changes are merge-on-read: inserts append rows, deletes write delete markers, and updates do
both. A table is compacted once more than `FOLD_SHARE` of its rows are marked as deleted.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pledgelake.operators.joins import anti_join
from pledgelake.operators.screens import narrowed
from pledgelake.session import run_concurrently
from pledgelake.sources import folders
from pledgelake.sources.files import Files, write_files, write_parts, write_split
from pledgelake.sources.layout import cluster_table
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS, TOTALS_SCHEMA, entries, net

log = logging.getLogger(__name__)

Edit = Callable[[DataFrame], DataFrame]

# Maximum fraction of deleted rows before compaction, since every read joins the delete markers.
FOLD_SHARE = 0.1

# Once the totals have this many parts, the next change compacts them into one.
MAX_TOTAL_PARTS = 16


@dataclass(frozen=True)
class Snapshot:
    """One version of a store. Version 0 is the empty store.

    Attributes:
        applied: the committed offset of each job or stream, so that no input is applied twice.
    """

    version: int = 0
    tables: Mapping[str, Files] = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)


class SnapshotStore:
    """A directory of snapshots that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)

    def current(self) -> Snapshot:
        latest_path = folders.find_last_match(
            self.spark, f"{self.folder}/snapshots/*.json"
        )
        return self._load(latest_path) if latest_path else Snapshot()

    def at(self, version: int) -> Snapshot:
        return self._load(self._listing(version)) if version else Snapshot()

    def read(self, name: str) -> DataFrame:
        """A table of the current snapshot, such as `backs` or `quarantine/add_pledge`."""
        return self.current().tables[name].read(self.spark)

    def owns(self, files: Files) -> bool:
        return all(path.startswith(f"{self.folder}/data/") for path in files.paths)

    def publish(self, snapshot: Snapshot) -> None:
        """Make `snapshot` current. Raises FileExistsError if another job published its version."""
        manifest = json.dumps(asdict(snapshot), indent=1)
        folders.write_text_atomically(
            self.spark, self._listing(snapshot.version), manifest
        )
        log.info("published version %d of %s", snapshot.version, self.folder)

    def _listing(self, version: int) -> str:
        return f"{self.folder}/snapshots/{version:08d}.json"

    def _load(self, path: str) -> Snapshot:
        manifest = json.loads(folders.read_text(self.spark, path))
        tables = {
            name: Files(
                files["schema"], tuple(files["paths"]), tuple(files.get("removed", ()))
            )
            for name, files in manifest["tables"].items()
        }
        return Snapshot(manifest["version"], tables, manifest["applied"])


class Draft:
    """A snapshot staged on top of `base`, invisible to readers until it is committed.

    `run_id` identifies the job and its input. A draft with the same run ID and base reuses the
    steps that an interrupted attempt completed.
    """

    def __init__(self, store: SnapshotStore, base: Snapshot, run_id: str):
        self.spark = store.spark
        self.base = base
        self.version = base.version + 1
        self._store = store
        self._folder = f"{store.folder}/data/{self.version:08d}-{run_id}"
        self._files = dict(base.tables)
        self._unwritten: dict[str, DataFrame] = {}
        self._removals: Counter[str] = Counter()
        self._totalled = self._files.get("backs")

    def read(self, name: str) -> DataFrame:
        """Read a table, including this draft's uncommitted changes."""
        df = self._files[name].read(self.spark)
        return df.unionByName(self._unwritten[name]) if name in self._unwritten else df

    def totals(self) -> DataFrame:
        """Return `pledges` and `total` per project `id`, including uncommitted changes."""
        totals_files, deltas_df = self._totals_and_changes()
        pending_dfs = (
            [entries(self._unwritten["backs"])] if "backs" in self._unwritten else []
        )
        return net(totals_files.read(self.spark), deltas_df, *pending_dfs)

    def changed(self) -> list[str]:
        """Return the names of the tables that this draft has modified."""
        return [
            name
            for name, files in self._files.items()
            if name in self._unwritten or files != self.base.tables.get(name)
        ]

    def append(self, name: str, rows: DataFrame | Files) -> None:
        """Append rows to a table. Once the store owns the table, only the new rows are written."""
        if isinstance(rows, Files):
            self._files[name] = self._files.get(name, Files(rows.schema)) + rows
            return
        self._files.setdefault(name, Files.like(rows))
        pending_df = self._unwritten.get(name)
        self._unwritten[name] = (
            rows if pending_df is None else pending_df.unionByName(rows)
        )

    def replace(self, name: str, rows: DataFrame | Files) -> None:
        """Overwrite the table with `rows`."""
        self._unwritten.pop(name, None)
        if name in self._files:
            self._files[name] = Files(self._files[name].schema)
        self.append(name, rows)

    def remove(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match one of `keys`."""
        self._take_out(name, keys, lambda df: anti_join(df, keys))

    def patch(self, name: str, keys: DataFrame, transform: Edit) -> None:
        """Update the rows matching `keys` with `transform`, which must not modify other rows."""
        if (matched_files := self._take_out(name, keys, transform)).paths:
            self.append(name, transform(matched_files.read(self.spark)))

    def compact(self, name: str) -> None:
        """Stage a rewrite of the table in clustering order, purging its deleted rows."""
        self.replace(name, cluster_table(name, self.read(name)))

    def write(self, step: str, rows: DataFrame) -> Files:
        """Write rows immediately so that later steps can read them."""
        return write_files(rows, f"{self._folder}/{step}")

    def write_split(
        self, step: str, rows: DataFrame, condition: str
    ) -> tuple[Files, Files]:
        """Write the matching and non-matching rows for a SQL condition separately, in one pass."""
        return write_split(rows, condition, f"{self._folder}/{step}")

    def write_parts(
        self, step: str, rows: DataFrame, partition_expr: str, names: Sequence[str]
    ) -> dict[str, Files]:
        """Write rows in one pass, partitioned by a SQL expression that yields one of `names`."""
        return write_parts(rows, partition_expr, names, f"{self._folder}/{step}")

    def copy_in(self, name: str) -> None:
        """Stage a copy of the table into the store if any of its files are external."""
        if not self._store.owns(self._files[name]):
            self.replace(name, self.read(name))

    def write_tables(self, stage: str) -> None:
        """Flush the modified tables concurrently so that later steps read them from disk."""
        for name in list(self._unwritten):
            self.copy_in(name)
        pending_dfs, self._unwritten = self._unwritten, {}
        written_files = run_concurrently(
            self.spark,
            lambda name: self.write(f"{stage}/{name}", pending_dfs[name]),
            pending_dfs,
        )
        for name, files in written_files.items():
            self.append(name, files)
        if self._files.get("backs") != self._totalled:
            self._write_totals(f"{stage}/{PLEDGE_TOTALS}")

    def commit(self, offsets: Mapping[str, int] | None = None) -> Snapshot:
        """Flush pending writes, then publish all tables atomically."""
        tables_with_deletes = [
            name for name in self._removals if self._files[name].removed
        ]
        run_concurrently(self.spark, self._fold_if_due, tables_with_deletes)
        self.write_tables("tables")
        snapshot = Snapshot(
            self.version, self._files, {**self.base.applied, **(offsets or {})}
        )
        self._store.publish(snapshot)
        return snapshot

    def _take_out(self, name: str, keys: DataFrame, transform: Edit) -> Files:
        """Mark stored rows matching `keys` as deleted and return them; `transform` pending rows."""
        self.copy_in(name)
        if name in self._unwritten:
            self._unwritten[name] = transform(self._unwritten[name])
        files = self._files[name]
        if files.paths:
            self._removals[name] += 1
            step = f"removed/{name}/{self._removals[name]}"
            delete_markers = self.write(step, narrowed(files.located(self.spark), keys))
            if not delete_markers.read(self.spark).isEmpty():
                self._files[name] += Files(files.schema, removed=delete_markers.paths)
                return Files(files.schema, delete_markers.paths)
        return Files(files.schema)

    def _fold_if_due(self, name: str) -> None:
        if self._files[name].removed_share(self.spark) > FOLD_SHARE:
            log.info("folding the removed rows out of %s", name)
            self.compact(name)

    def _totals_and_changes(self) -> tuple[Files, DataFrame]:
        """Return the stored totals and unapplied deltas. Rewriting `backs` forces a recompute."""
        backs_files = self._files["backs"]
        totals_files = Files(TOTALS_SCHEMA)
        aggregated_files = Files(backs_files.schema)
        if PLEDGE_TOTALS in self._files and {*backs_files.paths} & {
            *self._totalled.paths
        }:
            totals_files = self._files[PLEDGE_TOTALS]
            aggregated_files = self._totalled
        return totals_files, entries(
            backs_files.since(self.spark, aggregated_files), "sign"
        )

    def _write_totals(self, step: str) -> None:
        totals_files, deltas_df = self._totals_and_changes()
        if len(totals_files.paths) < MAX_TOTAL_PARTS:
            self._files[PLEDGE_TOTALS] = totals_files + self.write(step, net(deltas_df))
        else:
            self._files[PLEDGE_TOTALS] = self.write(
                step, cluster_table(PLEDGE_TOTALS, self.totals())
            )
        self._totalled = self._files["backs"]
