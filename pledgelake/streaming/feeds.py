"""File stream sources with an exactly-once merge of each micro-batch into a snapshot store."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from pledgelake.operators.joins import lookup, semi_join
from pledgelake.schema import to_ddl
from pledgelake.session import new_scratch_folder
from pledgelake.sources import folders, footers
from pledgelake.sources.journal import SUBMISSIONS
from pledgelake.sources.snapshots import Draft, SnapshotStore
from pledgelake.sources.tables import Changes, Tables
from pledgelake.sources.upserts import KeyedTable

Merge = Callable[[Draft, DataFrame], None]

# Maximum number of project ids in a pushed-down IN filter.
MAX_LISTED_PROJECTS = 10_000


def read_feed(
    spark: SparkSession,
    schema: str | StructType,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # The file source only accepts a directory or a glob, so express the file as a glob.
        parent_dir, _, file_name = folders.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


class Feed:
    """A streaming Parquet source that validates each file against the declared columns.

    A mismatch raises SchemaError before the file is recorded in the stream's checkpoint.

    Attributes:
        rows: the streaming DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: Mapping[str, str],
        path: str,
        files_per_batch: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._verified = None
        self._expected = footers.build_expected_schema(spark, path, columns)
        self._verify()
        self.rows = read_feed(spark, to_ddl(columns), path, files_per_batch)

    def consume(
        self, rows: DataFrame, job: str, out: str | None, merge_fn: Merge
    ) -> SnapshotStore:
        """Merge `rows` derived from this feed into the store `out`, one snapshot per micro-batch.

        Spark replays the last batch after a restart. The batch is skipped if its id is already
        committed; otherwise, no output from the earlier attempt is visible.
        """
        store = SnapshotStore(self._spark, out or new_scratch_folder(self._spark, job))
        # Spark lists a run's files at startup, and one may have arrived since the last validation.
        verify_once = cache(self._verify)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            snapshot = store.current()
            if snapshot.applied.get(job, -1) < batch_id:
                verify_once()
                draft = Draft(store, snapshot, f"{job}-{batch_id}")
                merge_fn(draft, batch)
                draft.commit({job: batch_id})

        writer = rows.writeStream.foreachBatch(commit_batch).trigger(availableNow=True)
        writer.start(
            checkpointLocation=f"{store.folder}/offsets/{job}"
        ).awaitTermination()
        return store

    def _verify(self) -> None:
        fingerprint = folders.fingerprint(self._spark, self._path)
        if fingerprint != self._verified:
            footers.validate_tables(self._spark, self._expected)
            self._verified = fingerprint


def journal_feed(
    spark: SparkSession, data: str, source: str | None, files_per_batch: int | None
) -> Feed:
    return Feed(
        spark, SUBMISSIONS.columns, SUBMISSIONS.path(data, source), files_per_batch
    )


def deduplicate_across_batches(
    draft: Draft, seen: KeyedTable, writes: DataFrame
) -> DataFrame:
    """Upsert into `seen` and return the `writes` not in an earlier batch. Expects distinct rows."""
    # The lower bound is pushed down to the Parquet scan, which skips older data.
    is_recent = col("seq") >= writes.selectExpr("min(seq)").scalar()
    duplicates = (
        seen.rows_for(draft, writes.selectExpr("seq"))
        .where(is_recent)
        .selectExpr("seq")
    )
    return seen.upsert(draft, lookup(writes, duplicates, "seq", "left_anti"))


def get_time_bounds(rows: DataFrame, start: str, end: str) -> tuple[Column, Column]:
    """Return min(`start`) and max(`end`) as literals for predicate pushdown, or nulls if empty.

    Times are epoch microseconds because Spark doesn't push down filters on TIMESTAMP_NTZ.
    """
    min_start, max_end = rows.agg(F.min(start), F.max(end)).first()
    return lit(min_start).cast("long"), lit(max_end).cast("long")


def build_project_filter(batch: DataFrame) -> str:
    """Build a SQL predicate on `id` that matches at least the project ids in the batch.

    The ids are pushed down as an IN list, so Parquet dictionary filtering skips row groups without
    a match. In a clustered store that is nearly all of them, however widely the ids are spread.
    With too many ids to list, the predicate matches every row and pruning is left to the Bloom
    filter on the batch's keys.
    """
    id_rows = batch.select("id").dropna().distinct().take(MAX_LISTED_PROJECTS + 1)
    if len(id_rows) > MAX_LISTED_PROJECTS:
        return "true"
    id_list = ", ".join(f"{row.id:d}L" for row in id_rows)
    return f"id IN ({id_list or 'NULL'})"


def prune_tables_for_pledges(tables: Tables, pledges: DataFrame) -> Tables:
    """Prune the tables to the rows these pledges can join to, keeping small batches cheap."""
    project_filter = expr(build_project_filter(pledges))
    project_ids = pledges.select("id")
    pruned_tables = {
        "backers": semi_join(tables.backers, pledges.select("email")),
        "projects": semi_join(tables.projects, project_ids),
        "rewards": semi_join(tables.rewards.where(project_filter), project_ids),
        "backs": tables.backs.where(project_filter),
    }
    return tables.changed(Changes(replaced=pruned_tables))
