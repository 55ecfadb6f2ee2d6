"""Exact deduplication of an append-only directory of documents, using stateful streaming.

State is stored in RocksDB and never expires. For each digest it holds an occurrence count and the
`doc_id` and locator (file path and row index) of the original, the first row with that digest.
Texts stay in the source files: when a new row matches a digest, the original is fetched by its
locator and the two are compared byte for byte. The result is persisted, so each match is verified
only once.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pledgelake.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    evaluate_once,
    filter_by_keep_flag,
    session_settings,
)
from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize
from pledgelake.operators.screens import KeyBloomFilter
from pledgelake.schema import to_ddl
from pledgelake.session import get_shared_folder
from pledgelake.sources import folders, footers
from pledgelake.sources.files import Files
from pledgelake.sources.snapshots import Draft, SnapshotStore
from pledgelake.streaming.feeds import read_feed

_DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string"}
_ROW_REF_TYPE = "struct<doc_id: bigint, locator: struct<file: string, place: bigint>>"
_ENTRY_SCHEMA = f"digest string, copies bigint, original {_ROW_REF_TYPE}, first_run int, last_run int"

# `other_text` is set only on a hash collision, when a row's text differs from the original's.
_EMPTY_VERDICTS = Files(f"row {_ROW_REF_TYPE}, digest string, other_text string")

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # State stores on an executor share one memory limit and are unloaded between micro-batches.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Tracking the row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def sha256(text: Column) -> Column:
    return sha2(text, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files in `source`, checkpointing to the shared directory `state`.

    Files may be added to `source` but must not be modified. The number of state partitions is fixed
    by the session's shuffle partition count at the first `catch_up`. Results are exact for any
    `digest` function, even with hash collisions.
    """

    spark: SparkSession
    source: str
    state: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Ingest new files and verify their digest matches. Retries never double-count a row.

        Previously ingested files are read only if they contain the original of a new match. Each
        task pre-aggregates its rows, so a heavily duplicated text doesn't skew one state partition.

        Raises SchemaError if a file is missing `doc_id` or `text`, since its rows would look like
        duplicates. None of them are counted, and the next call resumes once the file is fixed or
        removed.
        """
        store = self._store()
        draft = Draft(store, store.current(), secrets.token_hex(8))
        self._take_in(draft.version, files_per_batch)
        updated_entries = self._state(f"last_run = {draft.version}")
        if not updated_entries.isEmpty():
            with session_settings(self.spark, SHUFFLE_CLEANUP_CONF):
                draft.append("verdicts", self._verdicts(updated_entries))
                draft.commit()

    def entries(self) -> DataFrame:
        """Return a state snapshot: `digest`, `copies` and `original` (`doc_id` and `locator`)."""
        return self._state("digest IS NOT NULL").select("digest", "copies", "original")

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each processed row.

        Only identical texts are duplicates, with null treated as an empty string. In each group the
        row with the largest `doc_id` is kept, with null IDs sorting lowest. Fully duplicate rows
        are all counted, but only one is kept. Empty input returns no rows. Source texts aren't read.
        """
        verdicts = (
            self._store()
            .current()
            .tables.get("verdicts", _EMPTY_VERDICTS)
            .read(self.spark)
        )
        keyed_rows = verdicts.selectExpr("row", "struct(digest, other_text) AS content")
        duplicate_groups = (
            keyed_rows.groupBy("content")
            .agg(count("*").alias("copies"), F.max("row").alias("keeper"))
            .where("copies > 1")
        )
        return lookup(keyed_rows, duplicate_groups, "content", "left").selectExpr(
            "row.doc_id",
            "coalesce(keeper, row).doc_id AS keep_id",
            "coalesce(copies, 1L) AS group_size",
            "keeper IS NULL OR row = keeper AS kept",
            "content.digest",
        )

    def _store(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.state}/verdicts")

    def _take_in(self, run_id: int, files_per_batch: int | None) -> None:
        """Run the streaming query. Each committed file also gets a null-digest state entry."""
        expected_schema = footers.build_expected_schema(
            self.spark, self.source, _DOCUMENT_COLUMNS
        )
        if folders.is_file(self.spark, self.source):
            if schema_errors := footers.confirm_schema_errors(
                self.spark, expected_schema, expected_schema.paths
            ):
                raise footers.SchemaError(*schema_errors)
        entries = (
            self._located(
                _read_validated_stream(self.spark, self.source, files_per_batch)
            )
            .select(
                "row", lit(run_id).alias("run"), self.digest(col("text")).alias("own")
            )
            .selectExpr(
                "*", "stack(2, own, NULL, NULL, row.locator.file) AS (digest, file)"
            )
            .where("digest IS NOT NULL OR row.locator.place = 0")
            .groupBy("digest", "file")
            .agg(count("*"), F.min(struct("run", "row")), F.max("run"))
        )
        writer = (
            entries.writeStream.format("noop")
            .outputMode("update")
            .trigger(availableNow=True)
        )
        try:
            with session_settings(self.spark, _STATE_SETTINGS):
                writer.start(checkpointLocation=self.state).awaitTermination()
        except StreamingQueryException:
            footers.validate_tables(self.spark, expected_schema)
            raise

    def _state(self, condition: str) -> DataFrame:
        if not folders.find_last_match(self.spark, f"{self.state}/commits/[0-9]*"):
            return Files(_ENTRY_SCHEMA).read(self.spark)
        with session_settings(self.spark, _STATE_SETTINGS):
            entries = self.spark.read.load(self.state, "statestore").selectExpr(
                "key.digest",
                "value.count AS copies",
                "value.min.row AS original",
                "value.min.run AS first_run",
                "value.max AS last_run",
            )
            return materialize(entries.where(condition))

    def _verdicts(self, updated_entries: DataFrame) -> DataFrame:
        """Return one verification result per new document.

        Only the texts of digest matches and their originals are shuffled.
        """
        digests = updated_entries.where("digest IS NOT NULL").withColumnRenamed(
            "original", "row"
        )
        new_originals = digests.where("first_run = last_run").selectExpr(
            "row", "digest", "string(NULL)"
        )
        duplicate_digests = digests.where("copies > 1").select("row", "digest")

        maybe_original = KeyBloomFilter(
            duplicate_digests.select("row.locator")
        ).may_hold(col("row.locator"))
        originals = (
            self._rows_of(duplicate_digests.select("row.locator.file"))
            .where(maybe_original)
            .join(duplicate_digests, "row")
        )
        candidates = (
            self._rows_of(
                updated_entries.where("digest IS NULL").select("original.locator.file")
            )
            .withColumn("digest", evaluate_once(self.digest(col("text"))))
            .where(
                KeyBloomFilter(duplicate_digests.select("digest")).may_hold(
                    col("digest")
                )
            )
        )
        return (
            lookup(
                candidates,
                originals.selectExpr("digest", "struct(row, text) AS original"),
                "digest",
            )
            .where("row <> original.row")
            .selectExpr("row", "digest", "nullif(text, original.text) AS other_text")
            .union(new_originals)
        )

    def _rows_of(self, files: DataFrame) -> DataFrame:
        """Read the given files. Their paths are collected to the driver to plan the scan."""
        paths = sorted(
            folders.escape_glob(unquote(row.file)) for row in files.distinct().collect()
        )
        if not paths:
            return Files(f"row {_ROW_REF_TYPE}, text string").read(self.spark)
        return self._located(
            Files(to_ddl(_DOCUMENT_COLUMNS), tuple(paths)).read(self.spark)
        )

    @staticmethod
    def _located(docs: DataFrame) -> DataFrame:
        # Normalize the path: streaming and batch reads format URIs without a host differently.
        file_expr = "replace(_metadata.file_path, ':///', ':/')"
        locator_expr = f"struct({file_expr} AS file, _metadata.row_index AS place)"
        return docs.selectExpr(
            f"struct(doc_id, {locator_expr} AS locator) AS row",
            "coalesce(text, '') AS text",
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame using `DedupStream.decisions`, preserving all columns.

    The stream needs a file source, so texts are staged in a temporary directory while it runs.
    """
    spark = docs.sparkSession
    doc_id = col("doc_id").cast("long").alias("doc_id")
    digest = sha256(coalesce("text", lit(""))).alias("digest")
    with folders.temporary_subfolder(spark, get_shared_folder(spark)) as staging_dir:
        docs.select(doc_id, "text").write.parquet(f"{staging_dir}/texts")
        stream = DedupStream(spark, f"{staging_dir}/texts", f"{staging_dir}/state")
        stream.catch_up()
        keep_flags = stream.decisions().select(struct("doc_id", "digest"), "kept")
        return filter_by_keep_flag(docs, struct(doc_id, digest), keep_flags)


def _read_validated_stream(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    """Read documents as a stream that fails if a file is missing a required column.

    The Parquet reader fills a missing column with its declared default, here a random sentinel
    generated for this run.
    """
    sentinel = secrets.randbits(63)
    schema = StructType(
        [
            StructField(
                "doc_id", LongType(), metadata={"EXISTS_DEFAULT": f"{sentinel}L"}
            ),
            StructField(
                "text", StringType(), metadata={"EXISTS_DEFAULT": f"'{sentinel}'"}
            ),
        ]
    )
    has_missing_column = f"doc_id <=> {sentinel}L OR text <=> '{sentinel}'"
    stream = read_feed(spark, schema, source, files_per_batch)
    return stream.where(
        f"if({has_missing_column}, raise_error('a file lacks doc_id or text'), true)"
    )
