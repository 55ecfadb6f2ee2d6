"""Idempotency ledger of the writes that a store has processed, shared across jobs.

Writes are keyed by journal kind, `seq` and content hash rather than by source file, so a journal
can safely be touched, copied or appended to. Each ledger file covers one `seq` range, so a batch
reads only the files that it overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.screens import bloom_prefilter
from pledgelake.sources.files import Files
from pledgelake.sources.journal import SUBMISSIONS, read_journal
from pledgelake.sources.layout import LEDGER, cluster_table
from pledgelake.sources.snapshots import Draft, SnapshotStore

_EMPTY_VERDICTS = Files("seq bigint, outcome string, reason string")
_EMPTY_LEDGER = Files(
    f"journal string, content bigint, job string, version int, {_EMPTY_VERDICTS.schema}"
)
_LEDGER_KEY = ["_seq", "_content"]


def get_unapplied_writes(draft: Draft, journal: str, writes_df: DataFrame) -> DataFrame:
    """Return the writes that aren't yet in the store's ledger for this journal kind."""
    if LEDGER not in draft.base.tables:
        return writes_df
    new_df = _join_ledger(writes_df, draft.read(LEDGER), journal, "left_anti").select(
        writes_df.columns
    )
    return draft.write("unapplied", new_df).read(draft.spark)


def record_applied(draft: Draft, journal: str, job: str, writes_df: DataFrame) -> None:
    """Append the writes and their outcomes to the ledger as part of the draft's commit."""
    empty_df = _EMPTY_VERDICTS.read(draft.spark)
    outcome_dfs = (
        draft.read(name) for name in draft.changed() if name.startswith("outcomes/")
    )
    verdicts_df = union_all(
        [empty_df, *(df for df in outcome_dfs if "outcome" in df.columns)]
    )
    entries_df = (
        _with_ledger_key(writes_df)
        .selectExpr("_seq AS seq", "_content AS content")
        .distinct()
        .join(verdicts_df.select(empty_df.columns), "seq", "left")
        .withColumns({"journal": lit(journal), "job": lit(job)})
        .withColumn("version", lit(draft.version))
    )
    draft.append(LEDGER, cluster_table(LEDGER, entries_df))


def journal_status(
    spark: SparkSession, data: str, *, journal: str | None = None
) -> DataFrame:
    """Return each journal write with the `job` and `version` that processed it, and its outcome.

    These columns are null for pending writes. `delete_projects_cascade` validates per project
    rather than per write, so its writes have no `outcome`.
    """
    ledger_df = (
        SnapshotStore(spark, data)
        .current()
        .tables.get(LEDGER, _EMPTY_LEDGER)
        .read(spark)
    )
    status_df = _join_ledger(
        read_journal(spark, data, journal), ledger_df, SUBMISSIONS.name, "left"
    )
    return status_df.select(
        "seq", "action", "job", "version", "outcome", "reason"
    ).distinct()


def _with_ledger_key(writes_df: DataFrame) -> DataFrame:
    return writes_df.withColumns(
        {"_seq": expr("coalesce(seq, 0)"), "_content": xxhash64(*writes_df.columns)}
    )


def _join_ledger(
    writes_df: DataFrame, ledger_df: DataFrame, journal: str, how: str
) -> DataFrame:
    keyed_df = _with_ledger_key(writes_df)
    entries_df = ledger_df.where(col("journal") == journal)
    entries_df = entries_df.withColumnsRenamed({"seq": "_seq", "content": "_content"})
    return lookup(
        keyed_df, bloom_prefilter(entries_df, keyed_df.select("_seq")), _LEDGER_KEY, how
    )
