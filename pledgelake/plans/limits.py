"""Jobs that enforce the stricter schema's string length limits on a whole journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.functions.verdicts import ACCEPTED, FAILED, IS_KEPT, REWRITTEN
from pledgelake.plans.steps import commit_once, record_outcomes
from pledgelake.schema import to_ddl
from pledgelake.sources import folders
from pledgelake.sources.files import Files
from pledgelake.sources.journal import (
    ROW_INSERTS,
    SUBMISSIONS,
    JournalKind,
    read_journal,
)
from pledgelake.sources.snapshots import Draft, SnapshotStore
from pledgelake.writes.lengths import journal_limits, apply_length_limits


def enforce_length_limits(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Reject pending writes that exceed a length limit; trim excess trailing spaces from the rest.

    Returns each write with its rejected and trimmed fields. In the store `out`, rejected writes go
    to `quarantine/length_limits` and the rest form a journal at `get_limited_journal_path`.
    """
    return _enforce_length_limits(
        spark, "length_limits", SUBMISSIONS, data, out, journal
    )


def enforce_insert_limits(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
) -> DataFrame:
    """Enforce the length limits of each direct insert's `target` table.

    Like `enforce_length_limits`, but for the `insert_rows` journal. Rejected inserts go to
    `quarantine/insert_limits`. Fields that aren't in the target table have no limit.
    """
    return _enforce_length_limits(
        spark, "insert_limits", ROW_INSERTS, data, out, journal
    )


def get_limited_journal_path(
    store: SnapshotStore, kind: JournalKind = SUBMISSIONS
) -> str:
    """Return the path of the latest length-validated journal, for use with any write job."""
    return store.current().tables[f"limited/{kind.name}"].paths[0]


def _enforce_length_limits(
    spark: SparkSession,
    step_name: str,
    kind: JournalKind,
    data: str,
    out: str | None,
    journal: str | None,
) -> DataFrame:
    writes_df = read_journal(spark, data, journal, kind)
    output_table = f"limited/{kind.name}"

    def enforce_limits(draft: Draft) -> None:
        validated_df = apply_length_limits(
            writes_df.distinct(), journal_limits(kind)
        ).selectExpr(
            *kind.columns,
            f"""CASE WHEN size(refused) > 0 THEN '{FAILED}' WHEN size(cut) > 0 THEN '{REWRITTEN}'
                     ELSE '{ACCEPTED}' END AS outcome""",
            "array_join(refused, ',') AS refused_fields",
            "array_join(cut, ',') AS cut_fields",
        )
        valid_files, rejected_files = draft.write_split(
            f"outcomes/{step_name}", validated_df, IS_KEPT
        )
        valid_files = (
            valid_files
            if valid_files.paths
            else draft.write(output_table, validated_df.limit(0))
        )
        record_outcomes(draft, step_name, valid_files, rejected_files)
        draft.replace(output_table, Files(to_ddl(kind.columns), valid_files.paths))

    batch_id = folders.fingerprint(spark, kind.path(data, journal))
    outcomes_df = commit_once(
        spark, step_name, None, out, enforce_limits, batch_id
    ).outcomes(step_name)
    return outcomes_df.selectExpr(
        "seq", kind.selector, "outcome", "refused_fields", "cut_fields"
    )
