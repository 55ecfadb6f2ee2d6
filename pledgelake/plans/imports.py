"""Job that imports pledges from delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.plans.ledger import record_applied, get_unapplied_writes
from pledgelake.plans.steps import commit_once, record_outcomes
from pledgelake.schema import to_ddl
from pledgelake.sources import folders
from pledgelake.sources.delimited import read_delimited
from pledgelake.sources.files import Files
from pledgelake.sources.journal import JOURNAL_COLUMNS
from pledgelake.sources.snapshots import Draft

PLEDGE_RECORD_COLUMNS = {
    field: JOURNAL_COLUMNS[field]
    for field in ("seq", "email", "name", "pid", "backing", "request", "amount")
}
IMPORTED_PLEDGES = "imported_pledges"

_STATUS_EXPR = """
    CASE WHEN malformed THEN 'bad_record'
         WHEN arrays_overlap(unreadable, array('backing', 'request')) THEN 'bad_date'
         WHEN array_contains(unreadable, 'amount') THEN 'bad_amount'
         WHEN size(unreadable) > 0 OR seq IS NULL THEN 'bad_record'
         ELSE 'ok' END"""


def import_pledges(
    spark: SparkSession, files: str, *, out: str | None = None
) -> DataFrame:
    """Load a folder of text files into the typed table `imported_pledges` of the store `out`.

    Unparseable records are quarantined with their raw text and don't fail the import. Returns each
    new record as parsed, with a `status`: ok, bad_date, bad_amount or bad_record. Business rules
    aren't applied yet. The import is incremental: previously imported records are skipped.
    """

    def import_records(draft: Draft) -> None:
        records_df = read_delimited(spark, files, PLEDGE_RECORD_COLUMNS).selectExpr(
            *PLEDGE_RECORD_COLUMNS, f"{_STATUS_EXPR} AS status", "raw"
        )
        records_df = get_unapplied_writes(draft, IMPORTED_PLEDGES, records_df)
        valid_files, invalid_files = draft.write_split(
            IMPORTED_PLEDGES, records_df, "status = 'ok'"
        )
        record_outcomes(draft, IMPORTED_PLEDGES, valid_files, invalid_files)
        draft.append(
            IMPORTED_PLEDGES, Files(to_ddl(PLEDGE_RECORD_COLUMNS), valid_files.paths)
        )
        if out:
            processed_df = (valid_files + invalid_files).read(spark)
            record_applied(draft, IMPORTED_PLEDGES, "import_pledges", processed_df)

    batch_id = folders.fingerprint(spark, files)
    commit = commit_once(spark, "import_pledges", None, out, import_records, batch_id)
    return commit.outcomes(IMPORTED_PLEDGES).drop("raw")
