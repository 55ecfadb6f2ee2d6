"""Job that runs several write jobs in sequence against one store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgelake.plans import ingest, maintenance, pledge_traffic, refunds, replay
from pledgelake.plans.ledger import journal_status
from pledgelake.session import new_scratch_folder
from pledgelake.sources.journal import SUBMISSIONS

# Jobs that apply writes from the submissions journal, keyed by name.
WRITE_JOBS = {
    job.__name__: job
    for job in (
        ingest.bulk_load,
        ingest.add_users,
        ingest.add_projects,
        ingest.add_pledges,
        ingest.verify_users,
        ingest.post_updates,
        ingest.add_employees,
        ingest.add_project_types,
        ingest.append_rows,
        ingest.load_with_generated_ids,
        refunds.request_refunds,
        refunds.decide_refunds,
        refunds.refund_cycle,
        maintenance.edit_users,
        maintenance.edit_projects,
        maintenance.edit_pledges,
        maintenance.update_rows,
        maintenance.rekey_users,
        maintenance.rekey_project_types,
        maintenance.rekey_projects,
        maintenance.delete_rows,
        maintenance.delete_projects_cascade,
        pledge_traffic.pledge_cycle,
        replay.replay_submissions,
    )
}

# Commit card changes and refund requests first, because payments depend on them.
DAILY_EDITS = "edit_users,request_refunds,update_rows"


def run_schedule(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    journal: str | None = None,
    jobs: str = DAILY_EDITS,
) -> DataFrame:
    """Run the comma-separated write `jobs` in order, and return the status of every journal write.

    Each job commits its own snapshot. If jobs overlap, a write is processed by the first job that
    handles it. After an interruption, repeating the call resumes from the interrupted job.
    """
    job_names = [name.strip() for name in jobs.split(",")]
    if unknown_jobs := [name for name in job_names if name not in WRITE_JOBS]:
        raise ValueError(
            f"not write jobs: {unknown_jobs}; choose from {sorted(WRITE_JOBS)}"
        )
    store_path = out or new_scratch_folder(spark, "schedule")
    journal = SUBMISSIONS.path(data, journal)
    for index, name in enumerate(job_names):
        WRITE_JOBS[name](
            spark, store_path if index else data, out=store_path, journal=journal
        )
    return journal_status(spark, store_path, journal=journal)
