"""Test that a store applies each write exactly once across jobs. Names and cards are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from pledgelake import SnapshotStore
from pledgelake.jobs import JOBS
from pledgelake.plans.exports import compact_tables
from pledgelake.plans.ledger import journal_status
from pledgelake.plans.schedule import run_schedule
from pledgelake.sources.snapshots import Draft
from tests.support import (
    Stop,
    assert_same,
    make_journal,
    run_reference_sql,
    inject_failure,
    write_rows,
)

DAY = date(2025, 1, 1)
EARLY = date(2025, 1, 5)
LATER = date(2025, 1, 9)
RENAME = dict(action="edit_user", email="ana", name="old", cc1="card")
REQUEST = dict(action="request_refund", email="ana", pid=1, request=EARLY)
SITE = dict(
    users=[("ana", "first", "card", None)],
    projects=[(1, "maker", "Maps", DAY, "Atlas", DAY, 5)],
    backs=[("ana", "print", 1, DAY, None, 5)],
)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    ("first", "second", "table", "old", "new"),
    [
        ("edit_users", "update_rows", "users", RENAME, {"name": "new"}),
        ("request_refunds", "refund_cycle", "backs", REQUEST, {"request": LATER}),
    ],
)
def test_cross_job_replay_keeps_newer_data(
    spark, make_site, store, first, second, table, old, new
):
    initial_dir, extended_dir = (
        make_site(**SITE, submissions=make_journal(*w))
        for w in ([old], [old, old | new])
    )
    JOBS[first](spark, initial_dir, out=store.folder)
    for job, data_dir in ((first, extended_dir), (second, initial_dir)):
        JOBS[job](
            spark,
            store.folder,
            out=store.folder,
            journal=f"{data_dir}/submissions.parquet",
        )
        assert store.read(table).select(*new).collect() == [tuple(new.values())]


def test_job_processes_only_its_own_actions_and_journal(
    spark, make_site, store, tmp_path
):
    writes = make_journal(RENAME | {"name": None}, REQUEST, {"action": "ping"})
    role_inserts = make_journal(dict(target="creators", email="ana", country="Norland"))
    data_dir = make_site(**SITE, submissions=writes * 2, row_inserts=role_inserts)
    JOBS["insert_rows"](spark, data_dir, out=store.folder)
    for job in ("edit_users", "request_refunds", "update_rows"):
        journal_path = write_rows(
            tmp_path / f"for {job}.parquet", "submissions", writes
        )
        JOBS[job](spark, store.folder, out=store.folder, journal=journal_path)
    compact_tables(spark, store.folder)
    status_df = journal_status(
        spark, store.folder, journal=f"{data_dir}/submissions.parquet"
    )
    assert sorted(status_df.collect()) == [
        (1, "edit_user", "edit_user", 2, "failed", "not_null"),
        (2, "request_refund", "request_refund", 3, "accepted", "ok"),
        (3, "ping", None, None, None, None),
    ]
    assert store.read("quarantine/edit_user").count() == 1


def test_schedule_resumes_from_interrupted_job(spark, awkward, store):
    with inject_failure(Draft, "commit", call=2), pytest.raises(Stop):
        run_schedule(spark, awkward, out=store.folder)
    assert store.current().version == 1
    result_df = run_schedule(spark, awkward, out=store.folder)
    assert_same(result_df, run_reference_sql("run_schedule", awkward))


def test_schedule_with_unknown_job_fails_before_running_any_job(spark, awkward, store):
    with pytest.raises(ValueError, match="find_top_success"):
        run_schedule(
            spark, awkward, out=store.folder, jobs="edit_users, find_top_success"
        )
    assert not store.current().version
