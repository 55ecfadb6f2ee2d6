"""Tests that tables persisted by write jobs match the result of applying the writes serially."""

from __future__ import annotations

import pytest

from pledgelake import SnapshotStore
from pledgelake.audits.constraints import (
    constraint_summary,
    constraint_violations,
    foreign_key_violations,
)
from pledgelake.jobs import JOBS
from pledgelake.plans.exports import purge_orphans
from pledgelake.plans.ingest import LOAD_STAGES, append_rows, bulk_load
from pledgelake.plans.maintenance import delete_projects_cascade, update_rows
from pledgelake.schema import TABLES
from tests.serial_site import SerialSite, key_of, row_for
from tests.support import to_multiset, read_rows, run_reference_sql

APPLIED_OUTCOMES = ("accepted", "rewritten")


@pytest.fixture
def site(awkward):
    return SerialSite({name: read_rows(awkward, name) for name in TABLES})


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def read_submissions(folder, action):
    return [
        write for write in read_rows(folder, "submissions") if write["action"] == action
    ]


def assert_store_matches(store, site):
    for name in TABLES:
        assert to_multiset(store.read(name)) == to_multiset(
            list(site.rows[name].values())
        ), name


@pytest.mark.parametrize(
    ("job", "action"),
    [
        ("add_users", "add_user"),
        ("add_projects", "add_project"),
        ("add_pledges", "add_pledge"),
        ("verify_users", "add_verification"),
        ("post_updates", "add_update"),
        ("add_employees", "add_employee"),
        ("add_project_types", "add_type"),
        ("decide_refunds", "decide_refund"),
        ("request_refunds", "request_refund"),
        ("edit_users", "edit_user"),
        ("edit_projects", "edit_project"),
    ],
)
def test_batch_matches_serial_execution(spark, awkward, site, store, job, action):
    JOBS[job](spark, awkward, out=store.folder)
    outcomes = site.run(read_submissions(awkward, action))
    rejected = {
        seq: outcome
        for seq, outcome in outcomes.items()
        if outcome[0] not in APPLIED_OUTCOMES
    }
    assert 0 < len(rejected) < len(outcomes)
    quarantined = store.read(f"quarantine/{action}").collect()
    assert {row.seq: (row.outcome, row.reason) for row in quarantined} == rejected
    assert_store_matches(store, site)


@pytest.mark.parametrize(
    ("job", "action"),
    [
        ("rekey_users", "rekey_user"),
        ("rekey_project_types", "rekey_type"),
        ("rekey_projects", "rekey_project"),
        ("delete_rows", "delete"),
    ],
)
def test_accepted_key_changes_and_deletes_are_stored(spark, sample, store, job, action):
    folder = sample("sf0.01")
    outcomes = JOBS[job](spark, folder, out=store.folder).collect()
    accepted = {row.seq for row in outcomes if row.outcome == "accepted"}
    assert accepted
    site = SerialSite({name: read_rows(folder, name) for name in TABLES})
    site.run(
        write for write in read_submissions(folder, action) if write["seq"] in accepted
    )
    assert_store_matches(store, site)
    assert store.read(f"quarantine/{action}").count() == len(outcomes) - len(accepted)


def test_multi_table_update_commits_single_snapshot(spark, awkward, site, store):
    outcomes = update_rows(spark, awkward, out=store.folder).collect()
    expected = site.run(
        read_submissions(awkward, "edit_user")
        + read_submissions(awkward, "edit_project")
    )
    for row in run_reference_sql("edit_pledges", awkward).to_pylist():
        expected[row["seq"]] = (row["outcome"], row["reason"])
    assert {row.seq: (row.outcome, row.reason) for row in outcomes} == expected
    for write in sorted(
        read_submissions(awkward, "edit_pledge"), key=lambda write: write["seq"]
    ):
        if expected[write["seq"]][0] == "accepted":
            site.put("backs", row_for("backs", write))
    assert_store_matches(store, site)
    assert store.current().version == 1


def test_append_rows_matches_per_table_insert_jobs(spark, awkward):
    jobs = {
        "employees": "add_employees",
        "project_types": "add_project_types",
        "verifies": "verify_users",
        "updates": "post_updates",
        "backs": "add_pledges",
        "refunds": "decide_refunds",
    }
    expected = [
        dict(
            seq=row["seq"],
            table_name=table,
            outcome=row["outcome"],
            reason=row["reason"],
        )
        for table, job in jobs.items()
        for row in run_reference_sql(job, awkward).to_pylist()
    ]
    assert to_multiset(append_rows(spark, awkward)) == to_multiset(expected)


def test_bulk_load_stores_all_tables(spark, awkward, site, store):
    bulk_load(spark, awkward, out=store.folder)
    for stage in LOAD_STAGES:
        for action in stage:
            site.run(read_submissions(awkward, action))
    assert_store_matches(store, site)
    assert all(store.owns(files) for files in store.current().tables.values())


def test_project_delete_cascades_to_rewards_and_updates(spark, awkward, site, store):
    outcomes = delete_projects_cascade(spark, awkward, out=store.folder).collect()
    deleted_ids = [row.pid for row in outcomes if row.outcome == "accepted"]
    assert deleted_ids
    for table in ("projects", "rewards", "updates"):
        for pid in deleted_ids:
            for row in site.having(table, "id", pid):
                del site.rows[table][key_of(table, row)]
    assert_store_matches(store, site)


def test_purge_quarantines_all_orphans_without_data_loss(spark, awkward, store):
    assert sum(
        row.indirect
        for row in purge_orphans(spark, awkward, out=store.folder).collect()
    )
    assert foreign_key_violations(spark, store.folder).isEmpty()
    for name, table in TABLES.items():
        orphans = store.read(f"quarantine/orphans/{name}")
        assert orphans.where("lost_parents = ''").isEmpty()
        all_rows = to_multiset(store.read(name)) + to_multiset(
            orphans.select(*table.columns)
        )
        assert all_rows == to_multiset(read_rows(awkward, name))
    assert all(
        row.kept == row.n_rows for row in purge_orphans(spark, store.folder).collect()
    )


def test_constraint_violations_are_listed_and_counted(spark, make_site):
    folder = make_site(
        employees=[
            (1, "A", 5),
            (1, None, 0),
            (1, "C", None),
            (None, "D", -1),
            (None, "E", 1),
        ],
        project_types=[("Maps", 1), ("Kites", 2), ("Tents", None)],
    )
    assert to_multiset(constraint_violations(spark, folder)) == {
        ("employees", None, "not_null", "id"): 2,
        ("employees", "1", "not_null", "name"): 1,
        ("employees", "1", "not_null", "salary"): 1,
        ("employees", "1", "check", "salary"): 1,
        ("employees", None, "check", "salary"): 1,
        ("employees", "1", "primary_key", "id"): 1,
        ("project_types", "Tents", "not_null", "id"): 1,
        ("project_types", "Kites", "foreign_key", "employees"): 1,
    }
    summary = constraint_summary(spark, folder).where("violations > 0").collect()
    assert set(map(tuple, summary)) == {
        ("employees", "not_null", "id", 2),
        ("employees", "not_null", "name", 1),
        ("employees", "not_null", "salary", 1),
        ("employees", "check", "salary", 2),
        ("employees", "primary_key", "id", 2),
        ("project_types", "not_null", "id", 1),
        ("project_types", "foreign_key", "employees", 1),
    }
