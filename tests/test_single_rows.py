"""Test direct inserts and export restores against hand-computed and row-by-row results.

All names, addresses and card tokens are synthetic test data.
"""

from __future__ import annotations

from datetime import date

import pytest

from pledgelake import SnapshotStore
from pledgelake.audits.constraints import constraint_violations
from pledgelake.plans.ingest import insert_rows
from pledgelake.plans.limits import enforce_insert_limits, get_limited_journal_path
from pledgelake.plans.restore import QUARANTINE_PATH, restore_export
from pledgelake.plans.steps import StoreInUseError
from pledgelake.schema import TABLES
from pledgelake.sources.journal import ROW_INSERTS
from pledgelake.sources.snapshots import Draft
from tests.serial_site import SerialSite
from tests.support import (
    Stop,
    to_multiset,
    make_journal,
    read_rows,
    collect_reasons,
    inject_failure,
)

DAY = date(2025, 1, 1)
ATLAS = dict(
    pid=1, email="ana", ptype="Maps", name="Atlas", created=DAY, deadline=DAY, goal=5
)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def assert_store_matches(store, reference):
    for name, table in TABLES.items():
        assert store.read(name).dtypes == list(table.columns.items())
        assert to_multiset(store.read(name)) == to_multiset(
            list(reference.rows[name].values())
        ), name


def test_foreign_key_resolves_only_after_parent_insert(spark, make_site):
    user = dict(target="users", email="ana", name="A", cc1="card")
    creator = dict(target="creators", email="ana", country="Norland")
    project = dict(target="projects", **ATLAS)
    tier = dict(target="rewards", pid=1, min_amt=1)
    cases = [
        (creator, "foreign_key"),
        (user, "ok"),
        (project, "foreign_key"),
        (creator, "ok"),
        (tier | {"name": "globe"}, "foreign_key"),
        (project | {"pid": 2}, "no_reward"),
        (project, "ok"),
        (tier | {"name": "globe"}, "ok"),
        (tier | {"name": "globe", "pid": 2}, "foreign_key"),
    ]
    folder = make_site(
        backers=[("ana", "Elm Row", "1", "123", "Norland")],
        project_types=[("Maps", 1)],
        rewards=[("print", 1, 1)],
        row_inserts=make_journal(*(write for write, _ in cases)),
    )
    assert collect_reasons(insert_rows(spark, folder)) == [
        reason for _, reason in cases
    ]


def test_length_limits_depend_on_target_table(
    spark, make_site, store, tmp_path_factory
):
    backer = dict(
        target="backers", email="ana", street="Elm Row", num="1", country="Norland"
    )
    long_name_row = dict(name="n" * 21, email="ben", cc1="card", pid=1, min_amt=1)
    folder = make_site(
        users=[("ana", "A", "card", None)],
        creators=[("ben", "Norland")],
        row_inserts=make_journal(
            backer | {"zip": "1234567"},
            backer | {"zip": "12345   ", "email": "ana"},
            long_name_row | {"target": "users", "zip": "not a column of users"},
            long_name_row | {"target": "rewards"},
        ),
    )
    outcomes_df = insert_rows(spark, folder, out=store.folder, limit_lengths=True)
    assert collect_reasons(outcomes_df) == ["too_long", "ok", "ok", "too_long"]
    assert store.read("backers").first().zip == "12345 "

    staging_store = SnapshotStore(spark, str(tmp_path_factory.mktemp("sieve")))
    limit_results = sorted(
        enforce_insert_limits(spark, folder, out=staging_store.folder).collect()
    )
    assert [row[3:] for row in limit_results] == [
        ("zip", ""),
        ("", "zip"),
        ("", ""),
        ("name", ""),
    ]
    journal_path = get_limited_journal_path(staging_store, ROW_INSERTS)
    assert collect_reasons(insert_rows(spark, folder, journal=journal_path)) == [
        "ok",
        "ok",
    ]


@pytest.mark.parametrize("limited", [False, True])
def test_direct_inserts_match_serial_reference(spark, awkward, store, limited):
    reference = SerialSite({name: read_rows(awkward, name) for name in TABLES})
    writes = read_rows(awkward, "row_inserts")
    expected = reference.run(
        write | {"action": "insert_row", "limited": limited} for write in writes
    )
    outcomes = insert_rows(
        spark, awkward, out=store.folder, limit_lengths=limited
    ).collect()
    assert {row.seq: (row.outcome, row.reason) for row in outcomes} == expected
    assert_store_matches(store, reference)


@pytest.mark.parametrize("limited", [False, True])
def test_restore_retried_after_failure_matches_serial_reference(
    spark, awkward, store, limited
):
    reference = SerialSite(dict.fromkeys(TABLES, ()))
    load_order = {name: i for i, name in enumerate(TABLES)}
    rows = read_rows(awkward, "raw_export")
    rows.sort(key=lambda row: (load_order.get(row["table_name"], 0), row["row_id"]))
    outcomes = reference.run(
        make_journal(*(r | {"action": "restore_row", "limited": limited} for r in rows))
    )
    expected_rows = [
        row | {"reason": outcomes[seq][1]} for seq, row in enumerate(rows, 1)
    ]

    with inject_failure(Draft, "write_split", call=8), pytest.raises(Stop):
        restore_export(spark, awkward, out=store.folder, limit_lengths=limited)
    assert not store.current().version
    for _ in range(2):
        rejected_df = restore_export(
            spark, awkward, out=store.folder, limit_lengths=limited
        )
        assert {row.row_id: row.reason for row in rejected_df.collect()} == {
            row["row_id"]: row["reason"]
            for row in expected_rows
            if row["reason"] != "ok"
        }
    assert store.current().version == 1 and reference.rows["backs"]
    assert_store_matches(store, reference)


def test_rejection_cascades_to_children_unless_later_row_supplies_key(
    spark, make_site, store
):
    rows = [
        dict(table_name="rewards", name="print", pid=1, min_amt=1),
        dict(table_name="projects", **ATLAS),
        dict(table_name="creators", email="ana", country=""),
        dict(table_name="users", email="ana", name="A", cc1="card", cc2="card"),
        dict(table_name="users", email="ana", name="B", cc1="card"),
        dict(table_name="users", email="ana", name="C", cc1="card"),
        dict(table_name="project_types", name="Maps", eid=1),
        dict(table_name="employees", eid=1, name=None, salary=0),
        dict(table_name=None, email="ana"),
    ]
    folder = make_site(
        raw_export=[{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    )
    assert sorted(restore_export(spark, folder, out=store.folder).collect()) == [
        (0, "rewards", "foreign_key"),
        (1, "projects", "foreign_key"),
        (3, "users", "check"),
        (5, "users", "primary_key"),
        (6, "project_types", "foreign_key"),
        (7, "employees", "not_null"),
        (8, None, "unknown_table"),
    ]
    assert store.read("users").collect() == [("ana", "B", "card", None)]
    rejected_rows = [
        row for row in read_rows(folder, "raw_export") if row["row_id"] not in (2, 4)
    ]
    assert to_multiset(store.read(QUARANTINE_PATH).drop("reason")) == to_multiset(
        rejected_rows
    )
    assert constraint_violations(spark, store.folder).isEmpty()
    with pytest.raises(StoreInUseError):
        restore_export(spark, make_site(), out=store.folder)
