"""Test generated ids, single-row inserts, string length limits and export diffs.

Expected results are calculated by hand. All names, addresses and card tokens are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from pledgelake import SnapshotStore
from pledgelake.plans.differences import diff_export
from pledgelake.plans.ingest import add_users, insert_rows, load_with_generated_ids
from pledgelake.plans.limits import enforce_length_limits, get_limited_journal_path
from pledgelake.plans.maintenance import edit_users
from tests.support import make_journal, collect_reasons

DAY = date(2025, 1, 1)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path))


def collect_sorted(df) -> list[tuple]:
    return sorted(df.collect())


def test_rewards_use_generated_project_id(spark, make_site, store):
    fields = dict(
        email="maker", ptype="Maps", name="Atlas", created=DAY, deadline=DAY, goal=1
    )
    project = dict(
        action="add_project", names=["print", "globe"], amounts=[1, 2], **fields
    )
    employee = dict(action="add_employee", name="E", salary=1)
    data_dir = make_site(
        creators=[("maker", "Norland")],
        project_types=[("Maps", 1)],
        submissions=make_journal(
            project | {"goal": 0}, project, project | {"pid": 7, "names": []}, employee
        ),
    )
    assert collect_sorted(
        load_with_generated_ids(spark, data_dir, out=store.folder)
    ) == [
        (1, "projects", 8, True, "failed", "check", 0),
        (2, "projects", 9, True, "accepted", "ok", 2),
        (3, "projects", 7, False, "failed", "no_reward", 0),
        (4, "employees", 1, True, "accepted", "ok", 0),
    ]
    assert collect_sorted(store.read("rewards")) == [("globe", 9, 2), ("print", 9, 1)]
    assert collect_sorted(store.read("employees")) == [(1, "E", 1)]


def test_inserts_reward_or_role_for_existing_parent(spark, make_site, store):
    reward = dict(target="rewards", name="globe", pid=1, min_amt=5)
    cases = [
        (reward | {"min_amt": 0}, "check"),
        (reward, "ok"),
        (reward, "primary_key"),
        (reward | {"pid": 404}, "foreign_key"),
        (dict(target="creators", email="ana", country="Norland"), "ok"),
        (dict(target="backers", email="ana"), "not_null"),
        (dict(target="users", email="ben", name="B", cc1="card"), "no_role"),
        (reward | {"target": "Rewards"}, "unknown_target"),
    ]
    data_dir = make_site(
        users=[("ana", "A", "card", None)],
        projects=[(1, "maker", "Maps", DAY, "Atlas", DAY, 5)],
        row_inserts=make_journal(*(write for write, _ in cases)) * 2,
    )
    assert collect_reasons(insert_rows(spark, data_dir, out=store.folder)) == [
        reason for _, reason in cases
    ]
    assert collect_sorted(store.read("rewards")) == [("globe", 1, 5)]
    assert collect_sorted(store.read("creators")) == [("ana", "Norland")]


@pytest.fixture(scope="module")
def long_texts(make_site):
    address = dict(street="Elm Row", num="1", country="Norland")
    signup = dict(action="add_user", name="N", cc1="card", kind="BACKER", **address)
    return make_site(
        users=[("e" * 60, "E", "card", None)],
        submissions=make_journal(
            signup | {"email": "ana", "zip": "1234567"},
            signup | {"email": "ana", "zip": "😀2345   "},
            signup | {"email": "ben", "zip": "1234567", "kind": "CREATOR"},
            dict(action="edit_user", email="e" * 60, name="n" * 50, cc1="card"),
            dict(
                action="edit_user",
                email="e" * 60,
                name="n" * 50 + "\t",
                cc1="c".ljust(20),
            ),
            dict(action="add_project", names=["t" * 21, None, "t".ljust(21)]),
        ),
    )


def test_length_limited_journal_can_be_applied(spark, long_texts, store):
    assert collect_sorted(
        enforce_length_limits(spark, long_texts, out=store.folder).drop("action")
    ) == [
        (1, "failed", "zip", ""),
        (2, "rewritten", "", "zip"),
        (3, "accepted", "", ""),
        (4, "accepted", "", ""),
        (5, "failed", "name", "cc1"),
        (6, "failed", "names", "names"),
    ]
    assert collect_sorted(store.read("quarantine/length_limits").select("seq")) == [
        (1,),
        (5,),
        (6,),
    ]
    assert collect_reasons(
        add_users(spark, long_texts, journal=get_limited_journal_path(store))
    ) == ["ok", "ok"]


def test_length_limits_are_enforced_only_when_enabled(spark, long_texts, store):
    assert collect_reasons(add_users(spark, long_texts)) == ["ok", "primary_key", "ok"]
    outcomes_df = add_users(spark, long_texts, out=store.folder, limit_lengths=True)
    assert collect_reasons(outcomes_df) == ["too_long", "ok", "ok"]
    assert collect_sorted(store.read("backers").select("zip")) == [("😀2345 ",)]
    assert edit_users(spark, long_texts, limit_lengths=True).first().applied_seq == 4


def test_export_diff_includes_old_and_new_values(spark, make_site, store):
    def make_user(row_id, email, name, cc2=None, table_name="users"):
        return dict(
            row_id=row_id,
            table_name=table_name,
            email=email,
            name=name,
            cc1="c",
            cc2=cc2,
        )

    data_dir = make_site(
        users=[(email, "N", "c", None) for email in ("ana", "ben", "cy")],
        raw_export=[
            *[
                make_user(1, "ana", "other"),
                make_user(2, "ana", "N"),
                make_user(3, "ben", "N ", ""),
            ],
            *[
                make_user(4, "dee", None),
                make_user(5, None, "N"),
                make_user(6, "cy", "N", table_name="Users"),
            ],
        ],
    )
    assert collect_sorted(diff_export(spark, data_dir, out=store.folder)) == [
        ("users", "ben", "update", "cc2,name", 3),
        ("users", "cy", "delete", "", None),
        ("users", "dee", "insert", "", 4),
    ]
    assert collect_sorted(
        store.read("changes/users").select("email", "old", "new")
    ) == [
        ("ben", ("N", "c", None), ("N ", "c", "")),
        ("cy", ("N", "c", None), None),
        ("dee", None, (None, "c", None)),
    ]
    quarantined = collect_sorted(
        store.read("quarantine/raw_export").select("row_id", "reason")
    )
    assert quarantined == [(1, "superseded"), (5, "null_key"), (6, "unknown_table")]
