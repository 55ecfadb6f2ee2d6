"""Test every reason for accepting or rejecting a primary key update. Addresses are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from pledgelake import SnapshotStore
from pledgelake.plans.maintenance import rekey_projects, rekey_users
from tests.support import make_journal, collect_reasons

DAY = date(2025, 1, 1)


def test_rekey_users_validates_and_cascades_email_changes(spark, make_site, tmp_path):
    cases = [
        ("maker", "Maker", "ok"),
        ("nobody", "free-1", "no_match"),
        ("a", None, "not_null"),
        ("b", "wanted", "conflict"),
        (None, "wanted", "no_match"),
        ("c", "c", "primary_key"),
        ("d", "stray role", "primary_key"),
        ("verified", "free-2", "foreign_key"),
        ("pledged", "free-3", "foreign_key"),
    ]
    writes = make_journal(
        *(dict(action="rekey_user", email=old, new_key=new) for old, new, _ in cases)
    )
    data_dir = make_site(
        users=[
            (email, "N", "card", None)
            for email in [*"abcd", "maker", "verified", "pledged"]
        ],
        creators=[("maker", "Norland"), ("stray role", "Norland")],
        projects=[(pid, "maker", "Maps", DAY, "Atlas", DAY, 1) for pid in (1, 2)],
        verifies=[("verified", 1, DAY)],
        backs=[("pledged", "print", 1, DAY, None, 1)],
        submissions=writes + writes[:1],
    )
    outcomes_df = rekey_users(spark, data_dir, out=str(tmp_path))
    assert collect_reasons(outcomes_df) == [reason for *_, reason in cases]
    assert sorted(row.cascaded for row in outcomes_df.collect()) == [0] * 8 + [3]
    projects_df = SnapshotStore(spark, str(tmp_path)).read("projects")
    assert [row.email for row in projects_df.collect()] == ["Maker", "Maker"]


def test_rekey_projects_validates_and_cascades_id_changes(spark, make_site):
    cases = [
        (1, 101, "ok"),
        (99, 102, "no_match"),
        (2, None, "not_null"),
        (3, 103, "conflict"),
        (3, 104, "conflict"),
        (4, 50, "primary_key"),
        (5, 105, "foreign_key"),
    ]
    data_dir = make_site(
        projects=[(pid, "maker", "Maps", DAY, "Atlas", DAY, 1) for pid in range(1, 6)],
        rewards=[("print", 1, 1), ("globe", 1, 9), ("print", 5, 1)],
        updates=[(datetime(2025, 1, 1), pid, "News") for pid in (1, 50)],
        backs=[("fan", "print", 5, DAY, None, 1)],
        submissions=make_journal(
            *(
                dict(action="rekey_project", pid=old, new_pid=new)
                for old, new, _ in cases
            )
        ),
    )
    outcomes_df = rekey_projects(spark, data_dir)
    assert collect_reasons(outcomes_df) == [reason for *_, reason in cases]
    cascade_counts = sorted(
        (row.rewards_moved, row.updates_moved) for row in outcomes_df.collect()
    )
    assert cascade_counts == [(0, 0)] * 6 + [(2, 1)]
