"""Tests for reports, audits and streams against hand-computed results on a small dataset.

The data covers boundary values: one cent below a goal, days 90 and 91 of the refund period, and
one second past the session gap. All names, addresses and card tokens are synthetic.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from pledgelake.jobs import JOBS
from tests.support import CENT, to_multiset, make_journal

FEB_1, FEB_27, FEB_28 = (date(2025, 2, day) for day in (1, 27, 28))
MAR_1 = date(2025, 3, 1)
MAR_29 = date(2025, 3, 29)
MAY_1, MAY_30, MAY_31 = (date(2025, 5, day) for day in (1, 30, 31))
TODAY = date(2025, 6, 1)
NOON, HALF_PAST, AFTER_ONE = (
    datetime(2025, 5, 1, *hms) for hms in ([12], [12, 30], [13, 0, 1])
)
TWO_WEEKS_LATER = NOON + timedelta(days=14)
FIRST_POST = datetime(2025, 2, 27, 9)
SECOND_POST = datetime(2025, 3, 29, 9)
NEARLY_50, LONG_NAME = 50 - CENT, "n" * 51


def write(action, sent=NOON, **fields):
    return dict(action=action, sent=sent, **fields)


DECISION = dict(pid=1, eid=1, decided=TODAY, accepted=False)
WRITES = make_journal(
    write("add_pledge", email="ben", name="print", pid=1, backing=FEB_27, amount=50),
    write(
        "add_pledge",
        HALF_PAST,
        email="ben",
        name="globe",
        pid=1,
        backing=date(2025, 3, 2),
    )
    | {"amount": NEARLY_50},
    write("add_pledge", AFTER_ONE, email="ben", name="print", pid=2, amount=0),
    write("request_refund", email="ben", pid=1, request=MAY_31),
    write("request_refund", email="cy", pid=1, request=MAR_1),
    write("decide_refund", TWO_WEEKS_LATER, email="ben", **DECISION),
    write(
        "decide_refund", TWO_WEEKS_LATER + timedelta(seconds=1), email="cy", **DECISION
    ),
    write("add_employee", name="E", salary=CENT),
    write("add_employee", eid=7, name="E", salary=0),
    write("rekey_user", email="x", new_key="z"),
    write("rekey_user", email="ana", new_key="x"),
    write("rekey_user", email="x", new_key="y"),
)
SITE = dict(
    employees=[(1, "Eve", 1), (2, "Idle", 1)],
    project_types=[("Gadgets", 1)],
    users=[
        ("ana", "n" * 50, "card-a", ""),
        ("ben", "B", "card-b", "card-a"),
        ("cy", "C", "card-c", ""),
        (" Cy", LONG_NAME, "card-b", None),
    ],
    verifies=[("ana", 1, TODAY), ("ben", 1, date(2025, 6, 2)), ("cy", 404, FEB_1)],
    backers=[
        ("ana", "Elm Row", "1", "123456  ", "Norland"),
        ("ben", "Elm Row", "2", "1234567", "Norland"),
        ("cy", "Oak Row", "3", "1", "Sudland"),
    ],
    creators=[("ana", "Norland"), ("cy", "Sudland")],
    projects=[
        (1, "ana", "Gadgets", FEB_27, "Atlas", MAR_1, 100),
        (2, "cy", "Gadgets", MAY_31, "Kite", MAY_31, 50),
        (3, "ana", "Gadgets", MAY_31, "Tent", TODAY, 10),
    ],
    rewards=[("print", 1, 10), ("globe", 1, 50), ("print", 2, 10)],
    backs=[
        ("ben", "print", 1, FEB_27, MAY_30, 60),
        ("cy", "globe", 1, MAR_1, MAY_31, 40),
        ("ana", "print", 2, MAY_31, MAY_31, NEARLY_50),
        ("ben", "print", 3, MAY_30, None, 10),
    ],
    refunds=[("cy", 1, 1, TODAY, True)],
    updates=[(FIRST_POST, 1, "Launched"), (SECOND_POST, 1, "")],
    submissions=[*WRITES, WRITES[0]],
)

BY_MONTH = [
    ("Norland", FEB_1, 1, 1, 60, 0),
    ("Sudland", MAR_1, 1, 1, 40, 40),
    ("Norland", MAY_1, 2, 2, 60 - CENT, NEARLY_50),
]
CUBE_ROWS_PER_TYPE = [
    *BY_MONTH,
    *((None, *rest) for _, *rest in BY_MONTH),
    ("Norland", None, 3, 2, 120 - CENT, NEARLY_50),
    ("Sudland", None, 1, 1, 40, 40),
    (None, None, 4, 3, 160 - CENT, 90 - CENT),
]

EXPECTED = {
    "assign_ids": [(8, "employees", 8, True), (9, "employees", 7, False)],
    "not_null_violations": [(3, "add_pledge", "backing"), (8, "add_employee", "eid")],
    "check_violations": [(3, "add_pledge", "amount"), (9, "add_employee", "salary")],
    "primary_key_violations": [
        ("backs", "ben|1", True, 2, 1),
        ("refunds", "cy|1", True, 1, 7),
    ],
    "check_pledge_minimum": [
        (1, "accepted", 10, None, "globe"),
        (2, "skipped", 50, CENT, "print"),
        (3, "skipped", 10, 10, None),
    ],
    "check_pledge_window": [
        (1, 1, "accepted", "ok", 0),
        (2, 1, "skipped", "late", 1),
        (3, 2, "skipped", "no_date", None),
    ],
    "length_violations": [
        ("users", " Cy", "name", 51, 50),
        ("backers", "ben", "zip", 7, 6),
    ],
    "users_without_role": [(" Cy", LONG_NAME)],
    "projects_without_reward": [(3, "Tent", "ana", TODAY)],
    "stored_rule_breaches": [
        ("cy", 1, "minimum"),
        ("cy", 1, "late_accepted"),
        ("ana", 2, "request_early"),
        ("ana", 2, "request_unfunded"),
        ("ben", 3, "window"),
    ],
    "project_funding": [
        (1, "Gadgets", MAR_1, 100, 100, True),
        (2, "Gadgets", MAY_31, 50, NEARLY_50, False),
        (3, "Gadgets", TODAY, 10, 10, True),
    ],
    "verified_backers": [("ana", "Norland", TODAY), ("cy", "Sudland", FEB_1)],
    "register_sql_functions": [(1, "Atlas", "ana", 100, 2, True)],
    "funding_curve": [
        (1, FEB_27, 60, 60, False),
        (1, FEB_28, 0, 60, False),
        (1, MAR_1, 40, 100, True),
        (2, MAY_31, NEARLY_50, NEARLY_50, False),
        (3, MAY_31, 0, 10, True),
        (3, TODAY, 0, 10, True),
    ],
    "reward_tier_uptake": [
        (1, "print", 1, 1, 60, 50, 1),
        (1, "globe", 2, 1, 40, -10, 0),
        (2, "print", 1, 1, NEARLY_50, 40 - CENT, 0),
    ],
    "pledge_status": [
        ("ben", 1, 60, "refund_pending"),
        ("cy", 1, 40, "refunded"),
        ("ana", 2, NEARLY_50, "refund_pending"),
        ("ben", 3, 10, "open"),
    ],
    "project_settlement": [
        (1, "ana", 100, True, 40, 60, 0, False),
        (2, "cy", NEARLY_50, False, 0, NEARLY_50, 0, True),
    ],
    "refund_backlog": [("Gadgets", "0-30", 1, 2, 110 - CENT, MAY_30, 0)],
    "employee_workload": [(1, 2, 1, 3, 1, 1, 1.0), (2, 0, 0, 0, 0, 0, None)],
    "self_backing": [(1, 1, 60, 100, True), (3, 1, 10, 10, True)],
    "duplicate_accounts": [("cy", "cy", "cy", 2, 1, 0), (" Cy", "cy", "cy", 2, 0, 0)],
    "mutual_backing": [("ana", "cy", NEARLY_50, 40, 2, MAY_31)],
    "silent_projects": [(1, 62, MAR_29, 2, 2)],
    "pledges_after_updates": [(1, FIRST_POST, 1, 40, 0), (1, SECOND_POST, 0, 0, 2)],
    "creator_track_record": [
        (1, "ana", 0, 0, 2, 0),
        (2, "cy", 0, 0, 1, 0),
        (3, "ana", 1, 1, 1, 1),
    ],
    "open_projects_by_day": [
        ("Gadgets", FEB_27, 1, 100, 1, 0),
        ("Gadgets", FEB_28, 1, 100, 0, 0),
        ("Gadgets", MAR_1, 1, 100, 0, 1),
        ("Gadgets", MAY_31, 2, 60, 2, 1),
        ("Gadgets", TODAY, 1, 10, 0, 1),
    ],
    "backer_portfolio": [
        ("ana", 1, NEARLY_50, 0, 0, MAY_31, MAY_31, "Gadgets"),
        ("ben", 2, 70, 2, 0, FEB_27, MAY_30, "Gadgets"),
        ("cy", 1, 40, 1, 40, MAR_1, MAR_1, "Gadgets"),
    ],
    "pledge_cube": [
        (ptype, *cell) for ptype in ("Gadgets", None) for cell in CUBE_ROWS_PER_TYPE
    ],
    "backer_cohort_retention": [
        (FEB_1, 0, 1, 60, 1, 1.0),
        (FEB_1, 3, 1, 10, 1, 1.0),
        (MAR_1, 0, 1, 40, 1, 1.0),
        (MAY_1, 0, 1, NEARLY_50, 1, 1.0),
    ],
    "shared_card_rings": [(email, " Cy", 3, 2) for email in ("ana", "ben", " Cy")],
    "resolve_email_chains": [("ana", "y", 2, 12)],
    "stream_refund_requests": [("ben", 1, 4, MAY_31, True, MAY_30)],
    "stream_refund_turnaround": [
        (4, "ben", 1, 6, False, 1_209_600),
        (5, "cy", 1, *[None] * 3),
    ],
    "stream_submission_rates": [
        (NOON, "add_pledge", 3, 2, 2),
        (datetime(2025, 5, 1, 13), "add_pledge", 1, 1, 3),
        (NOON, "request_refund", 2, 2, 5),
        (TWO_WEEKS_LATER, "decide_refund", 2, 2, 7),
        (NOON, "add_employee", 2, 2, 9),
        (NOON, "rekey_user", 3, 3, 12),
    ],
    "stream_trending_projects": [
        (NOON - timedelta(hours=offset), 1, 1, 2, 100 - CENT)
        for offset in (0, 6, 12, 18)
    ],
    "stream_backer_sessions": [
        ("ben", NOON, HALF_PAST, 2, 1, 100 - CENT),
        ("ben", AFTER_ONE, AFTER_ONE, 1, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def site(make_site):
    return make_site(**SITE)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_result(spark, site, job):
    assert to_multiset(JOBS[job](spark, site)) == Counter(EXPECTED[job])


def test_leaderboards_match_hand_computed_result(spark, make_site):
    def jan_date(day):
        return date(2025, 1, day)

    specs = {
        1: ("Maps", 10, 100),
        2: ("Maps", 12, 50),
        3: ("Maps", 30, 10),
        4: ("Maps", 9, 900),
    }
    specs |= {5: ("Kites", 5, 10), 6: ("Kites", 5, 10)}
    pledges = [(1, 3, 60), (1, 6, 140), (2, 8, 100), (3, 6, 99), (4, 2, 9), (5, 4, 5)]
    folder = make_site(
        projects=[
            (pid, "maker", ptype, jan_date(1), "P", jan_date(deadline), goal)
            for pid, (ptype, deadline, goal) in specs.items()
        ],
        backs=[
            (f"fan{day}", "print", pid, jan_date(day), None, amount)
            for pid, day, amount in pledges
        ],
    )
    # Projects 1 and 2 both doubled their goal; 2 closed later. 3 is open and ties 1 on days to goal.
    assert sorted(
        JOBS["type_leaderboards"](spark, folder, n=2, today=jan_date(20)).collect()
    ) == [
        ("Kites", "success", 1, 5, 5, None),
        ("Maps", "popular", 1, 1, 200, 5),
        ("Maps", "popular", 2, 3, 99, 5),
        ("Maps", "success", 1, 2, 100, 7),
        ("Maps", "success", 2, 1, 200, 5),
    ]
