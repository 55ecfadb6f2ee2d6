"""Boundary tests for every superbacker threshold. Each backer is named after its test case."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from pledgelake.policy import SuperbackerPolicy
from pledgelake.reports.funding import recent_successes
from pledgelake.reports.superbackers import (
    broad_backers,
    find_superbackers,
    high_value_backers,
    superbacker_history,
)
from tests.support import CENT

TODAY = date(2025, 6, 1)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


# id: (type, days since the deadline, goal)
PROJECTS = {
    1: ("Maps", 1, 1),
    2: ("Maps", 30, 1),
    3: ("Maps", 9, 1),
    4: ("Kites", 9, 1),
    5: ("Kites", 9, 1),
    6: ("maps", 9, 1),
    7: ("Tents", 0, 1),
    8: ("Tents", 31, 1),
    9: ("Tents", 9, 10**6),
    10: ("Tents", 32, 1),
    11: ("Tents", 100, 1),
}
PLEDGES = {
    "five of three types": dict.fromkeys([1, 2, 3, 4, 6], 1),
    "five of two types": dict.fromkeys([1, 2, 3, 4, 5], 1),
    "four and three near misses": dict.fromkeys([1, 2, 4, 6, 7, 8, 9], 1),
    "broad with a request": dict.fromkeys([1, 2, 3, 4, 6, 8], 500),
    "both": dict.fromkeys([1, 2, 3, 4, 6], 300),
    "just enough": {1: 1500 - CENT, 2: CENT},
    "a cent short": {1: 1500 - CENT, 8: 10},
    "Regular": {1: 1500, 10: 1500, 11: 1500},
    **{
        case: {1: 1500, 8: 1}
        for case in (
            "asked 31 days ago",
            "asked 30 days ago",
            "will ask",
            "recently turned down",
            "verified today",
            "verified tomorrow",
        )
    },
}
REQUESTS = {
    "broad with a request": days_ago(1),
    "asked 31 days ago": days_ago(31),
    "asked 30 days ago": days_ago(30),
    "will ask": days_ago(-900),
    "recently turned down": days_ago(31),
}
VERIFIED = {"verified today": TODAY, "verified tomorrow": days_ago(-1)}

BROAD = {"five of three types", "broad with a request", "both"}
HIGH_VALUE = {"both", "just enough", "Regular", "asked 31 days ago", "verified today"}


@pytest.fixture(scope="module")
def site(make_site):
    return make_site(
        projects=[
            (pid, "maker", ptype, days_ago(400), "Name", days_ago(days), goal)
            for pid, (ptype, days, goal) in PROJECTS.items()
        ],
        backs=[
            (
                case,
                "print",
                pid,
                days_ago(300),
                REQUESTS.get(case) if pid == 8 else None,
                amount,
            )
            for case, pledges in PLEDGES.items()
            for pid, amount in pledges.items()
        ],
        refunds=[("recently turned down", 8, 1, days_ago(30), False)],
        users=[(case, case.upper(), "card", None) for case in PLEDGES],
        backers=[(case, "", "", "", "") for case in PLEDGES],
        verifies=[(case, 1, VERIFIED.get(case, days_ago(500))) for case in PLEDGES],
    )


def collect_emails(df) -> set[str]:
    return {row.email for row in df.collect()}


def test_recent_successes(spark, site):
    assert sorted(row.id for row in recent_successes(spark, site).collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_identifies_broad_and_high_value_backers(spark, site):
    assert collect_emails(broad_backers(spark, site)) == BROAD
    assert collect_emails(high_value_backers(spark, site)) == HIGH_VALUE


def test_superbackers_are_deduplicated_and_sorted(spark, site):
    expected = [(case, case.upper()) for case in sorted(BROAD | HIGH_VALUE)]
    assert find_superbackers(spark, site).collect() == expected


def test_thresholds_are_configurable(spark, site):
    lenient = SuperbackerPolicy(min_types=2, min_total=Decimal("1499.99"))
    added = (
        collect_emails(find_superbackers(spark, site, policy=lenient))
        - BROAD
        - HIGH_VALUE
    )
    assert added == {"five of two types", "a cent short"}


def test_missed_month_resets_streak(spark, site):
    rows = (
        superbacker_history(spark, site)
        .where("email = 'Regular'")
        .orderBy("as_of")
        .collect()
    )
    assert [(row.as_of.month, row.streak) for row in rows] == [(3, 1), (5, 1), (6, 2)]
