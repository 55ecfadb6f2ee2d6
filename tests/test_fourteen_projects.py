"""End-to-end tests on fourteen projects with the same goal and one day of pledges.

Expected results are calculated by hand. All users, addresses and card tokens are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from pledgelake.plans.ingest import bulk_load
from pledgelake.plans.refunds import auto_reject, decide_refunds, request_refunds
from pledgelake.reports.rankings import find_top_popular, find_top_success
from tests.support import make_journal, collect_reasons, write_rows

day = date.fromisoformat

TIERS = ["bronze", "silver", "gold", "platinum"]
BRONZE, SILVER, GOLD, PLATINUM = TIERS
EARLY, LATE = day("2023-03-07"), day("2030-03-04")

# (type, creation date, deadline, minimum amount per tier), indexed by project id.
PROJECTS = [
    ("Tech", "2022-11-10", "2023-11-10", [1000, 2000, 3000]),
    ("Travel", "2022-11-10", "2024-11-10", [2000, 4000, 6000]),
    ("Music", "2022-11-10", "2025-11-10", [1000, 2000, 3000]),
    ("Game", "2022-11-10", "2026-11-10", [2000, 4000, 6000]),
    ("Travel", "2022-11-10", "2027-11-10", [2000, 5000, 7000, 10000]),
    ("Oil", "2022-11-10", "2028-11-10", [1000, 2000, 3000]),
    ("Cuisine", "2022-11-10", "2029-11-10", [1000, 2000, 3000]),
    ("Video", "2022-11-10", "2032-11-10", [500, 2000, 3000]),
    ("Maps", "2022-11-10", "2033-11-10", [400, 2000, 3000]),
    ("Travel", "2022-11-30", "2045-11-10", [100, 200, 300]),
    ("Travel", "2022-12-10", "2045-11-10", [100, 200, 300]),
    ("Travel", "2022-10-10", "2045-11-10", [100, 200, 300]),
    ("Travel", "2022-11-17", "2045-11-10", [100, 200, 300]),
    ("Travel", "2022-12-08", "2045-11-10", [100, 200, 300]),
]

# (tier, amount, refund request date), keyed by project id. Backer n makes the pledge at index n.
UNDERFUNDED_PLEDGES = [(BRONZE, 1500, None), (SILVER, 2300, None), (GOLD, 3600, None)]
PLEDGES = {
    0: [(BRONZE, 1500, LATE), (SILVER, 2300, None), (GOLD, 3600, EARLY)],
    1: [
        (BRONZE, 2000, day("2024-03-04")),
        (BRONZE, 3000, LATE),
        (SILVER, 4000, LATE),
        *UNDERFUNDED_PLEDGES,
    ],
    2: [
        (BRONZE, 1500, LATE),
        (GOLD, 3600, EARLY),
        (BRONZE, 5000, LATE),
        (GOLD, 5000, LATE),
    ],
    3: UNDERFUNDED_PLEDGES,
    4: [
        (BRONZE, 4000, LATE),
        (PLATINUM, 10000, LATE),
        (PLATINUM, 10000, LATE),
        *UNDERFUNDED_PLEDGES,
    ],
    5: [(BRONZE, 1500, None), (GOLD, 3600, EARLY), (BRONZE, 1000, LATE)],
    6: [(SILVER, 2699, LATE)],
    7: [(BRONZE, 5000, LATE), (BRONZE, 5000, LATE)],
    8: [
        (BRONZE, 500, None),
        (BRONZE, 600, LATE),
        (BRONZE, 7000, None),
        (GOLD, 5000, None),
    ],
    9: [(SILVER, 200, LATE), (GOLD, 5000, None)],
    10: [(GOLD, 50000, None)],
    11: [(SILVER, 500, None)],
}


def pledge_key(backer: int, pid: int | None = None) -> dict:
    return {"email": f"person{backer}@example.com", "pid": pid}


def initial_writes():
    yield dict(action="add_employee", eid=1, name="E", salary=1000)
    address = dict(street="Elm Row", num="1", zip="00001", country="Norland")
    for backer in range(6):
        yield dict(
            pledge_key(backer),
            action="add_user",
            name="N",
            cc1="card",
            kind="BOTH",
            **address,
        )
    for ptype in dict.fromkeys(ptype for ptype, *_ in PROJECTS):
        yield dict(action="add_type", name=ptype, eid=1)
    for pid, (ptype, created, deadline, min_amounts) in enumerate(PROJECTS):
        fields = dict(
            ptype=ptype, created=day(created), deadline=day(deadline), goal=10000
        )
        tiers = dict(names=TIERS[: len(min_amounts)], amounts=min_amounts)
        yield dict(
            pledge_key(0, pid), action="add_project", name="N", **fields, **tiers
        )
    for pid, pledges in PLEDGES.items():
        for backer, (tier, amount, request_date) in enumerate(pledges):
            fields = dict(
                name=tier,
                amount=amount,
                backing=day("2023-03-04"),
                request=request_date,
            )
            yield dict(pledge_key(backer, pid), action="add_pledge", **fields)


@pytest.fixture(scope="module")
def store(spark, make_site, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    counts_df = bulk_load(
        spark, make_site(submissions=make_journal(*initial_writes())), out=store_dir
    )
    assert counts_df.where("rejected > 0").collect() == [("add_pledge", 36, 27, 9)]
    return store_dir


@pytest.mark.parametrize(
    ("n", "today", "ranked"),
    [
        (3, "2045-11-13", [(10, 50000), (4, 24000), (1, 9000)]),
        (7, "2045-11-09", [(4, 24000), (1, 9000)]),
        (7, "2045-11-14", [(10, 50000), (4, 24000), (1, 9000), (9, 5200), (11, 500)]),
    ],
)
def test_ranks_most_successful_travel_projects(spark, store, n, today, ranked):
    top_df = find_top_success(spark, store, n=n, today=day(today), ptype="Travel")
    assert top_df.select("id", "amount").collect() == ranked


@pytest.mark.parametrize(
    ("n", "today"), [(3, "2055-11-13"), (7, "2045-11-09"), (7, "2055-11-14")]
)
def test_ranks_travel_projects_by_days_to_goal(spark, store, n, today):
    top_df = find_top_popular(spark, store, n=n, today=day(today), ptype="Travel")
    assert top_df.select("id", "days").collect() == [(10, 84), (4, 114)]


def test_late_requests_are_auto_rejected_once_on_request_date(spark, store, tmp_path):
    assert auto_reject(spark, store, employee=1, today=day("2030-03-03")).count() == 0
    assert (
        auto_reject(spark, store, employee=1, today=LATE, out=str(tmp_path)).count()
        == 11
    )
    assert auto_reject(spark, str(tmp_path), employee=1, today=LATE).count() == 0


def test_refund_request_and_decision_reasons(spark, store, tmp_path):
    def make_decision(backer, pid, decision_date):
        fields = dict(eid=1, decided=day(decision_date), accepted=True)
        return dict(pledge_key(backer, pid), action="decide_refund", **fields)

    writes = make_journal(
        dict(pledge_key(1, 9), action="request_refund", request=day("2030-03-05")),
        dict(pledge_key(0, 8), action="request_refund", request=day("2033-11-11")),
        make_decision(1, 0, "2023-11-10"),
        make_decision(5, 2, "2023-04-06"),
        make_decision(0, 1, "2024-03-04"),
        make_decision(0, 1, "2024-03-03"),
        make_decision(0, 0, "2033-03-04"),
        make_decision(0, 2, "2023-04-06"),
    )
    path = write_rows(tmp_path / "writes.parquet", "submissions", writes)
    assert collect_reasons(request_refunds(spark, store, journal=path)) == [
        "unfunded",
        "ok",
    ]
    decision_reasons = collect_reasons(decide_refunds(spark, store, journal=path))
    assert decision_reasons == [
        "no_request",
        "no_request",
        "ok",
        "too_early",
        "late",
        "too_early",
    ]
