"""End-to-end tests that load a small site from scratch and check hand-computed results.

All names, addresses and card tokens are synthetic test data.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from pledgelake import SnapshotStore, open_tables
from pledgelake.audits.constraints import constraint_summary
from pledgelake.plans.ingest import bulk_load
from pledgelake.plans.refunds import UnknownEmployeeError, auto_reject
from pledgelake.reports.rankings import find_top_popular, find_top_success
from pledgelake.schema import TABLES
from pledgelake.writes.inserts import apply_inserts, vet_inserts
from pledgelake.writes.updates import apply_updates, vet_updates
from tests.support import CENT, make_journal, collect_reasons

LAUNCH = date(2024, 1, 10)
CLOSE = date(2024, 3, 10)
ANA, BEN, CY, MAKER = (f"{name}@example.com" for name in ("ana", "ben", "cy", "maker"))


def add_days(start_date: date, days: int) -> date:
    return start_date + timedelta(days=days)


def signup(email, role):
    address = dict(street="Elm Row", num="1", zip="00001", country="Norland")
    return dict(
        action="add_user",
        email=email,
        name="N",
        cc1="card",
        cc2="",
        kind=role,
        **address,
    )


def launch(pid, goal, deadline=CLOSE):
    details = dict(
        email=MAKER,
        ptype="Maps",
        name=f"Atlas {pid}",
        created=LAUNCH,
        deadline=deadline,
    )
    tiers = dict(names=["print", "globe"], amounts=[10, 100])
    return dict(action="add_project", pid=pid, goal=goal, **details, **tiers)


def pledge(email, pid, amount, days_after_launch, tier="print", request=None):
    dates = dict(backing=add_days(LAUNCH, days_after_launch), request=request)
    return dict(
        action="add_pledge", email=email, pid=pid, name=tier, amount=amount, **dates
    )


@pytest.fixture(scope="module")
def loaded(spark, make_site, tmp_path_factory):
    writes = make_journal(
        pledge(ANA, 1, 99, 0, tier="globe"),
        pledge(ANA, 1, 60, 1, request=add_days(CLOSE, 90)),
        pledge(ANA, 1, 70, 2),
        pledge(BEN, 1, 40, 5, request=add_days(CLOSE, 91)),
        pledge(ANA, 2, 600, 9),
        pledge(BEN, 3, 300, 5, request=add_days(CLOSE, 200)),
        pledge(CY, 4, 100 - CENT, 0),
        pledge(MAKER, 4, 50, 0),
        launch(1, 100),
        launch(2, 200),
        launch(3, 100, deadline=add_days(CLOSE, 1)),
        launch(4, 100),
        launch(5, 100),
        dict(action="add_type", name="Maps", eid=7),
        dict(action="add_verification", email=ANA, eid=7, verified=LAUNCH),
        dict(action="add_employee", eid=7, name="E", salary=1),
        signup(ANA, "BACKER"),
        signup(BEN, "BOTH"),
        signup(CY, "backer"),
        signup(CY, "BACKER"),
        signup(MAKER, "CREATOR"),
    )
    store_path = str(tmp_path_factory.mktemp("store"))
    return (
        store_path,
        bulk_load(spark, make_site(submissions=writes), out=store_path).collect(),
    )


@pytest.fixture(scope="module")
def tables(spark, loaded):
    return open_tables(spark, loaded[0])


def make_batch(spark, schema, *rows):
    numbered_rows = [(seq, *row) for seq, row in enumerate(rows)]
    return spark.createDataFrame(numbered_rows, f"seq long, {schema}")


def test_bulk_load_inserts_parents_first_regardless_of_seq(spark, loaded):
    store_path, counts = loaded
    assert {row.action: (row.accepted, row.rejected) for row in counts} == {
        "add_user": (4, 1),
        "add_employee": (1, 0),
        "add_verification": (1, 0),
        "add_type": (1, 0),
        "add_project": (5, 0),
        "add_pledge": (5, 3),
    }
    quarantined_df = SnapshotStore(spark, store_path).read("quarantine/add_pledge")
    assert collect_reasons(quarantined_df) == ["minimum", "primary_key", "foreign_key"]
    assert constraint_summary(spark, store_path).where("violations > 0").isEmpty()


def test_rejects_user_without_role_and_project_without_reward(spark, tables):
    user_df = make_batch(
        spark, TABLES["users"].schema, ("new@example.com", "N", "card", None)
    )
    assert collect_reasons(vet_inserts(tables, user_df, "users")) == ["no_role"]
    project_df = spark.sql(
        f"SELECT 1L seq, 9L id, '{MAKER}' email, 'Maps' ptype, DATE '2024-01-01' created,"
        " 'N' name, created deadline, CAST(1 AS decimal(18,2)) goal"
    )
    assert collect_reasons(vet_inserts(tables, project_df, "projects")) == ["no_reward"]


def test_role_can_be_added_to_existing_user(spark, tables):
    rows = [
        (ANA, "Norland"),
        (ANA, "Elsewhere"),
        (BEN, "Norland"),
        ("?", "Norland"),
        (CY, None),
    ]
    validated_df = vet_inserts(
        tables, make_batch(spark, TABLES["creators"].schema, *rows), "creators"
    )
    assert collect_reasons(validated_df) == [
        "ok",
        "primary_key",
        "primary_key",
        "foreign_key",
        "not_null",
    ]
    creators_df = tables.changed(
        apply_inserts(tables, validated_df, "creators")
    ).creators
    assert dict(creators_df.collect()) == {
        ANA: "Norland",
        BEN: "Norland",
        MAKER: "Norland",
    }


def test_refund_decisions_are_validated_against_request_date(spark, tables):
    decisions_df = make_batch(
        spark,
        TABLES["refunds"].schema,
        (ANA, 2, 7, add_days(CLOSE, 5), True),
        (CY, 1, 7, add_days(CLOSE, 5), True),
        (ANA, 1, 7, add_days(CLOSE, 89), True),
        (ANA, 1, 7, add_days(CLOSE, 90), True),
        (BEN, 1, 7, add_days(CLOSE, 300), True),
    )
    validated_df = vet_inserts(tables, decisions_df, "refunds")
    assert collect_reasons(validated_df) == [
        "no_request",
        "no_request",
        "too_early",
        "ok",
        "late",
    ]
    refunds_df = tables.changed(apply_inserts(tables, validated_df, "refunds")).refunds
    assert {row.email: row.accepted for row in refunds_df.collect()} == {
        ANA: True,
        BEN: False,
    }


def test_refund_request_requires_funded_and_closed_project(spark, tables):
    requests_df = make_batch(
        spark,
        "email string, id long, request date",
        (CY, 4, add_days(CLOSE, 1)),
        (ANA, 1, CLOSE),
        (ANA, 1, add_days(CLOSE, 9)),
        (ANA, 1, add_days(CLOSE, 1)),
        (ANA, 1, None),
    )
    validated_df = vet_updates(tables, requests_df, "backs")
    assert collect_reasons(validated_df) == [
        "unfunded",
        "too_early",
        "ok",
        "ok",
        "too_early",
    ]
    backs_df = tables.changed(apply_updates(tables, validated_df, "backs")).backs
    assert backs_df.where(f"email = '{ANA}' AND id = 1").first().request == add_days(
        CLOSE, 1
    )


def test_partial_update_is_validated_against_existing_columns(spark, tables):
    updates_df = make_batch(
        spark,
        "id long, deadline date",
        (1, LAUNCH),
        (2, add_days(LAUNCH, -1)),
        (9, CLOSE),
    )
    assert collect_reasons(vet_updates(tables, updates_df, "projects")) == [
        "ok",
        "check",
        "no_match",
    ]


def test_late_requests_are_auto_rejected_as_of_request_date(spark, loaded, tmp_path):
    store_path = str(tmp_path)

    def run_auto_reject(source, as_of_date):
        return [
            row.pid
            for row in auto_reject(
                spark, source, out=store_path, today=as_of_date
            ).collect()
        ]

    assert run_auto_reject(loaded[0], add_days(CLOSE, 90)) == []
    assert run_auto_reject(store_path, add_days(CLOSE, 91)) == [1]
    assert run_auto_reject(store_path, add_days(CLOSE, 91)) == []
    assert run_auto_reject(store_path, add_days(CLOSE, 200)) == [3]
    assert open_tables(spark, store_path).refunds.count() == 2


def test_auto_reject_with_unknown_employee_writes_nothing(spark, loaded, tmp_path):
    with pytest.raises(UnknownEmployeeError):
        auto_reject(spark, loaded[0], out=str(tmp_path), employee=8)
    assert list(tmp_path.iterdir()) == []
    assert auto_reject(spark, loaded[0], employee=8, today=CLOSE).isEmpty()


@pytest.mark.parametrize(
    ("n", "today", "ids"),
    [
        (None, add_days(CLOSE, 1), [3, 2, 1, 4]),
        (2, add_days(CLOSE, 1), [3, 2]),
        (10**6, CLOSE, [2, 1, 4]),
        (7, add_days(CLOSE, -1), []),
        (0, CLOSE, []),
    ],
)
def test_success_ranking(spark, tables, n, today, ids):
    rows = find_top_success(spark, tables, n=n, today=today, ptype="Maps").collect()
    assert [(row.position, row.id) for row in rows] == list(enumerate(ids, 1))


@pytest.mark.parametrize(
    ("n", "day", "ranked"),
    [
        (None, 9, [(1, 5), (3, 5), (2, 9)]),
        (7, 8, [(1, 5), (3, 5)]),
        (1, 5, [(1, 5)]),
        (7, 4, []),
    ],
)
def test_funding_speed_ranking(spark, tables, n, day, ranked):
    rows = find_top_popular(
        spark, tables, n=n, today=add_days(LAUNCH, day), ptype="Maps"
    ).collect()
    assert [(row.id, row.days) for row in rows] == ranked


@pytest.mark.parametrize("rank", [find_top_success, find_top_popular])
def test_negative_n_raises_value_error(spark, tables, rank):
    with pytest.raises(ValueError, match="negative"):
        rank(spark, tables, n=-1)
