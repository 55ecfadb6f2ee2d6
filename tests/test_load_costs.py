"""Test that bulk loads and restores minimize shuffling."""

from __future__ import annotations

from datetime import date

from pledgelake.plans.ingest import bulk_load
from pledgelake.plans.restore import restore_export
from tests.support import (
    assert_same,
    make_journal,
    measure_row_metrics,
    run_reference_sql,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_restore_shuffles_only_keys_and_potential_violations(
    spark, make_site, set_conf
):
    # The card token is synthetic.
    user = dict(table_name="users", name="A", cc1="card")
    creator = dict(table_name="creators", country="Norland")
    rows = [
        user | {"email": "user1", "name": None},
        *(row | {"email": f"user{n}"} for n in range(5000) for row in (user, creator)),
        *(
            creator | {"email": email}
            for email in ("user2", "stranger", "stranger", None)
        ),
    ]
    data_dir = make_site(
        raw_export=[{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
    )
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    rejected = []
    metrics = measure_row_metrics(
        spark, lambda: rejected.extend(restore_export(spark, data_dir).collect())
    )
    assert sorted(rejected) == [
        (0, "users", "not_null"),
        (10_001, "creators", "primary_key"),
        (10_002, "creators", "foreign_key"),
        (10_003, "creators", "foreign_key"),
        (10_004, "creators", "not_null"),
    ]
    assert metrics["shuffled"] < 2.5 * len(rows)


def test_bulk_load_deduplicates_journal_only_once(spark, make_site, set_conf):
    day = date(2025, 1, 1)
    emails = [f"fan{n}" for n in range(100)]
    pledge = dict(action="add_pledge", name="print", backing=day, amount=10)
    writes = make_journal(
        *(
            pledge | {"email": email, "pid": n % 50}
            for email in emails
            for n in range(51)
        )
    )
    data_dir = make_site(
        backers=[(email, "Elm Row", "1", "00001", "Norland") for email in emails],
        projects=[(pid, "maker", "Maps", day, "Atlas", day, 50) for pid in range(50)],
        rewards=[("print", pid, 10) for pid in range(50)],
        submissions=writes + writes[:10],
    )
    set_conf(NO_BROADCASTS)
    expected = run_reference_sql("bulk_load", data_dir)
    metrics = measure_row_metrics(
        spark, lambda: assert_same(bulk_load(spark, data_dir), expected)
    )
    assert metrics["shuffled"] < 8 * len(writes)
