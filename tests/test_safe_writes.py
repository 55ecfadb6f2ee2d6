"""Test that jobs validate input schemas, are idempotent, and rewrite only affected data.

All names and card tokens are synthetic test data.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgelake import SnapshotStore, Tables, open_tables
from pledgelake.audits.preflight import primary_key_violations
from pledgelake.plans.imports import import_pledges
from pledgelake.plans.ingest import add_employees, add_project_types
from pledgelake.plans.maintenance import delete_rows, edit_users
from pledgelake.plans.refunds import refund_cycle, request_refunds
from pledgelake.plans.steps import StoreInUseError, commit_once
from pledgelake.sources import snapshots
from pledgelake.sources.footers import SchemaError
from pledgelake.sources.journal import pending, read_journal
from pledgelake.streaming.pledges import stream_goal_alerts, stream_pledge_intake
from pledgelake.writes.deletes import vet_deletes
from pledgelake.writes.inserts import apply_inserts, vet_inserts
from tests.support import (
    to_multiset,
    make_journal,
    get_query_plan,
    collect_reasons,
    write_rows,
)

DAY = date(2025, 1, 1)
ASKED = date(2025, 1, 5)
DECIDED = date(2025, 1, 9)
ATLAS = (1, "maker", "Maps", DAY, "Atlas", DAY, 5)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "the store"))


@pytest.mark.parametrize("table", ["submissions", "users"])
def test_schema_error_lists_missing_columns_and_type_mismatches(
    spark, make_site, store, tmp_path, table
):
    folder = make_site()
    path = f"{folder}/{table}.parquet"
    arrow_table = pq.read_table(path).drop_columns(["cc1", "cc2"])
    pq.write_table(arrow_table.append_column("cc1", pa.array([], pa.int64())), path)
    with pytest.raises(
        SchemaError, match=f"{table}.cc1 is bigint.*{table}.cc2 is missing"
    ):
        edit_users(spark, folder, out=store.folder)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("stream", "table"),
    [(stream_pledge_intake, "submissions"), (stream_goal_alerts, "backs")],
)
def test_stream_rejects_files_with_missing_column(
    spark, make_site, store, stream, table
):
    folder = make_site()
    path = f"{folder}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(["amount"]), path)
    with pytest.raises(SchemaError, match=f"{table}.amount is missing"):
        stream(spark, folder, out=store.folder)
    assert not store.current().version


def test_stream_starts_with_empty_source_directory(spark, make_site, tmp_path):
    assert stream_goal_alerts(spark, make_site(), source=str(tmp_path)).isEmpty()


def test_replayed_journal_applies_only_new_entries(spark, make_site, store):
    def make_delete(target, email):
        return dict(action="delete", target=target, email=email)

    writes = [make_delete("users", "ana"), make_delete("creators", "ana")]
    folder = make_site(
        users=[("ana", "A", "card", None), ("ben", "B", "card", None)],
        creators=[("ana", "Norland")],
        submissions=make_journal(*writes),
    )
    first_run_df = delete_rows(spark, folder, out=store.folder)
    assert to_multiset(first_run_df.select("seq", "outcome")) == {
        (1, "failed"): 1,
        (2, "accepted"): 1,
    }
    replay_folder = make_site(
        submissions=make_journal(*writes, make_delete("users", "ben"))
    )
    second_run_df = delete_rows(
        spark,
        store.folder,
        out=store.folder,
        journal=f"{replay_folder}/submissions.parquet",
    )
    assert to_multiset(second_run_df.select("seq", "outcome")) == {(3, "accepted"): 1}
    assert [row.email for row in store.read("users").collect()] == ["ana"]


def test_incremental_import_loads_only_new_records(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    for seq in (1, 2):
        (tmp_path / f"in/{seq}.csv").write_text(
            f"{seq},ana,print,5,2025-3-4,,10\nbroken {seq}\n"
        )
        import_pledges(spark, str(tmp_path / "in"), out=store.folder)
    assert sorted(row.seq for row in store.read("imported_pledges").collect()) == [1, 2]
    assert store.read("quarantine/imported_pledges").count() == 2


def test_job_cannot_overwrite_earlier_commit_in_store(spark, make_site, store):
    folder = make_site(
        submissions=make_journal(dict(action="add_employee", eid=1, name="E", salary=1))
    )
    add_employees(spark, folder, out=store.folder)
    with pytest.raises(StoreInUseError):
        add_project_types(spark, folder, out=store.folder)
    assert store.read("employees").count() == 1


def test_fractional_cents_fail_validation(spark):
    rows = [(1, 1, "A", Decimal("0.004")), (2, 2, "B", Decimal("1.250"))]
    batch_df = spark.createDataFrame(
        rows, "seq long, id long, name string, salary decimal(9,3)"
    )
    tables = Tables.of(spark)
    validated_df = vet_inserts(tables, batch_df, "employees")
    assert collect_reasons(validated_df) == ["check", "ok"]
    updated_tables = tables.changed(apply_inserts(tables, validated_df, "employees"))
    assert updated_tables.employees.dtypes == tables.employees.dtypes


def test_refund_cycle_quarantines_decision_for_unknown_project(spark, make_site, store):
    decision = dict(
        action="decide_refund", email="ana", eid=1, decided=DECIDED, accepted=True
    )
    request = dict(action="request_refund", email="ana", request=ASKED)
    folder = make_site(
        employees=[(1, "E", 1)],
        projects=[ATLAS],
        backs=[("ana", "print", 1, DAY, None, 5), ("ana", "print", 404, DAY, DAY, 5)],
        submissions=make_journal(
            *(write | {"pid": pid} for write in (request, decision) for pid in (1, 404))
        ),
    )
    result_df = refund_cycle(spark, folder, out=store.folder)
    assert result_df.collect() == [("ana", 1, ASKED, 1, DECIDED, True, "submitted")]
    assert to_multiset(store.read("backs").select("id", "request")) == {
        (1, ASKED): 1,
        (404, DAY): 1,
    }
    assert store.read("refunds").collect() == [("ana", 1, 1, DECIDED, True)]
    assert collect_reasons(store.read("quarantine/request_refund")) == ["unfunded"]
    assert collect_reasons(store.read("quarantine/decide_refund")) == ["no_project"]


@pytest.fixture
def four_files(spark, make_site, store):
    """Return the path to a store with four pledges, each in a separate file."""
    backs = [(f"fan{i}", "print", 1, DAY, None, 2) for i in range(4)]

    def write_file_per_pledge(draft):
        backs_df = draft.read("backs")
        parts = [
            draft.write(email, backs_df.where(backs_df.email == email))
            for email, *_ in backs
        ]
        draft.replace("backs", sum(parts[1:], parts[0]))

    commit_once(
        spark,
        "deal",
        make_site(projects=[ATLAS], backs=backs),
        store.folder,
        write_file_per_pledge,
    )
    return store.folder


def test_single_refund_request_rewrites_no_files(
    spark, store, four_files, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "FOLD_SHARE", 0.5)
    original_files = set(store.read("backs").inputFiles())
    journal = make_journal(
        dict(action="request_refund", email="fan2", pid=1, request=ASKED)
    )
    path = write_rows(tmp_path / "request.parquet", "submissions", journal)
    request_refunds(spark, four_files, out=four_files, journal=path)
    assert original_files < set(store.read("backs").inputFiles())
    requests = sorted(store.read("backs").select("email", "request").collect())
    assert requests == [("fan0", None), ("fan1", None), ("fan2", ASKED), ("fan3", None)]
    assert stream_goal_alerts(spark, four_files).collect() == [(1, DAY, 8, 8, 4)]


def test_goal_alerts_read_pledges_from_snapshot_store(spark, four_files, tmp_path):
    assert stream_goal_alerts(spark, four_files).collect() == [(1, DAY, 8, 8, 4)]
    with pytest.raises(ValueError, match="name a source"):
        stream_goal_alerts(spark, four_files, out=str(tmp_path / "alerts"))


def test_stored_keys_are_semi_joined_to_batch_before_aggregation(spark, awkward):
    deletes_df = pending(read_journal(spark, awkward), "delete")
    validated_df = vet_deletes(open_tables(spark, awkward), deletes_df)
    for result_df in (validated_df, primary_key_violations(spark, awkward)):
        plan_tree = get_query_plan(result_df).partition("\n\n")[0]
        assert plan_tree.index("HashAggregate") < plan_tree.index("LeftSemi")
