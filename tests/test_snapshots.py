"""Tests for atomic snapshot commits and for restarting interrupted jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgelake import SnapshotStore
from pledgelake.plans.exports import (
    compact_tables,
    load_tables,
    save_tables,
    store_tables,
)
from pledgelake.plans.ingest import add_employees, add_pledges
from pledgelake.plans.maintenance import delete_rows
from pledgelake.plans.refunds import refund_cycle
from pledgelake.schema import TABLES
from pledgelake.sources.footers import SchemaError
from pledgelake.sources.snapshots import Draft
from tests.support import (
    Stop,
    assert_same,
    to_multiset,
    make_journal,
    read_rows,
    run_reference_sql,
    inject_failure,
    write_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


def test_saved_snapshot_matches_input(spark, awkward, store):
    save_tables(spark, awkward, out=store.folder)
    assert store.current().version == 2
    for name, table in TABLES.items():
        assert store.read(name).dtypes == list(table.columns.items())
        assert to_multiset(store.read(name)) == to_multiset(read_rows(awkward, name))
        assert store.current().tables[name].paths != store.at(1).tables[name].paths


def test_failed_write_preserves_previous_snapshot(spark, awkward, store):
    store_tables(spark, awkward, store.folder)
    previous_snapshot = store.current()
    with inject_failure(Draft, "write", call=5), pytest.raises(Stop):
        compact_tables(spark, store.folder)
    assert store.current() == previous_snapshot
    assert to_multiset(store.read("backs")) == to_multiset(read_rows(awkward, "backs"))


def test_partially_written_step_is_retried_as_new_attempt(spark, store, tmp_path):
    write_rows(
        tmp_path / "store/data/00000001-run/step/attempt-0/part.parquet", "creators", []
    )
    written = Draft(store, store.current(), "run").write("step", spark.range(3))
    assert written.paths[0].endswith("attempt-1")
    assert written.read(spark).count() == 3


def test_concurrent_drafts_cannot_commit_same_version(spark, store):
    first, second = (
        Draft(store, store.current(), run_id) for run_id in ("first", "second")
    )
    first.append("numbers", spark.range(1))
    second.append("numbers", spark.range(2))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert store.read("numbers").count() == 1


def test_restart_skips_completed_stages(spark, awkward, store, tmp_path):
    with inject_failure(Draft, "write_split", call=2), pytest.raises(Stop):
        refund_cycle(spark, awkward, out=store.folder)
    assert store.current().version == 0
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    result = refund_cycle(spark, awkward, out=store.folder)
    assert_same(result, run_reference_sql("refund_cycle", awkward))
    first_stage = {"request_refund", "requested"}
    stage_files = [
        path for path in tmp_path.rglob("*.parquet") if first_stage & set(path.parts)
    ]
    assert first_stage <= {part for path in mtimes_before for part in path.parts}
    assert {path: path.stat().st_mtime_ns for path in stage_files} == mtimes_before


def test_applying_journal_in_place_is_idempotent(spark, awkward, store):
    store_tables(spark, awkward, store.folder)
    options = dict(out=store.folder, journal=f"{awkward}/submissions.parquet")
    for _ in range(2):
        outcomes = delete_rows(spark, store.folder, **options)
        assert_same(outcomes, run_reference_sql("delete_rows", awkward))
        assert store.current().version == 2


def test_reloading_export_restores_original_rows(spark, awkward, store):
    journal = f"{awkward}/submissions.parquet"
    initial_count = len(read_rows(awkward, "employees"))
    for _ in range(2):
        store_tables(spark, awkward, store.folder)
        assert store.read("employees").count() == initial_count
        outcomes = add_employees(spark, store.folder, out=store.folder, journal=journal)
        added_count = store.read("employees").count() - initial_count
        assert (
            0
            < added_count
            == outcomes.count() - store.read("quarantine/add_employee").count()
        )


def test_split_journal_matches_full_run_and_is_append_only(
    spark, awkward, store, tmp_path
):
    initial_paths = (
        store_tables(spark, awkward, store.folder).snapshot.tables["backs"].paths
    )
    writes = read_rows(awkward, "submissions")
    outcomes = to_multiset([])
    for is_second_batch in (False, True):
        batch = [
            write for write in writes if (write["seq"] > 12_000) == is_second_batch
        ]
        path = write_rows(tmp_path / f"{is_second_batch}.parquet", "submissions", batch)
        outcomes += to_multiset(
            add_pledges(spark, store.folder, out=store.folder, journal=path)
        )
    assert outcomes == to_multiset(run_reference_sql("add_pledges", awkward))
    accepted_count = sum(row[3] == "accepted" for row in outcomes)
    assert (
        store.read("backs").count() == len(read_rows(awkward, "backs")) + accepted_count
    )
    assert store.read("quarantine/add_pledge").count() == len(outcomes) - accepted_count
    assert store.current().tables["backs"].paths[:1] == initial_paths


def test_only_modified_tables_are_read_and_rewritten(spark, store, tmp_path):
    delete = dict(action="delete", target="refunds", email="fan", pid=1)
    write_rows(tmp_path / "submissions.parquet", "submissions", make_journal(delete))
    path = write_rows(tmp_path / "refunds.parquet", "refunds", [])
    assert (
        delete_rows(spark, str(tmp_path), out=store.folder).first().outcome == "skipped"
    )
    assert store.current().tables["refunds"].paths == (f"file:{path}",)


def test_invalid_export_reports_all_schema_errors(spark, tmp_path: Path):
    for name in set(TABLES) - {"updates", "employees"}:
        write_rows(tmp_path / f"{name}.parquet", name, [])
    pq.write_table(
        pa.table({"id": ["1"], "name": ["A"]}), tmp_path / "employees.parquet"
    )
    with pytest.raises(SchemaError) as exc_info:
        load_tables(spark, str(tmp_path))
    for message in (
        "table updates is missing",
        "employees.id is string",
        "salary is missing",
    ):
        assert message in str(exc_info.value)
