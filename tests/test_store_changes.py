"""Tests for storing changes as delete markers and appends, with incrementally updated totals."""

from __future__ import annotations

from collections import Counter

import pytest

from pledgelake import SnapshotStore, open_tables
from pledgelake.jobs import JOBS
from pledgelake.plans.differences import snapshot_changes, get_table_changes
from pledgelake.plans.exports import compact_tables, store_tables
from pledgelake.schema import TABLES
from pledgelake.sources import snapshots
from pledgelake.sources.pledge_totals import PLEDGE_TOTALS
from pledgelake.sources.snapshots import Draft
from tests.serial_site import SerialSite, row_for
from tests.support import (
    Stop,
    assert_same,
    to_multiset,
    read_rows,
    run_reference_sql,
    inject_failure,
)


@pytest.fixture
def store(spark, awkward, tmp_path):
    store_tables(spark, awkward, str(tmp_path / "the store"))
    return SnapshotStore(spark, str(tmp_path / "the store"))


def run_job_in_store(store, job, folder):
    journal = f"{folder}/submissions.parquet"
    return JOBS[job](store.spark, store.folder, out=store.folder, journal=journal)


def assert_totals_match(store, pledges):
    counts = Counter(row["id"] for row in pledges)
    totals = Counter()
    for row in pledges:
        totals[row["id"]] += row["amount"]
    stored = open_tables(store.spark, store.folder).totals
    assert sorted(stored.collect()) == sorted(
        (pid, counts[pid], totals[pid]) for pid in counts
    )
    assert not set(stored.inputFiles()) & set(store.read("backs").inputFiles())


@pytest.mark.parametrize("fold_share", [1, 0.05], ids=["marked", "folded"])
def test_job_sequence_matches_serial_execution(
    spark, awkward, store, monkeypatch, fold_share
):
    monkeypatch.setattr(snapshots, "FOLD_SHARE", fold_share)
    monkeypatch.setattr(snapshots, "MAX_TOTAL_PARTS", 3)
    site = SerialSite({name: read_rows(awkward, name) for name in TABLES})
    initial = {
        name: {key: dict(row) for key, row in site.rows[name].items()}
        for name in TABLES
    }
    writes = {write["seq"]: write for write in read_rows(awkward, "submissions")}
    for job in (
        "delete_rows",
        "add_pledges",
        "request_refunds",
        "edit_pledges",
        "rekey_projects",
    ):
        accepted = (
            run_job_in_store(store, job, awkward)
            .where("outcome = 'accepted'")
            .collect()
        )
        for write in (writes[row.seq] for row in sorted(accepted)):
            # Edits are validated against pre-batch totals, which serial execution would change.
            if job == "edit_pledges":
                site.put("backs", row_for("backs", write))
            else:
                site.run([write])
        assert_totals_match(store, site.rows["backs"].values())

    current = store.current()
    rewritten = current.tables["backs"].paths[0] != store.at(1).tables["backs"].paths[0]
    assert rewritten == (fold_share < 1)
    assert current.tables["backs"].removed_share(spark) <= fold_share
    assert len(current.tables[PLEDGE_TOTALS].paths) <= 3
    for name in TABLES:
        assert to_multiset(store.read(name)) == to_multiset(
            list(site.rows[name].values())
        ), name
    for name in ("backs", "refunds"):
        table, replica = TABLES[name], initial[name]
        for change in get_table_changes(spark, name, store.at(1), current).collect():
            key = {column: change[column] for column in table.key}
            assert replica.pop(tuple(key.values()), None) == (
                change.old and key | change.old.asDict()
            )
            if change.new:
                replica[tuple(key.values())] = key | change.new.asDict()
        assert replica == site.rows[name]


def test_restarted_pledge_cycle_keeps_totals_consistent(spark, awkward, store):
    with inject_failure(Draft, "write_tables", call=3), pytest.raises(Stop):
        run_job_in_store(store, "pledge_cycle", awkward)
    assert_totals_match(store, read_rows(awkward, "backs"))
    assert_same(
        run_job_in_store(store, "pledge_cycle", awkward),
        run_reference_sql("pledge_cycle", awkward),
    )
    assert_totals_match(store, store.read("backs").collect())


def test_deleted_key_can_be_reinserted_and_compaction_preserves_data(
    spark, store, monkeypatch
):
    monkeypatch.setattr(snapshots, "FOLD_SHARE", 1)
    pledges = store.read("backs")
    deleted, reinserted = (
        pledges.where(f"id % 3 = {remainder}") for remainder in (0, 1)
    )
    draft = Draft(store, store.current(), "test")
    draft.remove("backs", spark.range(404, 405))
    draft.remove("backs", deleted.union(reinserted).select("id"))
    draft.append("backs", reinserted.union(deleted))
    draft.remove("backs", deleted.select("email", "id"))
    expected = pledges.where("id % 3 <> 0")
    assert {row.id for row in draft.totals().collect()} == {
        row.id for row in expected.collect()
    }
    draft.commit()
    changes = snapshot_changes(spark, store.folder).select("table_name", "change")
    assert to_multiset(changes) == {("backs", "delete"): deleted.count()}

    assert not compact_tables(spark, store.folder).snapshot.tables["backs"].removed
    assert snapshot_changes(spark, store.folder).isEmpty()
    assert to_multiset(store.read("backs")) == to_multiset(expected)
    assert_totals_match(store, expected.collect())
    assert to_multiset(store.at(1).tables["backs"].read(spark)) == to_multiset(pledges)


@pytest.mark.parametrize(
    "job", ["project_funding", "find_top_success", "find_superbackers"]
)
def test_reports_from_stored_totals_match_full_recompute(spark, awkward, store, job):
    assert_same(JOBS[job](spark, store.folder), run_reference_sql(job, awkward))
