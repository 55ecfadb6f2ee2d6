"""Tests that streams match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from pledgelake import SnapshotStore, open_tables
from pledgelake.jobs import JOBS
from pledgelake.plans.totals import get_current_funding, upsert_pledge_batch
from pledgelake.sources import upserts
from pledgelake.sources.snapshots import Draft
from pledgelake.streaming.pledges import REJECTED_PLEDGES, stream_pledge_intake
from tests.support import (
    assert_same,
    to_multiset,
    read_rows,
    run_sql,
    run_reference_sql,
    inject_failure,
    write_rows,
)

STREAMS = [name for name in JOBS if name.startswith("stream_")]


def shuffled_parts(folder, table, num_parts):
    rows = read_rows(folder, table)
    random.Random(5).shuffle(rows)
    return [rows[start::num_parts] for start in range(num_parts)]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_handles_late_data_and_restarts(spark, awkward, tmp_path, job):
    table = "backs" if job == "stream_goal_alerts" else "submissions"
    first, second, third = shuffled_parts(awkward, table, 3)
    options = dict(
        out=str(tmp_path / "out"), source=str(tmp_path / "in"), files_per_batch=1
    )
    write_rows(tmp_path / "in/1.parquet", table, first)
    write_rows(tmp_path / "in/2.parquet", table, second)
    # The first batch is committed but not acknowledged; the second is written but not committed.
    for fail_after_commit in (True, False):
        expect_failure = pytest.raises(StreamingQueryException, match="support.Stop")
        with inject_failure(
            Draft, "commit", after_call=fail_after_commit
        ), expect_failure:
            JOBS[job](spark, awkward, **options)
    write_rows(tmp_path / "in/3.parquet", table, third)
    assert_same(JOBS[job](spark, awkward, **options), run_reference_sql(job, awkward))
    assert SnapshotStore(spark, options["out"]).current().version == 3


def test_stream_intake_quarantines_same_rows_as_batch_job(spark, awkward, tmp_path):
    for batch_id, batch in enumerate(shuffled_parts(awkward, "submissions", 2)):
        write_rows(tmp_path / f"in/{batch_id}.parquet", "submissions", batch)
    store = SnapshotStore(spark, str(tmp_path / "out"))
    source = str(tmp_path / "in")
    stream_pledge_intake(
        spark, awkward, out=store.folder, source=source, files_per_batch=1
    )
    outcomes = run_reference_sql("add_pledges", awkward).to_pylist()
    quarantined = REJECTED_PLEDGES.current(store).select(
        "seq", "email", "id", "outcome", "reason"
    )
    assert to_multiset(quarantined) == to_multiset(
        [row for row in outcomes if row["outcome"] != "accepted"]
    )


def test_incremental_totals_match_full_recompute(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_PARTS", 2)
    store = SnapshotStore(spark, str(tmp_path))
    tables = open_tables(spark, awkward)
    applied = [
        upsert_pledge_batch(
            store, f"part-{part}", tables.backs.where(f"day(backing) % 4 = {part}")
        )
        for part in (0, 1, 2, 1, 3, 0)
    ]
    assert applied == [True, True, True, False, True, False]
    assert len(store.current().tables["project_totals"].paths) == 2
    recompute_sql = """
        SELECT id, count(*) AS pledges, sum(amount)::DECIMAL(28,2) AS total,
               max(backing) AS last_backing, count(DISTINCT day(backing) % 4)::INT AS batches,
               total >= goal AS funded
        FROM backs LEFT JOIN projects USING (id) GROUP BY id, goal"""
    assert_same(
        get_current_funding(store, tables.projects), run_sql(awkward, recompute_sql)
    )
