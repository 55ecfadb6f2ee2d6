"""Tests that micro-batch I/O scales with the batch rather than with accumulated state."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from pledgelake import SnapshotStore
from pledgelake.jobs import JOBS
from pledgelake.sources import upserts
from pledgelake.sources.layout import cluster_table
from pledgelake.sources.snapshots import Draft
from pledgelake.sources.tables import Tables
from pledgelake.sources.upserts import KeyedTable
from pledgelake.streaming import feeds
from tests.support import (
    assert_same,
    to_multiset,
    make_journal,
    measure_row_metrics,
    run_reference_sql,
    write_rows,
)

READINGS = KeyedTable(
    "readings", "id bigint, day bigint, value bigint", ("id",), time="day"
)
START = datetime(2025, 3, 9, 2, 0)


def make_readings(ids, value):
    return ids.selectExpr("id", "id % 100 AS day", f"{value}L AS value")


def commit(store, df, deleted_keys=None):
    draft = Draft(store, store.current(), "readings")
    READINGS.upsert(draft, df, deleted_keys)
    return draft.commit().tables[READINGS.name].paths


def make_event(action, email, minutes):
    return dict(
        action=action, email=email, pid=1, sent=START + timedelta(minutes=minutes)
    )


def test_upserts_and_deletes_match_dict_model_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PARTS", 2)
    rng = random.Random(2)
    store = SnapshotStore(spark, str(tmp_path))
    (base_path,) = commit(store, make_readings(spark.range(50_000), 0))
    expected = dict.fromkeys(range(50_000), 0)
    for value in range(1, 5):
        upsert_start, delete_start = rng.randrange(8), rng.randrange(8)
        updates = make_readings(
            spark.range(upsert_start, upsert_start + 3, numPartitions=1), value
        )
        paths = commit(
            store, updates, spark.range(delete_start, delete_start + 4, numPartitions=1)
        )
        expected = {
            k: v
            for k, v in expected.items()
            if not delete_start <= k < delete_start + 4
        }
        expected |= dict.fromkeys(range(upsert_start, upsert_start + 3), value)
        assert len(paths) == 2 and paths[0] == base_path
    actual = READINGS.current(store).select("id", "value")
    assert to_multiset(actual) == to_multiset(
        [dict(id=key, value=value) for key, value in expected.items()]
    )


def test_full_compaction_purges_deleted_keys_and_sorts_by_time(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(upserts, "MAX_PARTS", 1)
    set_conf({"spark.sql.files.maxRecordsPerFile": "200"})
    store = SnapshotStore(spark, str(tmp_path))
    commit(store, make_readings(spark.range(4000), 0))
    (compacted_path,) = commit(
        store, make_readings(spark.range(3000, 6000), 1), spark.range(1000)
    )
    assert spark.read.parquet(compacted_path).count() == 5000
    draft = Draft(store, store.current(), "reading")
    day_readings = READINGS.rows_for(draft, spark.range(7, 6000, 100), col("day") == 7)
    assert measure_row_metrics(spark, day_readings.collect)["read"] < 500
    assert sorted(row.id for row in day_readings.collect()) == list(
        range(1007, 6000, 100)
    )


@pytest.mark.parametrize("job", ["stream_backer_sessions", "stream_refund_turnaround"])
def test_batch_does_not_scan_full_backer_history(spark, make_site, tmp_path, job):
    actions = ["add_pledge", "request_refund", "decide_refund"]
    history = [
        make_event(actions[i % 3], f"backer{i % 5}", 10 * i) for i in range(9000)
    ]
    recent = [
        make_event(action, f"backer{i}", 200_000)
        for action in actions
        for i in range(5)
    ]
    writes = make_journal(*history, *recent)
    folder = make_site(submissions=writes)
    options = dict(out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    write_rows(tmp_path / "in/1.parquet", "submissions", writes[: len(history)])
    JOBS[job](spark, folder, **options)
    write_rows(tmp_path / "in/2.parquet", "submissions", writes[len(history) :])
    metrics = measure_row_metrics(spark, lambda: JOBS[job](spark, folder, **options))
    assert metrics["read"] < len(history) / 20 and metrics["written"] <= 2 * len(recent)
    assert_same(JOBS[job](spark, folder, **options), run_reference_sql(job, folder))


TWO_WEEKS_MINUTES = 14 * 24 * 60
BOUNDARY_CASES = {
    "stream_backer_sessions": (
        [
            make_event("add_pledge", "ann", minutes)
            for minutes in (-61, -30, 0, 60, 90, 121)
        ],
        [make_event("add_pledge", "ann", 30)],
    ),
    "stream_refund_turnaround": (
        [
            *(
                make_event("request_refund", "ann", minutes)
                for minutes in (-TWO_WEEKS_MINUTES - 1, -TWO_WEEKS_MINUTES, 5)
            ),
            make_event("decide_refund", "ann", TWO_WEEKS_MINUTES + 5),
            make_event("decide_refund", "bob", TWO_WEEKS_MINUTES),
        ],
        [make_event("decide_refund", "ann", 0), make_event("request_refund", "bob", 0)],
    ),
}


@pytest.mark.parametrize("job", BOUNDARY_CASES)
def test_late_events_respect_window_boundaries(spark, make_site, tmp_path, job):
    early, late = BOUNDARY_CASES[job]
    writes = make_journal(*early, *late)
    folder = make_site(submissions=writes)
    options = dict(out=str(tmp_path / "out"), source=str(tmp_path / "in"))
    for batch_id, batch in enumerate(
        (writes[: len(early)], writes[len(early) :], writes[-1:])
    ):
        write_rows(tmp_path / f"in/{batch_id}.parquet", "submissions", batch)
        result = JOBS[job](spark, folder, **options)
    assert_same(result, run_reference_sql(job, folder))


@pytest.mark.parametrize("table", ["backs", "rewards"])
def test_scans_are_pruned_to_projects_in_batch(spark, tmp_path, monkeypatch, table):
    df = spark.range(40_000).selectExpr(
        "string(id) AS email",
        "string(id) AS name",
        "id % 1000 AS id",
        "DATE '2025-01-01' AS backing",
        "date(NULL) AS request",
    )
    cluster_table(table, df).write.option("maxRecordsPerFile", 1000).parquet(
        f"{tmp_path}/rows"
    )
    tables = Tables.of(spark, **{table: spark.read.parquet(f"{tmp_path}/rows")})
    ids_expr = f"explode(array({', '.join(map(str, range(12)))}, 999L, NULL))"
    batch = spark.sql(f"SELECT 'ann' AS email, {ids_expr} AS id")
    pruned = feeds.prune_tables_for_pledges(tables, batch)[table]
    assert (
        pruned.count() == 13 * 40
        and measure_row_metrics(spark, pruned.collect)["read"] <= 3000
    )
    assert feeds.prune_tables_for_pledges(tables, batch.where("id IS NULL"))[
        table
    ].isEmpty()
    monkeypatch.setattr(feeds, "MAX_LISTED_PROJECTS", 12)
    assert tables[table].where(feeds.build_project_filter(batch)).count() == 40_000
