"""Test that rows read, shuffled and written scale with the batch or filter, not the table size."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from pledgelake import SnapshotStore
from pledgelake.jobs import JOBS
from pledgelake.operators import screens
from pledgelake.plans.exports import save_tables, store_tables
from pledgelake.schema import TABLES
from pledgelake.sources import snapshots
from pledgelake.sources.files import Files, write_files
from pledgelake.sources.snapshots import Draft
from tests.support import (
    assert_same,
    to_multiset,
    make_journal,
    read_rows,
    measure_row_metrics,
    run_reference_sql,
    write_rows,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def pledges(sample):
    return read_rows(sample("sf0.01"), "backs")


@pytest.fixture(scope="module")
def store(spark, sample, tmp_path_factory):
    """Return a snapshot store of the sample tables with at most 500 rows per file."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "500")
    save_tables(session, sample("sf0.01"), out=store_dir)
    return SnapshotStore(spark, store_dir)


@pytest.mark.parametrize(
    ("table", "condition"),
    [
        ("backs", "backing <= DATE '2024-01-15'"),
        ("backs", "request <= DATE '2025-06-01'"),
        ("backs", "id = {id} AND email = '{email}'"),
        ("users", "email = '{email}'"),
        ("rewards", "id = {id}"),
    ],
)
def test_filters_on_saved_tables_skip_most_files(
    spark, sample, store, pledges, table, condition
):
    condition = condition.format(**pledges[7])
    export_path = f"{sample('sf0.01')}/{table}.parquet"
    full_df = spark.read.parquet(export_path)
    filtered_df = store.read(table).where(condition)
    assert (
        to_multiset(filtered_df)
        == to_multiset(full_df.where(condition))
        != to_multiset([])
    )
    assert measure_row_metrics(spark, filtered_df.collect)["read"] < full_df.count() / 3


def test_scattered_updates_have_bounded_writes_and_shuffle(
    spark, store, pledges, tmp_path, set_conf
):
    set_conf(NO_BROADCASTS)
    request = dict(action="request_refund", request=date(2030, 1, 1))
    writes = make_journal(
        *(request | {"email": row["email"], "pid": row["id"]} for row in pledges[::50])
    )
    options = dict(
        out=store.folder, journal=write_rows(tmp_path / "batch", "submissions", writes)
    )
    files_before = set(store.read("backs").inputFiles())
    metrics = measure_row_metrics(
        spark, lambda: JOBS["request_refunds"](spark, store.folder, **options)
    )
    # Each write produces an outcome, a ledger entry, and at most one old and one new row.
    assert metrics["written"] <= 4 * len(writes)
    assert metrics["shuffled"] < len(pledges) / 2
    assert files_before < set(store.read("backs").inputFiles())
    counts = (
        store.read("backs")
        .selectExpr("count(*)", "count_if(year(request) = 2030)")
        .first()
    )
    assert counts[0] == len(pledges) and len(writes) / 2 < counts[1] <= len(writes)


@pytest.mark.parametrize(("max_words", "most"), [(1 << 22, 0.1), (10, 1.02)])
def test_read_shuffle_scales_with_delete_marker_count(
    spark, tmp_path, set_conf, monkeypatch, max_words, most
):
    monkeypatch.setattr(screens, "MAX_WORDS", max_words)
    files = write_files(spark.range(100_000, numPartitions=16), f"{tmp_path}/rows")
    set_conf(NO_BROADCASTS)
    for remainder in (0, 1):
        deleted_df = files.located(spark).where(f"id % 100 <= {remainder}")
        files += Files(
            files.schema,
            removed=write_files(deleted_df, f"{tmp_path}/gone{remainder}").paths,
        )
    assert files.removed_share(spark) == 0.02
    live_df = files.read(spark)
    assert measure_row_metrics(spark, live_df.toArrow)["shuffled"] <= most * 100_000
    assert sorted(live_df.toArrow()["id"].to_pylist()) == [
        n for n in range(100_000) if n % 100 > 1
    ]


def test_jobs_apply_delete_markers_without_broadcast(
    spark, awkward, tmp_path, set_conf, monkeypatch
):
    monkeypatch.setattr(snapshots, "FOLD_SHARE", 1)
    store_tables(spark, awkward, str(tmp_path))
    store = SnapshotStore(spark, str(tmp_path))
    draft = Draft(store, store.current(), "test")
    for name in ("backs", "projects"):
        draft.patch(
            name, store.read(name).where("id % 3 = 0").select("id"), lambda df: df
        )
    assert draft.commit().tables["backs"].removed
    set_conf(NO_BROADCASTS)
    for job in (
        "days_to_goal",
        "mutual_backing",
        "progress_at_updates",
        "register_sql_functions",
    ):
        assert_same(JOBS[job](spark, store.folder), run_reference_sql(job, awkward))
    result_df = JOBS["edit_pledges"](
        spark, store.folder, journal=f"{awkward}/submissions.parquet"
    )
    assert_same(result_df, run_reference_sql("edit_pledges", awkward))


@pytest.mark.parametrize(
    "job", ["primary_key_violations", "delete_rows", "add_pledges"]
)
def test_key_check_shuffle_scales_with_batch_size(
    spark, sample, pledges, tmp_path, set_conf, job
):
    for name in (*TABLES, "row_inserts", "raw_export"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample('sf0.01')}/{name}.parquet")
    actions = ["add_pledge", "delete"]
    payloads = [
        row | {"pid": row["id"], "target": "rewards"} for row in pledges[:400:40]
    ]
    writes = make_journal(
        *(row | {"action": action} for row in payloads for action in actions)
    )
    write_rows(tmp_path / "submissions.parquet", "submissions", writes)
    set_conf(NO_BROADCASTS)
    expected = run_reference_sql(job, str(tmp_path))
    metrics = measure_row_metrics(
        spark, lambda: assert_same(JOBS[job](spark, str(tmp_path)), expected)
    )
    assert expected.num_rows == len(payloads) and metrics["shuffled"] < len(pledges) / 5


@pytest.mark.parametrize(
    "job",
    [
        "primary_key_violations",
        "delete_rows",
        "edit_pledges",
        "rekey_users",
        "add_users",
        "stream_goal_alerts",
    ],
)
def test_bloom_filters_do_not_change_results(spark, awkward, set_conf, job):
    set_conf(NO_BROADCASTS)
    assert_same(JOBS[job](spark, awkward), run_reference_sql(job, awkward))


@pytest.mark.parametrize(("max_words", "most"), [(1 << 22, 0.04), (100, 0.4), (10, 1)])
def test_bloom_filter_saturation_adds_only_false_positives(
    spark, monkeypatch, max_words, most
):
    monkeypatch.setattr(screens, "MAX_WORDS", max_words)
    df = spark.range(100_000).selectExpr("id", "string(id % 977) AS name")
    keys_df = df.where("id % 50 = 0").selectExpr("int(id) AS id", "name")
    candidates_df = df.where(
        screens.KeyBloomFilter(keys_df).may_hold(col("id"), col("name"))
    )
    true_positives, total = candidates_df.selectExpr(
        "count_if(id % 50 = 0)", "count(*)"
    ).first()
    assert true_positives == 2000 and total <= most * 100_000


def test_bloom_filter_handles_nulls_empty_key_set_and_dst_gap(spark, make_site):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    df = spark.read.parquet(
        make_site(updates=[(dst_gap_ts, 1, ""), (None, 1, "")]) + "/updates*"
    )
    for keys_df, expected in (
        (df, [False, True]),
        (df.where("posted IS NULL"), [False, False]),
    ):
        may_match = screens.KeyBloomFilter(keys_df.select("posted", "id")).may_hold(
            df.posted, df.id
        )
        assert sorted(row[0] for row in df.select(may_match).collect()) == expected


def test_bloom_filter_matches_invalid_utf8_keys(spark):
    df = spark.range(3).selectExpr("string(unhex(concat('FF0', id))) AS email")
    assert df.where(screens.KeyBloomFilter(df).may_hold(col("email"))).count() == 3


def test_prefiltering_stream_state_does_not_change_results(
    spark, awkward, tmp_path, set_conf
):
    writes = read_rows(awkward, "submissions")
    job = "stream_refund_requests"
    for file_index in (0, 1):
        write_rows(
            tmp_path / f"{file_index}.parquet", "submissions", writes[file_index::2]
        )
    set_conf(NO_BROADCASTS)
    result_df = JOBS[job](spark, awkward, source=str(tmp_path), files_per_batch=1)
    assert_same(result_df, run_reference_sql(job, awkward))
