from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from pledgelake.llm import queries
from pledgelake.llm.exact_dedup import DedupStream, drop_exact_duplicates
from pledgelake.sources.footers import SchemaError
from pledgelake.sources.snapshots import Draft
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, frame, run_reference_sql, table
from tests.support import Stop, assert_same, to_multiset, inject_failure


def collect_decisions(stream) -> list[tuple]:
    return sorted(to_multiset(stream.decisions().drop("digest")).elements())


def test_matches_reference_sql_on_sample_documents(spark, sample):
    folder = sample("sf0.01")
    assert_same(
        queries.exact_copies(spark, folder), run_reference_sql("exact_copies", folder)
    )


def test_state_persists_across_batches_and_restarts(spark, tmp_path):
    source = tmp_path / "arrivals"
    source.mkdir()
    stream = DedupStream(spark, str(source), str(tmp_path / "state"))
    stream.catch_up()
    assert stream.entries().collect() == []

    pq.write_table(table([(1, "a"), (7, "b"), (3, "a ")]), source / "monday.parquet")
    pq.write_table(table([(4, "b"), (5, None)]), source / "tuesday.parquet")
    stream.catch_up(files_per_batch=1)
    pq.write_table(table([(2, ""), (9, "a"), (9, "a")]), source / "friday.parquet")
    assert [doc_id for doc_id, *_ in collect_decisions(stream)] == [1, 3, 4, 5, 7]

    stream.catch_up()
    stream.catch_up()
    assert collect_decisions(stream) == [
        *[(1, 9, 3, False), (2, 5, 2, False), (3, 3, 1, True), (4, 7, 2, False)],
        *[(5, 5, 2, True), (7, 7, 2, True), (9, 9, 3, False), (9, 9, 3, True)],
    ]
    doc_id, (file, row_index) = stream.entries().where("copies = 3").first().original
    assert (doc_id, row_index) == (1, 0) and file.endswith("/monday.parquet")
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_missing_text_column_raises_before_state_is_written(spark, tmp_path):
    source = tmp_path / "documents.parquet"
    state_dir = tmp_path / "state"
    pq.write_table(table([(1, "a"), (2, "b")]).rename_columns({"text": "body"}), source)
    with pytest.raises(SchemaError, match="documents.text is missing"):
        DedupStream(spark, str(source), str(state_dir)).catch_up()
    assert not state_dir.exists()


@pytest.mark.parametrize("column", ["text", "doc_id"])
def test_reports_later_file_with_missing_column_and_recovers_once_fixed(
    spark, tmp_path, column
):
    source = tmp_path / "documents"
    second_table = table([(3, "c"), (4, "d"), (5, "a")])
    source.mkdir()
    pq.write_table(table([(1, "a"), (None, None)]), source / "1.parquet")
    pq.write_table(second_table.rename_columns({column: "other"}), source / "2.parquet")
    stream = DedupStream(spark, str(source), str(tmp_path / "state"))
    with pytest.raises(
        SchemaError, match=f"2.parquet: column documents.{column} is missing"
    ):
        stream.catch_up()
    assert stream.entries().isEmpty() and stream.decisions().isEmpty()
    pq.write_table(second_table, source / "2.parquet")
    stream.catch_up()
    assert {row.doc_id for row in stream.decisions().where("kept").collect()} == {
        None,
        3,
        4,
        5,
    }


def test_reads_only_new_files_and_files_with_matching_originals(spark, tmp_path):
    source = tmp_path / "50% new"
    source.mkdir()
    for name, rows in {"a": [(1, "a"), (2, "a")], "b": [(3, "b"), (4, "b")]}.items():
        pq.write_table(table(rows), source / f"{name}.parquet")
    stream = DedupStream(spark, str(source), str(tmp_path / "state"))
    with inject_failure(Draft, "commit"), pytest.raises(Stop):
        stream.catch_up()
    stream.catch_up()
    # Corrupt the file so that any attempt to read it fails.
    (source / "a.parquet").write_text("no longer Parquet")
    pq.write_table(table([(5, "b"), (6, "c")]), source / "c.parquet")
    stream.catch_up()
    assert [row[:3] for row in collect_decisions(stream) if row[3]] == [
        (2, 2, 2),
        (5, 5, 3),
        (6, 6, 1),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    source = tmp_path / "documents.parquet"
    pq.write_table(
        table([(1, "ab"), (2, "cd"), (3, "ab"), (4, "ef"), (5, "cd")]), source
    )
    stream = DedupStream(
        spark,
        str(source),
        str(tmp_path / "state"),
        lambda text: length(text).cast("string"),
    )
    stream.catch_up()
    assert collect_decisions(stream) == [
        *[(1, 3, 2, False), (2, 5, 2, False)],
        *[(3, 3, 2, True), (4, 4, 1, True), (5, 5, 2, True)],
    ]


def test_deduplicates_edge_cases_and_preserves_columns(spark):
    docs = frame(spark, EDGE_CASE_DOCUMENTS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {row for row in EDGE_CASE_DOCUMENTS if row[1] is not None}
    assert to_multiset(deduped_df.select("doc_id", "text", "source")) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(frame(spark, [])).collect() == []
