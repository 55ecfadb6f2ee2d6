from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, length

from pledgelake.llm import queries
from pledgelake.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, frame, generate_text, write_corpus
from tests.support import to_multiset, get_query_plan


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample):
    rows = queries.document_shards(spark, sample("sf0.01")).collect()
    shards = group_by_shard(rows)
    mean_shard_size = sum(row.size for row in rows) / 16
    max_doc_size = max(row.size for row in rows)
    assert list(shards) == list(range(16))
    assert all(
        abs(sum(row.size for row in shard) - mean_shard_size) <= max_doc_size
        for shard in shards.values()
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )


def test_shards_are_range_partitioned_and_hot_key_is_split(spark, tmp_path):
    rng = random.Random(2)
    keys = [
        "hot" if n % 3 == 0 else f"{rng.choice('aé😀Z')}{rng.random()}"
        for n in range(6000)
    ]
    rows = [
        (n, "x" * rng.randint(1, 60), key) for n, key in enumerate([*keys, None, None])
    ]
    docs_df = frame(spark, rows)
    sharded_df = assign_shards(
        docs_df, 10, key=col("source"), identity=col("doc_id"), size=length("text")
    )
    assert sharded_df.columns == docs_df.columns
    write_shards(sharded_df, str(tmp_path / "out"))
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "out")).collect())

    actual_keys = [row.source for shard in shards.values() for row in shard]
    assert actual_keys == [None, None, *sorted(keys)]
    mean_shard_size = sum(len(text) for _, text, _ in rows) / 10
    assert all(
        abs(sum(len(row.text) for row in shard) / mean_shard_size - 1) <= 0.02
        for shard in shards.values()
    )


def test_groups_that_fit_in_one_shard_are_not_split(spark, tmp_path):
    documents = [(n, generate_text(n % 200)) for n in range(10_000)]
    result_df = queries.document_shards(spark, write_corpus(tmp_path, documents))
    assert "Python" not in get_query_plan(result_df)
    rows = result_df.collect()
    assert len({(row.text_crc32, row.shard) for row in rows}) == 200
    shard_sizes = [
        sum(row.size for row in shard) for shard in group_by_shard(rows).values()
    ]
    assert all(abs(16 * size / sum(shard_sizes) - 1) < 0.1 for size in shard_sizes)


def test_zero_tolerance_splits_at_exact_weighted_quantiles(spark):
    rng = random.Random(3)
    rows = [
        (rng.randint(-400, 400), "x" * int(rng.paretovariate(2) * 9))
        for _ in range(3000)
    ]
    weights = Counter()
    for key, text in rows:
        weights[key] += len(text)
    cumulative_weight, expected = 0, {}
    for key in sorted(weights):
        expected[key] = (
            (2 * cumulative_weight + weights[key]) * 23 // (2 * weights.total())
        )
        cumulative_weight += weights[key]
    key, size = col("doc_id"), length("text")
    sharded_df = assign_shards(
        frame(spark, rows), 23, key=key, identity=size, size=size, tolerance=0
    )
    assert set(to_multiset(sharded_df.select("doc_id", "shard"))) == set(
        expected.items()
    )


def test_every_edge_case_document_is_assigned_a_slot(spark, tmp_path):
    rows = queries.document_shards(
        spark, write_corpus(tmp_path, EDGE_CASE_DOCUMENTS)
    ).collect()
    assert set(group_by_shard(rows)) <= set(range(16))
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert queries.document_shards(spark, write_corpus(tmp_path)).collect() == []
