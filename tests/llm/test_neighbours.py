from __future__ import annotations

import math

import numpy as np
import pytest

from pledgelake.llm import queries
from pledgelake.llm.neighbours import (
    CollisionIndex,
    LshConfig,
    find_frequent_members,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.made_up import EMBEDDINGS, INVALID_VECTORS, frame, table, write_corpus
from tests.support import get_query_plan, read_rows


def pairwise_cosines(vectors) -> np.ndarray:
    """Return the cosine similarity matrix, with the diagonal lowered to exclude self-matches."""
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1)[:, None]
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def compute_recall(neighbours, cosines, k=5) -> float:
    """Return recall@k, asserting that every score matches the exact cosine similarity."""
    assert all(
        score == pytest.approx(cosines[a, b], abs=1e-14) for a, b, score in neighbours
    )
    return np.mean([cosines[a, b] >= np.sort(cosines[a])[-k] for a, b, _ in neighbours])


def generate_clustered_vectors(count: int, seed: int = 0) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 20, 32))
    return (
        centres[np.arange(count) % len(centres)] + 0.2 * rng.normal(size=(count, 32))
    ).tolist()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, sample, size):
    rows = sorted(read_rows(sample(size), "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.similar_embeddings(spark, sample(size))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    neighbours = sorted(result_df.collect())
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in range(0, len(rows), 50) for rank in range(1, 6)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    cosines = pairwise_cosines([row["embedding"] for row in rows])
    assert (
        compute_recall(
            [(row.query_id, row.vec_id, row.score) for row in neighbours], cosines
        )
        >= 0.95
    )


def test_multi_block_search_avoids_broadcast_and_cartesian_joins(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 24)).tolist()
    df = frame(spark, enumerate(vectors), EMBEDDINGS)
    result_df = find_nearest_neighbours(
        df, df.where("vec_id < 300"), 5, block_rows=400, group_rows=140
    )
    assert "Broadcast" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)
    neighbours = result_df.drop("rank").collect()
    assert (
        len(neighbours) == 1500
        and compute_recall(neighbours, pairwise_cosines(vectors)) >= 0.95
    )


def test_index_verifies_few_candidates_for_clustered_vectors():
    vectors = generate_clustered_vectors(4000)
    block = table(enumerate(vectors), EMBEDDINGS)
    index = CollisionIndex(block, 32, LshConfig())
    neighbours = index.search(block[:100].to_batches()[0], 5).to_pylist()
    assert (
        compute_recall(
            [tuple(row.values()) for row in neighbours], pairwise_cosines(vectors)
        )
        >= 0.95
    )
    assert index.verified < 0.01 * 100 * 4000


def test_three_pass_search_recall_against_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(2600, 16)).tolist()
    df = frame(spark, enumerate(vectors), EMBEDDINGS)
    cosines = pairwise_cosines(vectors)
    for lsh_config, min_recall in (
        (LshConfig(), 0.95),
        (LshConfig(lines=1, miss=0), 1),
    ):
        query_df = df.where("vec_id < 100")
        neighbours = find_nearest_neighbours(
            df, query_df, 5, hashing=lsh_config, block_rows=40
        ).collect()
        assert len(neighbours) == 500
        assert (
            compute_recall([(row[0], *row[2:]) for row in neighbours], cosines)
            >= min_recall
        )


def test_score_threshold_prunes_candidates_and_preserves_recall():
    vectors = np.random.default_rng(4).normal(size=(3000, 16)).tolist()
    block = table(enumerate(vectors), EMBEDDINGS)
    cosines = pairwise_cosines(vectors)[:400]
    query_batch = block[:400].to_batches()[0]
    baseline_index, threshold_index = (
        CollisionIndex(block, 16, LshConfig()) for _ in range(2)
    )
    baseline_index.search(query_batch, 5)
    neighbours = threshold_index.search(
        query_batch.append_column("floor", [0.8] * 400), 5
    ).to_pylist()
    pairs = {(row["query_id"], row["vec_id"]) for row in neighbours}
    expected_pairs = set(zip(*np.nonzero(cosines >= 0.8)))
    assert pairs <= expected_pairs and len(pairs) >= 0.9 * len(expected_pairs) > 0
    assert threshold_index.verified < baseline_index.verified / 5


def test_query_with_fewer_than_k_neighbours_has_no_score_threshold(spark):
    vectors = generate_clustered_vectors(20)
    df = frame(spark, enumerate(vectors), EMBEDDINGS)
    neighbours = (
        find_nearest_neighbours(df, df, 19, block_rows=1).drop("rank").collect()
    )
    assert (
        len(neighbours) == 20 * 19
        and compute_recall(neighbours, pairwise_cosines(vectors), 19) == 1
    )


def test_measured_recall_decreases_with_higher_miss_probability(spark):
    vectors = np.random.default_rng(2).normal(size=(800, 48)).tolist()
    df = frame(spark, enumerate(vectors), EMBEDDINGS)
    low_recall_config = LshConfig(growth=1.05, miss=0.9)
    query_df = df.where("vec_id < 60")
    neighbours = (
        find_nearest_neighbours(df, query_df, 5, hashing=low_recall_config)
        .drop("rank")
        .collect()
    )
    expected = compute_recall(neighbours, pairwise_cosines(vectors))
    assert measure_recall(df, query_df, 5, low_recall_config) == pytest.approx(expected)
    assert expected < 0.9 < measure_recall(df, query_df, 5)


@pytest.mark.parametrize("count", [1, 2, 7, 16])
def test_frequent_members_match_exact_bitset_counts(count):
    membership = np.random.default_rng(count).random((count, 640)) < 0.6
    bitsets = list(np.packbits(membership, axis=1).view(np.uint64))
    for min_count in range(count + 1):
        actual = np.unpackbits(find_frequent_members(bitsets, min_count).view(np.uint8))
        assert list(actual) == list(membership.sum(axis=0) >= min_count)


@pytest.mark.parametrize("block_rows", [200, 50], ids=["one wave", "two waves"])
def test_ties_between_duplicates_are_broken_by_lowest_id(spark, block_rows):
    vectors = generate_clustered_vectors(900)
    df = frame(spark, [(n, vectors[n if n % 3 else 0]) for n in range(900)], EMBEDDINGS)
    query_df = df.where("vec_id IN (6, 600)")
    neighbours = find_nearest_neighbours(
        df, query_df, 4, block_rows=block_rows
    ).collect()
    assert [row.vec_id for row in sorted(neighbours)] == [0, 3, 9, 12, 0, 3, 6, 9]


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_rows = [
        (0, [3e38, 0.0]),
        (0, [3e38, 0.0]),
        (-50, [-1e-30]),
        (7, [1.0, 1.0]),
        (7, [1.0, 1.0]),
    ]
    invalid_rows = [(None, [1.0, 0.0]), (100, [0.0, -0.0]), (150, []), *INVALID_VECTORS]
    result_df = queries.similar_embeddings(
        spark, write_corpus(tmp_path, embeddings=valid_rows + invalid_rows)
    )
    cos_45 = math.sqrt(0.5)
    assert sorted(result_df.collect()) == [
        (-50, 1, 7, pytest.approx(-cos_45)),
        (-50, 2, 7, pytest.approx(-cos_45)),
        (-50, 3, 0, -1),
        (-50, 4, 0, -1),
        (0, 1, 7, pytest.approx(cos_45)),
        (0, 2, 7, pytest.approx(cos_45)),
        (0, 3, -50, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]], ids=len)
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert not queries.similar_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
