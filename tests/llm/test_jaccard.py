from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from pledgelake.llm import jaccard, queries, shingles
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    frame,
    generate_text,
    run_reference_sql,
)
from tests.support import assert_same, to_multiset


def brute_force_clusters(rows, width: int, threshold: str) -> Counter:
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]

    def get_min_doc_id(component):
        ids = (row[0] for row, label in zip(rows, labels) if label == component)
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return Counter(
        (row[0], len(shingle_set), get_min_doc_id(label))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def components(clusters_df) -> Counter:
    return to_multiset(clusters_df.select("doc_id", "n_shingles", "component_id"))


def test_matches_reference_sql_on_sample_documents(spark, sample):
    folder = sample("sf0.01")
    expected = run_reference_sql("near_duplicate_groups", folder)
    assert_same(queries.near_duplicate_groups(spark, folder), expected)


def test_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    def make_word_range(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    rows = [
        *[(1, make_word_range(0, 23)), (2, make_word_range(0, 20))],
        *[(3, make_word_range(100, 123)), (4, make_word_range(100, 119))],
        *[
            (20 - step, make_word_range(200 + 3 * step, 260 + 3 * step))
            for step in range(10)
        ],
        *[
            (30, "Two Words"),
            (31, "two\x0bwords "),
            (32, "two words more"),
            (None, "TWO WORDS"),
        ],
        *[
            (40, "Ärger"),
            (41, "ärger"),
            (42, "a a a a a a"),
            (43, "a a a a"),
            (44, "a a a"),
        ],
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = components(
        jaccard.cluster_similar_docs(frame(spark, rows), width=4, threshold=0.85)
    )
    assert actual == brute_force_clusters(rows, 4, "0.85")
    assert {
        (2, 17, 1),
        (4, 16, 4),
        (20, 57, 11),
        (None, 1, 30),
        (9002, 0, 9002),
    } <= set(actual)


def test_finds_edges_between_non_leader_documents(spark):
    rng = random.Random(5)
    rows = [
        (n, " ".join(f"w{word}" for word in rng.sample(range(19), rng.randint(5, 10))))
        for n in range(260)
    ]
    clusters_df = jaccard.cluster_similar_docs(
        frame(spark, rows), width=1, threshold=0.7, block_bytes=2000
    )
    expected = brute_force_clusters(rows, 1, "0.7")
    assert 50 < len({component for _, _, component in expected}) < 240
    assert components(clusters_df) == expected


def test_deduplicates_large_cluster_with_few_comparisons(spark):
    base_text = generate_text("family", 200)
    rows = [
        (n, replace_random_words(base_text, n, 1 + n % 3), "web")
        for n in range(1, 1001)
    ]
    rows += [(n, base_text, "web") for n in range(1001, 2000)]
    docs = frame(spark, rows + EDGE_CASE_DOCUMENTS)
    with mock.patch.object(jaccard, "_verified", wraps=jaccard._verified) as verify_spy:
        deduped_df = jaccard.drop_near_duplicates(docs)
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 5000
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text", "source")) == Counter(
        {rows[0], *EDGE_CASE_DOCUMENTS}
    )


def test_shared_paragraphs_yield_few_candidate_pairs_and_no_missed_matches(spark):
    rng = random.Random(8)
    paragraphs = [generate_text(f"paragraph {n}", 21) for n in range(40)]
    rows = [(n, " ".join(rng.sample(paragraphs, 12))) for n in range(500)]
    # The extra words double the bitmap size for some of these near-duplicates.
    rows += [
        (500 + n, f"{replace_random_words(text, n, 3)} {generate_text(n, n)}")
        for n, text in rows[:40]
    ]
    with mock.patch.object(jaccard, "_verified", wraps=jaccard._verified) as verify_spy:
        actual = components(jaccard.cluster_similar_docs(frame(spark, rows)))
    assert actual == brute_force_clusters(rows, 5, "0.8")
    assert 505 < len({component for _, _, component in actual}) < 525
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list)
        < 540 * 539 / 2 / 1000
    )


@pytest.mark.parametrize(("fan_out_bits", "hops"), [(3, 2), (2, 3)])
def test_multi_hop_routing_preserves_prefixes_and_bounds_fan_out(
    spark, monkeypatch, fan_out_bits, hops
):
    rows = [
        (n, replace_random_words(generate_text(n % 50, 40), n, n % 4))
        for n in range(150)
    ]
    rows += [(150, None), (None, ""), rows[0]]
    docs = frame(spark, rows)
    block_bytes = sum(len(text or "") + 64 for _, text in rows) // 40
    expected = sorted(
        shingles.compute_shingle_prefixes(
            docs, 3, Fraction(1, 2), block_bytes
        ).collect()
    )
    assert sum(bool(row.prefix) for row in expected) > 100

    monkeypatch.setattr(shingles, "FAN_OUT_BITS", fan_out_bits)
    with mock.patch.object(
        shingles, "_replies", wraps=shingles._replies
    ) as replies_spy:
        multi_hop_df = shingles.compute_shingle_prefixes(
            docs, 3, Fraction(1, 2), block_bytes
        )
    assert sorted(multi_hop_df.collect()) == expected
    assert replies_spy.call_count == hops
    fan_out_by_sender = to_multiset(
        replies_spy.call_args_list[0].args[0].select("sender")
    )
    assert (
        len(fan_out_by_sender) > 30
        and max(fan_out_by_sender.values()) <= 1 << fan_out_bits
    )


def test_empty_input_returns_no_clusters_and_zero_threshold_raises(spark):
    assert jaccard.cluster_similar_docs(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.cluster_similar_docs(frame(spark, []), threshold=0)
