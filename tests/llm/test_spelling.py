"""Tests for spelling variant grouping. All misspellings are intentional test data."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest

from pledgelake.llm import queries, spelling
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    frame,
    run_reference_sql,
    write_corpus,
)
from tests.support import assert_same, to_multiset

VOCABULARY = pa.schema({"word": pa.string(), "n": pa.int64()})


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected rows by brute-force comparison of all word pairs."""
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best is not None and counts[best] >= 10 * counts[word]:
            corrections[word] = best

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def collect_variant_groups(spark, rows, **options) -> list[tuple]:
    result_df = spelling.group_variants(frame(spark, rows, VOCABULARY), **options)
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("tile", [2, 16, 1000])
def test_variants_match_brute_force_for_any_tile_size(spark, tile):
    rng = random.Random(5)
    words = (
        "".join(rng.choices("aaaé😀\x00", k=rng.randint(0, 9))) for _ in range(1200)
    )
    counts = {word: rng.choice([1, 9, 10, 100, 100, 1000, 10_000]) for word in words}
    assert collect_variant_groups(
        spark, counts.items(), tile=tile
    ) == reference_variants(counts)


def test_corrections_tie_breaks_and_roots_match_known_values(spark):
    rows = [
        ("recieve", 2),
        ("receve", 20),
        ("receive", 150),
        ("receive", 50),
        ("recede", 200),
    ]
    assert collect_variant_groups(
        spark, [*rows, ("receives", 21), ("alone", None), (None, 5)]
    ) == [
        ("alone", None, "alone", 0, 0, None),
        ("recede", None, "recede", 200, 1, None),
        ("receive", None, "receive", 200, 2, None),
        ("receives", None, "receives", 21, 1, None),
        ("receve", "recede", "recede", 20, 3, 200),
        ("recieve", "receve", "recede", 2, 1, 20),
    ]


def test_words_with_common_prefix_are_split_into_small_blocks(spark):
    suffixes = itertools.product("abcdef", repeat=4)
    counts_df = frame(
        spark,
        [("commonbeginning" + "".join(suffix), 2) for suffix in suffixes],
        VOCABULARY,
    )
    assert spelling.assign_blocks(counts_df, 8).selectExpr("max(words)").first()[0] == 6
    assert spelling.find_single_edit_pairs(counts_df, 8).count() == 6**4 * 4 * 5 // 2


def test_long_words_are_compared_without_truncation(spark):
    stem = "ab" * 10_000
    rows = [
        (stem + "c" + stem, 20),
        (stem + stem, 2),
        (stem + "cc" + stem[1:] + "c", 2),
    ]
    assert [row[4:] for row in collect_variant_groups(spark, rows)] == [
        (1, 20),
        (1, None),
        (0, None),
    ]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = frame(
        spark, [(1, "ÉCOLE×Zwei ab1CDE ĀBCD"), (None, "Foo foo"), (2, None), (3, "")]
    )
    assert to_multiset(spelling.extract_words(docs_df, 3)) == {
        (1, "École×zwei"): 1,
        (1, "cde"): 1,
        (1, "bcd"): 1,
        (None, "foo"): 2,
    }


def test_sample_documents_match_reference_sql(spark, sample):
    corpus_dir = sample("sf0.01")
    expected = run_reference_sql("spelling_variants", corpus_dir)
    assert expected["form"].null_count < expected.num_rows
    assert_same(queries.spelling_variants(spark, corpus_dir), expected)


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_documents_match_reference_sql(spark, tmp_path, documents):
    corpus_dir = write_corpus(tmp_path, documents)
    expected = run_reference_sql("spelling_variants", corpus_dir)
    assert_same(queries.spelling_variants(spark, corpus_dir), expected)
