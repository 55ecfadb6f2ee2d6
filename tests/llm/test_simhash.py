from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import explode

from pledgelake.llm import queries
from pledgelake.llm.simhash import compute_fingerprints, find_hamming_neighbours
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    frame,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, get_query_plan


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        rf"[^\s{re.escape(string.punctuation)}]+", (text or "").lower(), re.ASCII
    )
    bit_weights = [0] * 64
    for word, count in Counter(words).items():
        word_hash = xxhash.xxh64_intdigest(word.encode(), 42)
        weight = len(word) * count.bit_length()
        for bit in range(64):
            bit_weights[bit] += weight if word_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    high_weight_text = " ".join(
        f"averyveryverylongword{n}" for n in range(70) for _ in range(600)
    )
    base = generate_text("base", 400)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, high_weight_text),
        (2, "Tie, or TIE? not."),
        (3, base),
        (4, replace_random_words(base, 1)),
    ]
    fingerprints_df = compute_fingerprints(frame(spark, rows))
    assert to_multiset(fingerprints_df) == Counter(
        (row[0], reference_simhash(row[1])) for row in rows
    )

    by_id = dict(fingerprints_df.collect())
    assert by_id[9001] == by_id[9002] == by_id[9003] == 0
    assert (
        hamming_distance(by_id[3], by_id[4]) <= 5
        and hamming_distance(by_id[3], by_id[9007]) >= 16
    )


def test_fingerprinting_shuffles_only_aggregates_and_avoids_python_udfs(spark, sample):
    docs_df = spark.read.parquet(f"{sample('sf0.001')}/documents.parquet")
    plan = get_query_plan(compute_fingerprints(docs_df))
    assert len(re.findall(r"- Exchange.*\s+\+- HashAggregate", plan)) == plan.count(
        "- Exchange"
    )
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (0, 1)])
def test_block_tables_find_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(3))]
    values = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in centres
        for _ in range(60)
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint long"
    )
    neighbours_df = find_hamming_neighbours(
        fingerprints_df, radius, blocks=blocks, tile_size=8
    )
    expected = {
        (a, b) for a in values for b in values if 0 < hamming_distance(a, b) <= radius
    }
    assert to_multiset(
        neighbours_df.select("fingerprint", explode("neighbours"))
    ) == Counter(expected)


def test_counts_near_duplicate_fingerprints_per_document(spark, tmp_path):
    documents = [
        (n, replace_random_words(generate_text(n % 4, 300), n, n % 5))
        for n in range(60)
    ] + EDGE_CASE_DOCUMENTS
    rows = queries.document_fingerprints(
        spark, write_corpus(tmp_path, documents)
    ).collect()
    distinct_fingerprints = {row.fingerprint % (1 << 64) for row in rows}
    assert len(rows) == len(documents) and any(row.near_fingerprints for row in rows)
    for _, fingerprint, neighbour_count in rows:
        distances = (
            (fingerprint % (1 << 64) ^ other).bit_count()
            for other in distinct_fingerprints
        )
        assert neighbour_count == sum(1 <= distance <= 3 for distance in distances)


def test_empty_input_has_no_neighbours_and_invalid_radius_raises(spark):
    empty_df = compute_fingerprints(frame(spark, []))
    assert find_hamming_neighbours(empty_df).collect() == []
    with pytest.raises(ValueError, match="radius < blocks"):
        find_hamming_neighbours(empty_df, 6)
