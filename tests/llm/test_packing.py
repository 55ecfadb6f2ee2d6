from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pledgelake.llm import length_buckets, queries, token_shards
from pledgelake.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, frame, generate_text
from tests.support import to_multiset, get_query_plan, read_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t'.\x1c\x85  ᠎字😀",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
]
DOCUMENTS = [(n, generate_text(n, n * 3)) for n in range(80)] + EDGE_CASE_DOCUMENTS


def as_bytes(ids) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def encode_texts(encoder, texts) -> list[bytes]:
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [ids for chunk in chunks for ids in chunk.to_pylist()]


def test_deduplicated_word_encoding_matches_reference_tokenizer(tokenizer, plain_ids):
    encoder = Encoder(tokenizer.value, 7)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
        )
    )
    def check(texts):
        expected = [as_bytes([*plain_ids(text), 7]) for text in texts]
        assert encode_texts(encoder, texts) == expected

    check()
    multi_chunk_texts = [""] * 9000 + [generate_text(n, n % 9) for n in range(9000)]
    check.hypothesis.inner_test(multi_chunk_texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    text = "Some  WORDS,\nand more of them"
    ids = Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(tokenizer_json, 0), [text]) == [as_bytes([*ids, 0])]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_best_fit_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)

    rows = token_shards.best_fit_decreasing(sizes, capacity)
    assert sorted(item for row in rows for item in row) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in row) for row in rows) == sorted(loads)


def test_token_shards_store_each_token_once_with_position_ids(
    spark, tmp_path, tokenizer, plain_ids
):
    output_dir = str(tmp_path / "with space")
    token_shards.write_token_shards(
        frame(spark, DOCUMENTS),
        output_dir,
        tokenizer,
        9,
        row_length=100,
        shard_tokens=4000,
    )
    expected = Counter()
    for doc_id, text, *_ in DOCUMENTS:
        ids = [*plain_ids(text), 9]
        for start in range(0, len(ids), 100):
            expected[doc_id, start, as_bytes(ids[start : start + 100])] += 1
    segments_df = token_shards.read_segments(spark, output_dir)
    assert to_multiset(segments_df.select("doc_id", "start", "ids")) == expected

    stored_segments = Counter()
    for row in token_shards.read_token_rows(spark, output_dir).collect():
        num_tokens = row.cu_seqlens[-1]
        assert row.cu_seqlens[0] == 0 and row.input_ids[num_tokens:] == [9] * (
            100 - num_tokens
        )
        for start, end in zip(row.cu_seqlens, row.cu_seqlens[1:]):
            assert row.position_ids[start:end] == list(range(end - start))
            stored_segments[as_bytes(row.input_ids[start:end])] += 1
    assert stored_segments == Counter(ids for _, _, ids in expected.elements())

    matrices = [
        np.load(file, mmap_mode="r") for file in Path(output_dir).glob("*.ids.npy")
    ]
    assert len(matrices) > 3 and {matrix.dtype for matrix in matrices} == {
        np.dtype("<u2")
    }


def test_sample_documents_pack_with_under_one_percent_padding(spark, sample):
    segments = queries.packed_segments(spark, sample("sf0.01")).collect()
    assert len({row.doc_id for row in segments}) == len(
        read_rows(sample("sf0.01"), "documents")
    )
    packed_rows = {(row.shard, row.row) for row in segments}
    assert sum(row.length for row in segments) > 0.99 * 2048 * len(packed_rows)


def test_documents_are_split_into_power_of_two_lengths(spark, tokenizer):
    docs_df = frame(spark, [(1, " a" * 20), (2, " a" * 7), (3, None)])
    sequences_df = length_buckets.decompose_documents(
        docs_df, tokenizer, 1, max_length=8
    )
    assert "Exchange" not in get_query_plan(sequences_df)
    assert sorted(sequences_df.select("doc_id", "start", "length").collect()) == [
        *[(1, 0, 8), (1, 8, 8), (1, 16, 4), (1, 20, 1)],
        *[(2, 0, 8), (3, 0, 1)],
    ]
    with pytest.raises(ValueError, match="power of two"):
        length_buckets.decompose_documents(docs_df, tokenizer, 1, max_length=12)


def test_length_buckets_store_each_token_once(spark, tmp_path, plain_ids):
    sequences = queries.bucket_documents(
        frame(spark, DOCUMENTS), str(tmp_path / "out")
    ).toArrow()
    expected = Counter()
    for doc_id, text, *_ in DOCUMENTS:
        ids, start = [*plain_ids(text), 1], 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            checksum = zlib.crc32(as_bytes(ids[start : start + length]))
            expected[doc_id, start, length, checksum, len(ids), 0] += 1
            start += length
    assert to_multiset(sequences.drop("sequence_id")) == expected
    assert len(sequences["sequence_id"].unique()) == len(sequences)
    buckets = {
        partition_dir.name for partition_dir in (tmp_path / "out").glob("length=*")
    }
    assert buckets == {f"length={length}" for _, _, length, *_ in expected}


def test_empty_input_produces_no_sequences(spark, tmp_path, tokenizer):
    output_dir = str(tmp_path / "shards")
    assert (
        token_shards.write_token_shards(
            frame(spark, []), output_dir, tokenizer, 9
        ).count()
        == 0
    )
    assert token_shards.read_segments(spark, output_dir).collect() == []
    assert queries.bucket_documents(frame(spark, [])).collect() == []
