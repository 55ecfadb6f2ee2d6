from __future__ import annotations

import inspect
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pledgelake.llm import tokens
from pledgelake.llm.memory import releasing


def test_releasing_preserves_results_and_signature():
    @releasing
    def add(one, other):
        return one + other

    @releasing
    def double_batches(batches):
        yield from (2 * batch for batch in batches)

    assert (add(1, 2), list(double_batches([1, 2]))) == (3, [2, 4])
    assert inspect.getfullargspec(add).args == ["one", "other"]


@pytest.mark.parametrize("read_ahead", [1, 40, 1 << 20])
def test_token_ids_are_independent_of_batching_and_read_ahead(monkeypatch, read_ahead):
    monkeypatch.setattr(tokens, "SLICE_BYTES", read_ahead)
    tokenizer_json = Path(
        os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    batches = [["one two", None], [], [""], ["two  three " * 50, " naïve\n"], ["one"]]
    chunks = tokens.Encoder(tokenizer_json, 1).encode_batches(
        pa.array(texts, pa.string()) for texts in batches
    )
    actual = [
        np.frombuffer(ids, tokens.TOKEN_ID_DTYPE).tolist()
        for chunk in chunks
        for ids in chunk.to_pylist()
    ]
    reference_encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for texts in batches for text in texts], add_special_tokens=False
    )
    assert actual == [[*encoding.ids, 1] for encoding in reference_encodings]
