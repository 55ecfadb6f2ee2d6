"""Tokenize full texts using a pretrained `tokenizers` file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from pledgelake.llm import words
from pledgelake.llm.memory import configure_arrow_batch_size, releasing

# Token ids are serialized as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes of text encoded at a time. At this size, most words in a slice are duplicates.
SLICE_BYTES = 32 << 20

_WORDS_PER_CALL = 256

# The highest Unicode whitespace code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    configure_arrow_batch_size(spark)
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def token_ids(tokenizer: Broadcast, text: Column, end_id: int) -> Column:
    """Return the full text's token ids plus `end_id` as bytes, treating null as empty text."""

    @arrow_udf("binary")
    @releasing
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from Encoder(tokenizer.value, end_id).encode_batches(batches)

    return tokenize(text)


class Encoder:
    """Encodes text to the same ids as the tokenizer, without special tokens, padding or truncation.

    In a byte-level BPE, no token spans a non-whitespace character and a following space. For
    these tokenizers, texts are split at that boundary and each distinct word is tokenized once.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._end = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
        self._token_bytes = _get_token_byte_lengths(json.loads(tokenizer_json))
        self.id_limit = max(self._tokenizer.get_vocab_size(), end_id + 1)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> Iterator[pa.BinaryArray]:
        """Yield each text's token ids in small chunks to save memory, treating null as empty."""
        return self.encode_batches([texts])

    def encode_batches(self, batches: Iterable[pa.Array]) -> Iterator[pa.BinaryArray]:
        """Like `encode`, but read ahead `SLICE_BYTES` of text regardless of batch size."""
        slices = (texts.cast(pa.string()) for texts in words.iter_text_slices(batches))
        by_word = self._token_bytes is not None
        for first in slices:
            chunks = _take_until_bytes(SLICE_BYTES, chain([first], slices))
            for ids in (
                self._encode_by_word(chunks)
                if by_word
                else map(self._encode_each, chunks)
            ):
                yield pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_by_word(
        self, chunks: Iterable[pa.StringArray]
    ) -> Iterator[pa.BinaryArray]:
        splits = list(map(_split_before_spaces, chunks))
        encoded = pa.chunked_array(
            [split.values for split in splits], pa.string()
        ).dictionary_encode()
        encoded = encoded.combine_chunks()
        # A text's first and last words may lack the boundaries needed to concatenate them safely.
        is_safe = pc.match_substring_regex(encoded.dictionary, r"(?s)^ .*[^\pZ\p{Cc}]$")
        safe_idx, unsafe_idx = (
            pc.indices_nonzero(mask) for mask in (is_safe, pc.invert(is_safe))
        )
        word_tokens = pa.concat_arrays(
            [
                self._encode_in_runs(encoded.dictionary.take(safe_idx)),
                self._encode_each(encoded.dictionary.take(unsafe_idx)),
            ]
        ).take(pc.sort_indices(pa.concat_arrays([safe_idx, unsafe_idx])))
        codes = encoded.indices
        for split in splits:
            chunk_codes = codes[: len(split.values)]
            codes = codes[len(split.values) :]
            yield pc.binary_join(
                pa.ListArray.from_arrays(split.offsets, word_tokens.take(chunk_codes)),
                b"",
            )

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        def encode(text: str) -> bytes:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

        return pa.array(map(encode, texts.to_pylist()), pa.binary())

    def _encode_in_runs(self, safe_words: pa.Array) -> pa.BinaryArray:
        """Encode concatenated words for speed, then split the ids per word by byte offset."""
        run_offsets = [*range(0, len(safe_words), _WORDS_PER_CALL), len(safe_words)]
        runs = pc.binary_join(pa.ListArray.from_arrays(run_offsets, safe_words), "")
        ids = _concat_bytes(self._encode_each(runs))
        token_ends = np.cumsum(self._token_bytes[ids.view(TOKEN_ID_DTYPE)])
        offsets = (
            np.searchsorted(token_ends, _byte_offsets(safe_words), side="right")
            * TOKEN_ID_DTYPE.itemsize
        )
        return _array_from_offsets(ids, offsets, pa.binary())


def _take_until_bytes(max_bytes: int, chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield chunks up to and including the one that brings the total size to `max_bytes`."""
    for chunk in chunks:
        yield chunk
        max_bytes -= chunk.nbytes
        if max_bytes <= 0:
            return


def _split_before_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split texts before each space, unless the preceding two bytes indicate whitespace."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        is_whitespace_suffix[(..., *char.encode()[-2:])] = True
    content = _concat_bytes(texts)
    starts = _byte_offsets(texts)
    spaces = np.flatnonzero(content == ord(" "))
    unsafe = is_whitespace_suffix[
        tuple(content.take(spaces - lag, mode="clip") for lag in (2, 1))
    ]
    offsets = words.distinct(np.concatenate([starts, spaces[~unsafe]]).astype(np.int32))
    return pa.ListArray.from_arrays(
        offsets.searchsorted(starts), _array_from_offsets(content, offsets, pa.string())
    )


def _concat_bytes(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.cast(pa.binary()).to_pylist()), np.uint8)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))


def _array_from_offsets(
    content: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _get_token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if this is not a plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added
        )
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
