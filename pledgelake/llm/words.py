"""Vectorized word splitting and hashing for batches of text within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

# Fixed per-row overhead, which also bounds the row count in a slice of very short texts.
_ROW_BYTES = 512

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order: word `i` is `vocabulary[codes[i]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `max_bytes`. Individual texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield bounded-size slices of Spark's text batches, replacing nulls with empty strings."""
    return (
        texts[span].fill_null("")
        for texts in batches
        for span in slice_by_bytes(texts, max_bytes)
    )


def encode_words(split_texts: pa.ListArray) -> EncodedWords:
    """Flatten and dictionary-encode word lists, dropping the empty strings left by splitting."""
    words = split_texts.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    rows = pc.list_parent_indices(split_texts).filter(non_empty)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at `offsets` from each position; return n-gram hashes and row indices.

    `(0, 1, 2)` gives trigrams and `(0, 2)` gives pairs that skip a word. N-grams never span texts.
    """
    count = max(len(hashes) - offsets[-1], 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in offsets:
        ngrams += hashes[offset : offset + count] + np.uint64(offset)
        ngrams *= _GOLDEN_GAMMA
        ngrams ^= ngrams >> np.uint64(32)
    same_row = rows[:count] == rows[offsets[-1] :]
    return ngrams[same_row] * _MIX_MULTIPLIER, rows[:count][same_row]


def group_by_row(
    values: np.ndarray, rows: np.ndarray, num_rows: int
) -> list[np.ndarray]:
    """Group values into `num_rows` arrays by row index. `rows` must be sorted ascending."""
    return [
        values[start:end]
        for start, end in pairwise(np.searchsorted(rows, range(num_rows + 1)))
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def lookup_sorted(
    values: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in the sorted `table`, and their indices in it."""
    indices = np.searchsorted(table, values)
    found = indices < len(table)
    found[found] = table[indices[found]] == values[found]
    return found, indices[found]


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert arrays to Arrow lists, reinterpreting elements as a `dtype` of the same width."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).view(dtype) if arrays else np.empty(0, dtype)
    return pa.ListArray.from_arrays(offsets, values)
