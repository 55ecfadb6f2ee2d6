"""Pack token ids into fixed-length rows and store them as NumPy files for training.

Packing uses best-fit-decreasing (Ding et al., 2024), so a document is split only if it is longer
than a row. Each task packs its own documents one shard at a time, without a shuffle. The output
folder contains an `index` table and two files per shard:

- `<shard>.ids.npy`: the token id matrix, which can be memory-mapped.
- `<shard>.segments.npz`: `position_ids`, a matrix of the same shape that resets to 0 at each
  segment, and `cu_seqlens`, whose slice `row_starts[r]:row_starts[r + 1]` holds the cumulative
  segment lengths of row `r`, starting at 0. Tokens beyond the last offset are padding.
"""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pledgelake.llm import blobs, words
from pledgelake.llm.memory import releasing
from pledgelake.llm.tokens import TOKEN_ID_DTYPE, Encoder
from pledgelake.sources import folders

_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int32(),
        "shard": pa.string(),
        "row": pa.int32(),
        "segment": pa.int32(),
    }
)
_ROW_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "row": pa.int32(),
        "cu_seqlens": pa.list_(pa.int32()),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
    }
)

# Each document counts as at least this many tokens when sizing shards, to cover its memory overhead.
_MIN_TOKEN_COST = 64

Document = tuple[int | None, np.ndarray]


class Segment(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


class FreeSpaceIndex:
    """Index of rows by free space, backed by a segment tree for logarithmic best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting row and return (row, free space), or None if no row fits."""
        if self._most[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required_space)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items and return each row's indices into `sizes`. Ties keep their input order."""
    rows: list[list[int]] = []
    space_index = FreeSpaceIndex(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        row, free_space = space_index.take(sizes[item]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        space_index.put(row, free_space - sizes[item])
    return rows


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Broadcast,
    eos_token_id: int,
    *,
    row_length: int = 2048,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize and pack documents into a new folder and return its index, one row per segment.

    Each document ends with `eos_token_id`, which is also the padding token, so a null or empty
    text produces one token. Documents longer than `row_length` are split into full rows plus a
    remainder, without truncation. Every row of `docs` is a document, even if its `doc_id` is null
    or duplicated. A task buffers up to `shard_tokens` tokens plus one document at a time. Empty
    input produces an empty index.

    Each index row maps `length` tokens, at offset `start` of a document with `doc_tokens` tokens,
    to their `shard`, `row` and `segment` number.
    """
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)

    @releasing
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value, eos_token_id)
        pad_token = np.array(
            eos_token_id, "<u2" if encoder.id_limit <= 1 << 16 else TOKEN_ID_DTYPE
        )
        shards = _split_into_shards(
            _tokenize_documents(batches, encoder), row_length, shard_tokens
        )
        for shard_number, segments in enumerate(shards):
            row_assignments = best_fit_decreasing(
                [len(segment.ids) for segment in segments], row_length
            )
            rows = [
                [segments[i] for i in segment_indices]
                for segment_indices in row_assignments
            ]
            files = _serialize_shard(rows, row_length, pad_token)
            shard_name = blobs.make_part_name(shard_number, files.values())
            for suffix, content in files.items():
                blobs.write_blob(f"{folder}/{shard_name}.{suffix}", [content])
            yield _build_shard_index(shard_name, rows)

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    texts.mapInArrow(pack_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


def load_shard(folder: str, shard_name: str) -> dict[str, np.ndarray]:
    """Load a shard's arrays, with the token id matrix under `input_ids`."""
    with blobs.open_blob(f"{folder}/{shard_name}.segments.npz") as file:
        arrays = dict(np.load(io.BytesIO(file.read())))
    with blobs.open_blob(f"{folder}/{shard_name}.ids.npy") as file:
        return arrays | {"input_ids": np.load(io.BytesIO(file.read()))}


def read_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all packed rows as `shard`, `row`, `cu_seqlens`, `input_ids` and `position_ids`."""
    folder = folders.qualify_path(spark, folder)

    def read_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_name in (
            name for batch in batches for name in batch["shard"].to_pylist()
        ):
            arrays = load_shard(folder, shard_name)
            cu_seqlens = [
                arrays["cu_seqlens"][start:end]
                for start, end in pairwise(arrays["row_starts"])
            ]
            matrices = (
                list(arrays[name].astype(np.int32)) for name in _ROW_SCHEMA.names[-2:]
            )
            list_columns = [
                words.to_list_array(rows, np.int32) for rows in (cu_seqlens, *matrices)
            ]
            yield pa.record_batch(
                [[shard_name] * len(cu_seqlens), range(len(cu_seqlens)), *list_columns],
                _ROW_SCHEMA,
            )

    shards = blobs.get_distinct_files(spark.read.parquet(f"{folder}/index"), "shard")
    return shards.mapInArrow(read_shard_rows, from_arrow_schema(_ROW_SCHEMA))


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, adding each segment's `offset` within its row and its token `ids` as bytes."""
    folder = folders.qualify_path(spark, folder)
    schema = pa.schema([*_INDEX_SCHEMA, ("offset", pa.int32()), ("ids", pa.binary())])

    def read_shard_segments(index_table: pa.Table) -> pa.Table:
        arrays = load_shard(folder, index_table["shard"][0].as_py())
        rows = index_table["row"].to_numpy()
        seqlen_indices = arrays["row_starts"][rows] + index_table["segment"].to_numpy()
        starts = arrays["cu_seqlens"][seqlen_indices]
        ends = arrays["cu_seqlens"][seqlen_indices + 1]
        token_bytes = [
            arrays["input_ids"][row, start:end].astype(TOKEN_ID_DTYPE).tobytes()
            for row, start, end in zip(rows, starts, ends, strict=True)
        ]
        return pa.table([*index_table.columns, starts, token_bytes], schema)

    index_df = blobs.repartition_by_file(spark.read.parquet(f"{folder}/index"), "shard")
    return index_df.groupBy("shard").applyInArrow(
        read_shard_segments, from_arrow_schema(schema)
    )


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[Document]:
    pending_doc_ids = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    for encoded_batch in encoder.encode_batches(iter_texts()):
        for token_bytes in encoded_batch.to_pylist():
            yield pending_doc_ids.popleft(), np.frombuffer(token_bytes, TOKEN_ID_DTYPE)


def _split_into_shards(
    documents: Iterable[Document], row_length: int, shard_tokens: int
) -> Iterator[list[Segment]]:
    segments, buffered_tokens = [], 0
    for doc_id, token_ids in documents:
        for start in range(0, len(token_ids), row_length):
            segments.append(
                Segment(
                    doc_id, len(token_ids), start, token_ids[start : start + row_length]
                )
            )
        buffered_tokens += max(len(token_ids), _MIN_TOKEN_COST)
        if buffered_tokens >= shard_tokens:
            yield segments
            segments, buffered_tokens = [], 0
    if segments:
        yield segments


def _serialize_shard(
    rows: Sequence[Sequence[Segment]], row_length: int, pad_token: np.ndarray
) -> dict[str, memoryview]:
    input_ids = np.full((len(rows), row_length), pad_token)
    position_range = np.arange(row_length, dtype=np.min_scalar_type(row_length))
    position_ids = np.zeros(input_ids.shape, position_range.dtype)
    cu_seqlens, row_starts = [], [0]
    for row, segments in enumerate(rows):
        cu_seqlens.append(0)
        for segment in segments:
            span = slice(cu_seqlens[-1], cu_seqlens[-1] + len(segment.ids))
            input_ids[row, span], position_ids[row, span] = (
                segment.ids,
                position_range[: len(segment.ids)],
            )
            cu_seqlens.append(span.stop)
        row_starts.append(len(cu_seqlens))

    ids_buffer = io.BytesIO()
    segments_buffer = io.BytesIO()
    np.save(ids_buffer, input_ids)
    np.savez_compressed(
        segments_buffer,
        position_ids=position_ids,
        cu_seqlens=np.array(cu_seqlens, np.int32),
        row_starts=np.array(row_starts, np.int64),
    )
    return {
        "ids.npy": ids_buffer.getbuffer(),
        "segments.npz": segments_buffer.getbuffer(),
    }


def _build_shard_index(
    shard_name: str, rows: Sequence[Sequence[Segment]]
) -> pa.RecordBatch:
    entries = [
        (
            segment.doc_id,
            segment.doc_tokens,
            segment.start,
            len(segment.ids),
            shard_name,
            row,
            segment_number,
        )
        for row, segments in enumerate(rows)
        for segment_number, segment in enumerate(segments)
    ]
    return pa.record_batch(list(zip(*entries, strict=True)), _INDEX_SCHEMA)
