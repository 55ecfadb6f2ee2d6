"""Shingle set prefixes for prefix filtering, ordered by ascending corpus frequency.

A corpus has about as many distinct shingles as words, so shingles are neither exploded into rows
nor broadcast. Documents are hash-partitioned into blocks and shingles into buckets, both of bounded
size. Each block sends one packed list of local counts to each bucket and receives global counts
only for shingles that occur more than once. Even a very common shingle is sent once per block.

The number of (block, bucket) pairs grows quadratically with corpus size, until each list holds a
single shingle. Fan-out is therefore capped at a few thousand buckets per sender. Above that cap,
senders target bucket ranges, and an intermediate relay aggregates several senders' counts for one
range before repartitioning them into finer buckets. The resulting counts are the same.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from pledgelake.llm import words
from pledgelake.llm.corpus import row_key
from pledgelake.llm.memory import configure_arrow_batch_size, releasing

# Shingles are counted by bucket plus the next 32 bits of their hash. A collision inflates their
# counts, which changes their sort order but never drops a matching pair.
_KEY_BITS = 32
_MAX_COUNT = (1 << 31) - 1

# Maximum number of leading bucket bits that a sender partitions by in one hop.
FAN_OUT_BITS = 12

# Per-row overhead in bytes, added to the text length when sizing blocks.
_ROW_BYTES = 64

_ROW_KEY_TYPE = pa.struct({"doc_id": pa.int64(), "content": pa.int64()})
_PREFIX_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "row_key": _ROW_KEY_TYPE,
        "n_shingles": pa.int64(),
        "skipped": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "set_digest": pa.binary(),
        "bitmap": pa.list_(pa.int64()),
        "text": pa.string(),
    }
)


def compute_shingle_prefixes(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's shingle prefix, with a unique `row` id, `row_key` and `n_shingles`.

    Two sets with a similarity of at least `threshold` must overlap within the first
    `n - ceil(threshold * n) + 1` shingles of each. The first `skipped` of these are unique to the
    document, and `prefix` holds the hashes of the rest. `set_digest`, `bitmap` and `text` are
    populated only when `prefix` is non-empty.
    """
    configure_arrow_batch_size(docs.sparkSession)
    total_bytes = docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    levels = _key_bits_per_hop((num_blocks // 2).bit_length())
    hash_shift = np.uint64(64 - levels[0])
    key_bits = levels[1]

    @releasing
    def count_shingles(block: pa.Table) -> pa.Table:
        keys = np.concatenate(compute_shingle_sets(block["text"], width)) >> hash_shift
        keys, counts = np.unique(keys, return_counts=True)
        return _pack_lists(
            np.full(len(keys), block["block"][0].as_py()), keys, counts, key_bits
        )

    @releasing
    def extract_prefixes(block: pa.Table, replies: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(pc.field("row_key", name), "ascending") for name in _ROW_KEY_TYPE.names]
        )
        _, shared_keys, counts = _unpack_lists(replies.sort_by("bucket"), key_bits)
        shingle_sets = compute_shingle_sets(block["text"], width)
        skipped_counts = []
        prefixes = []
        digests = []
        bitmaps = []
        for shingles in shingle_sets:
            matched, indices = words.lookup_sorted(shingles >> hash_shift, shared_keys)
            prefix_length = len(indices) - math.ceil(threshold * len(shingles)) + 1
            prefix = shingles[matched][
                np.argsort(counts[indices], kind="stable")[: max(prefix_length, 0)]
            ]
            skipped_counts.append(len(shingles) - len(indices))
            prefixes.append(prefix)
            digests.append(xxhash.xxh3_128_digest(shingles) if len(prefix) else None)
            bitmaps.append(build_parity_bitmap(shingles) if len(prefix) else prefix)
        columns = {
            "row": (block["block"].to_numpy() << 32) + np.arange(len(block)),
            "row_key": block["row_key"],
            "n_shingles": list(map(len, shingle_sets)),
            "skipped": skipped_counts,
            "prefix": words.to_list_array(prefixes, np.int64),
            "set_digest": digests,
            "bitmap": words.to_list_array(bitmaps, np.int64),
            "text": pc.if_else(pa.array(map(bool, digests)), block["text"], None),
        }
        return pa.table(columns, _PREFIX_SCHEMA)

    doc_blocks = docs.select(row_key("text").alias("row_key"), "text")
    doc_blocks = doc_blocks.withColumn(
        "block", pmod(xxhash64("row_key"), lit(num_blocks))
    ).groupBy("block")
    global_counts = _replies(
        doc_blocks.applyInArrow(count_shingles, _list_schema(key_bits)), levels
    )
    cogrouped = doc_blocks.cogroup(global_counts.groupBy("sender"))
    return cogrouped.applyInArrow(extract_prefixes, from_arrow_schema(_PREFIX_SCHEMA))


def compute_shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A shingle is `width` consecutive words, or all words of a shorter text. Only A-Z are lowercased.
    """
    shingle_sets = []
    for text_slice in words.iter_text_slices(texts.chunks):
        encoded = words.encode_words(
            pc.ascii_split_whitespace(pc.ascii_lower(text_slice))
        )
        word_hashes = words.hash_strings(encoded.vocabulary)[encoded.codes]
        ngrams = words.group_by_row(
            *words.hash_ngrams(word_hashes, encoded.rows, range(width)), len(text_slice)
        )
        for doc_hashes, shingles in zip(
            words.group_by_row(word_hashes, encoded.rows, len(text_slice)),
            ngrams,
            strict=True,
        ):
            if 0 < len(doc_hashes) < width:
                shingles = words.hash_ngrams(
                    doc_hashes, np.zeros(len(doc_hashes)), range(len(doc_hashes))
                )[0]
            shingle_sets.append(words.distinct(shingles))
    return shingle_sets


def build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    The bitmap has a power-of-two number of 64-bit words and at least two bits per shingle. The
    Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020). XORing a bitmap's two halves gives the half-size bitmap.
    """
    num_bits = max(1 << (2 * len(shingles)).bit_length(), 64)
    toggle_counts = np.bincount(
        (shingles >> np.uint64(24)).astype(np.int64) % num_bits, minlength=num_bits
    )
    return np.packbits(toggle_counts % 2).view(np.uint64)


def _key_bits_per_hop(bucket_bits: int) -> list[int]:
    """Return the full key width in bits, then the bits left below the bucket id after each hop."""
    num_hops = max(math.ceil(bucket_bits / FAN_OUT_BITS), 1)
    return [
        _KEY_BITS + bucket_bits * hops_left // num_hops
        for hops_left in range(num_hops, -1, -1)
    ]


def _replies(lists: DataFrame, levels: list[int]) -> DataFrame:
    """Return the global counts of each packed list's shingles that occur at least twice.

    A relay's fan-in equals each sender's fan-out, so it holds about one block's worth of data.
    """
    parent_bits, key_bits, *remaining_levels = levels

    @releasing
    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        senders, keys, counts = _unpack_lists(bucket, key_bits)
        _, totals, indices = _sum_by_key(keys, counts)
        is_shared = totals[indices] > 1
        return _pack_lists(
            senders[is_shared], keys[is_shared], totals[indices[is_shared]], key_bits
        )

    @releasing
    def forward_partial_counts(relay: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_by_key(*_unpack_lists(relay, key_bits)[1:])
        return _pack_lists(
            np.full(len(keys), relay["party"][0].as_py()),
            keys,
            totals,
            remaining_levels[0],
        )

    @releasing
    def route_totals_to_senders(relay: pa.Table, replies: pa.Table) -> pa.Table:
        senders, keys, _ = _unpack_lists(relay, key_bits)
        _, shared_keys, totals = _unpack_lists(
            replies.sort_by("bucket"), remaining_levels[0]
        )
        matched, indices = words.lookup_sorted(keys, shared_keys)
        return _pack_lists(senders[matched], keys[matched], totals[indices], key_bits)

    def group_by_relay(df: DataFrame, sender_group_sql: str, bucket_range_sql: str):
        return df.selectExpr(
            "*", f"{sender_group_sql} AS party", f"{bucket_range_sql} AS span"
        ).groupBy("party", "span")

    if not remaining_levels:
        return lists.groupBy("bucket").applyInArrow(
            aggregate_bucket, _list_schema(key_bits)
        )
    relays = group_by_relay(lists, f"sender >> {parent_bits - key_bits}", "bucket")
    global_counts = _replies(
        relays.applyInArrow(forward_partial_counts, _list_schema(remaining_levels[0])),
        levels[1:],
    )
    cogrouped = relays.cogroup(
        group_by_relay(
            global_counts, "sender", f"bucket >> {key_bits - remaining_levels[0]}"
        )
    )
    return cogrouped.applyInArrow(route_totals_to_senders, _list_schema(key_bits))


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each input key's index into them."""
    distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return (
        distinct_keys,
        np.minimum(np.bincount(inverse_indices, counts), _MAX_COUNT),
        inverse_indices,
    )


def _list_schema(key_bits: int) -> str:
    key_type = "long" if key_bits > _KEY_BITS else "int"
    return f"sender long, bucket long, keys array<{key_type}>, counts array<int>"


def _pack_lists(
    senders: np.ndarray, keys: np.ndarray, counts: np.ndarray, key_bits: int
) -> pa.Table:
    """Pack consecutive items with the same sender and bucket (`key >> key_bits`) into one row."""
    buckets = (keys >> key_bits).astype(np.int64)
    low_bits = (keys & (1 << key_bits) - 1).astype(
        np.int64 if key_bits > _KEY_BITS else np.int32
    )
    run_starts = np.flatnonzero(
        np.diff(senders, prepend=-1) | np.diff(buckets, prepend=-1)
    )
    offsets = np.append(run_starts, len(keys)).astype(np.int32)
    return pa.table(
        {
            "sender": senders[run_starts],
            "bucket": buckets[run_starts],
            "keys": pa.ListArray.from_arrays(offsets, low_bits),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _unpack_lists(
    lists: pa.Table, key_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert `_pack_lists`, returning each item's sender, full key and count."""
    lengths = pc.list_value_length(lists["keys"]).to_numpy()
    senders, buckets = (
        lists[name].to_numpy().repeat(lengths) for name in ("sender", "bucket")
    )
    low_bits, counts = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("keys", "counts")
    )
    keys = (
        buckets.view(np.uint64) << key_bits
        | low_bits.astype(np.uint64) & (1 << key_bits) - 1
    )
    return senders, keys, counts
