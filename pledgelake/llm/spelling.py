"""Find spelling variants at edit distance 1 and map each to its canonical form.

Two distinct words differ by one inserted, deleted or substituted code point if and only if their
common prefix and suffix lengths sum to at least the longer word's length minus one. Both lengths
are computed for whole tiles of words at once, vectorized over padded matrices of code points.

Blocking limits comparisons to candidate pairs. If the edit falls within a window of positions, the
two words match before and after it, so the blocking key is a window plus the surrounding text. An
oversized block is split by halving its window, which loses no matches. The cost is therefore linear
rather than quadratic in vocabulary size, even if a third of all words share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from pledgelake.llm.corpus import SHUFFLE_CLEANUP_CONF, session_settings
from pledgelake.llm.memory import releasing
from pledgelake.operators.components import resolve_chains
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize, materialize_split

# Word characters: the ASCII letters and the last 64 code points of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A block compares words of length `size` with each other and with words one code point longer.
# It emits only the pairs whose first mismatch is at a position in [start, stop).
_BLOCKING_KEY = ["size", "start", "stop", "around"]

# Approximate limit on matrix cells when a task stacks tiles of the same shape.
_MAX_CELLS = 1 << 20


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `LETTERS` in a text.

    Only A-Z are lowercased. Null and empty texts produce no words, and input rows are not
    deduplicated. Text length is limited only by task memory.
    """
    matches = regexp_extract_all("text", lit(f"[{LETTERS}]{{{min_length:d},}}"), 0)
    raw_word = col("run")
    # `translate` is slow, so skip it for words without uppercase letters (the common case).
    word = when(
        raw_word.rlike("[A-Z]"), translate(raw_word, _CAPITALS, _CAPITALS.lower())
    ).otherwise(raw_word)
    return docs.select("doc_id", explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    words: DataFrame, *, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Count each `word` of at least `min_length` code points, keeping counts `n` >= `min_count`."""
    word_counts = words.where(length("word") >= min_length).groupBy("word").count()
    return word_counts.toDF("word", "n").where(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, *, dominance: int = 10, tile: int = 128
) -> DataFrame:
    """Compute `form`, `root`, `n_near` and `form_n` for each `word` with count `n`.

    `n_near` is the number of words at edit distance 1. `form` is the most frequent of them, with
    ties broken by code-point order, provided its count `form_n` is at least `dominance` times `n`.
    Otherwise both are null. `root` is the end of the chain of forms, or the word itself if it has
    no form.

    Null words are dropped, null counts are treated as 0, and counts of duplicate words are summed.
    An empty vocabulary returns no rows. `tile` affects only performance.
    """
    if dominance < 2 or tile < 1:
        raise ValueError(
            f"need dominance >= 2 and tile >= 1, got {dominance} and {tile}"
        )
    with session_settings(vocabulary.sparkSession, SHUFFLE_CLEANUP_CONF):
        word_counts = materialize(
            vocabulary.where("word IS NOT NULL")
            .groupBy("word")
            .agg(expr("bigint(coalesce(sum(n), 0)) AS n"))
        )
        neighbours = find_single_edit_pairs(word_counts, tile).selectExpr(
            "stack(2, a.word, a.n, b, b.word, b.n, a) AS (word, n, near)"
        )
        is_dominant_sql = f"near.n > n AND near.n >= {dominance:d} * n"
        sort_key_sql = "struct(-near.n AS rank, near.word, near.n)"
        forms_df = materialize(
            union_all([word_counts, neighbours])
            .groupBy("word", "n")
            .agg(
                expr("count(near) AS n_near"),
                expr(f"min({sort_key_sql}) FILTER (WHERE {is_dominant_sql}) AS best"),
            )
            .selectExpr("word", "n", "n_near", "best.word AS form", "best.n AS form_n")
        )
        # Counts increase along a chain of forms, so chains are short and acyclic.
        links = forms_df.selectExpr(
            "*", "word AS link", "form AS next", "word AS value"
        )
        resolved_df = resolve_chains(links)
    return resolved_df.selectExpr(
        "word", "form", "value AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(word_counts: DataFrame, tile: int = 128) -> DataFrame:
    """Return each pair of distinct words at edit distance 1 once, as (word, n) structs `a` and `b`.

    Blocks that can't be split further are partitioned into tiles of about `tile` words, and each
    tile pair is compared independently.
    """
    tile_pairs = (
        assign_blocks(word_counts, tile)
        .selectExpr("*", f"int(ceil(words / {tile:d})) AS tiles")
        .selectExpr("*", "int(pmod(xxhash64(word), tiles)) AS own")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr("*", "least(own, other) AS first", "greatest(own, other) AS second")
        .groupBy(*_BLOCKING_KEY, "first", "second")
        .agg(expr("collect_list(struct(struct(word, n) AS entry, own)) AS members"))
        .selectExpr("size", "start", "stop", "first = second AS diagonal", "members")
    )
    entry_type = "struct<word: string, n: long>"
    return tile_pairs.mapInArrow(_compare_tiles, f"a {entry_type}, b {entry_type}")


def assign_blocks(word_counts: DataFrame, max_block_size: int) -> DataFrame:
    """Assign each word to every block where it has a candidate match; `words` is the block's count.

    A block can exceed `max_block_size` words only if its window is a single position.
    """
    entries = word_counts.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    ).selectExpr("*", "0 AS start", "greatest(size, 1) AS stop")
    final_blocks = []
    split_window_sql = "stack(2, start, middle, middle, stop) AS (start, stop)"
    while True:
        split_entries = (
            entries.selectExpr("*", "int((start + stop) DIV 2) AS middle")
            .selectExpr("word", "n", "size", split_window_sql)
            .where("start < stop")
            .selectExpr(
                "*", "xxhash64(left(word, start), right(word, size - stop)) AS around"
            )
        )
        block_sizes = (
            split_entries.groupBy(*_BLOCKING_KEY)
            .agg(expr("count(*) AS words"), expr("min(length(word)) AS shortest"))
            .where("words > 1 AND shortest = size")
            .drop("shortest")
        )
        oversized, finished = materialize_split(
            lookup(split_entries, block_sizes, _BLOCKING_KEY),
            f"words > {max_block_size:d} AND stop - start > 1",
        )
        final_blocks.append(finished.read(word_counts.sparkSession))
        if not oversized.paths:
            return union_all(final_blocks)
        entries = oversized.read(word_counts.sparkSession)


@releasing
def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = _TileBatch(batch)
        for pair_indices, height in tiles.stacks():
            left_indices, right_indices = tiles.single_edits(pair_indices, height)
            yield pa.record_batch(
                {
                    "a": tiles.entries.take(left_indices),
                    "b": tiles.entries.take(right_indices),
                }
            )


class _TileBatch:
    """A batch of tile pairs, with the code points of all words flattened into one array."""

    def __init__(self, batch: pa.RecordBatch):
        self.size, self.start, self.stop, self.diagonal = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("size", "start", "stop", "diagonal")
        )
        self.heights = pc.list_value_length(batch["members"]).to_numpy()
        self.firsts = np.cumsum(self.heights) - self.heights
        members = batch["members"].flatten()
        self.entries = members.field("entry")
        self.own = members.field("own").to_numpy()
        words = self.entries.field("word")
        self.lengths = pc.utf8_length(words).to_numpy()
        self.ends = np.cumsum(self.lengths)
        self.points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.int32
        )

    def stacks(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (tile pair indices, padded height), grouped by word length and similar height."""
        shape_keys = self.size.astype(np.int64) << 8 | np.frexp(self.heights - 1)[1]
        order = np.argsort(shape_keys)
        for group in np.split(order, np.flatnonzero(np.diff(shape_keys[order])) + 1):
            height, width = int(self.heights[group].max()), int(self.size[group[0]]) + 1
            chunk_size = max(_MAX_CELLS // (height * max(height, width)), 1)
            yield from (
                (group[offset : offset + chunk_size], height)
                for offset in range(0, len(group), chunk_size)
            )

    def single_edits(
        self, pair_indices: np.ndarray, height: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of word pairs at edit distance 1 whose edit is in the block's window.

        The comparison arrays have axes (word, word, tile pair).
        """
        word_length = int(self.size[pair_indices[0]])
        row_indices = np.arange(height)[:, None]
        is_valid = row_indices < self.heights[pair_indices]
        word_indices = self.firsts[pair_indices] + row_indices * is_valid
        lengths = self.lengths[word_indices]
        ends = self.ends[word_indices]
        tile_ids = self.own[word_indices]
        is_longer = lengths > word_length

        candidate_mask = (
            (row_indices[:, None] < row_indices)
            & is_valid
            & ~(is_longer[:, None] & is_longer)
        )
        candidate_mask &= (tile_ids[:, None] != tile_ids) | self.diagonal[pair_indices]
        positions = np.arange(word_length + 1)[:, None, None]
        prefix_lengths, suffix_lengths = (
            _common_prefix_lengths(
                np.where(
                    positions < lengths, self.points.take(offsets, mode="clip"), -1
                ),
                candidate_mask,
            )
            for offsets in (ends - lengths + positions, ends - 1 - positions)
        )
        is_single_edit = candidate_mask & (
            prefix_lengths + suffix_lengths >= np.maximum(lengths[:, None], lengths) - 1
        )

        left, right, pair = np.nonzero(is_single_edit)
        edit_positions = np.minimum(
            prefix_lengths[left, right, pair], max(word_length - 1, 0)
        )
        in_window = (self.start[pair_indices[pair]] <= edit_positions) & (
            edit_positions < self.stop[pair_indices[pair]]
        )
        return word_indices[left, pair][in_window], word_indices[right, pair][in_window]


def _common_prefix_lengths(
    matrix: np.ndarray, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each candidate word pair in the padded `matrix`."""
    prefix_lengths = np.zeros(candidate_mask.shape, np.min_scalar_type(2 * len(matrix)))
    still_matching = candidate_mask.copy()
    for code_points in matrix:
        still_matching &= code_points[:, None] == code_points
        if not still_matching.any():
            break
        prefix_lengths += still_matching
    return prefix_lengths
