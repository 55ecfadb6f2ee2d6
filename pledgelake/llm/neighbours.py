"""Approximate cosine nearest neighbour search using collision-counting LSH (Huang et al., 2015).

Unit vectors are sorted along each of many random projections. A vector collides with a query on a
projection if it falls in a window centred on the query. Vectors with enough collisions become
candidates and are scored exactly. Widening the windows is equivalent to rehashing for a larger
radius, but reuses the sorted arrays. A search stops once its radius covers the k-th best candidate.

Vectors are hash-partitioned into blocks and queries into groups, both of bounded size, and each
task searches one block for one group. Nothing is broadcast, and heavily duplicated vectors are
spread across all blocks. Blocks are searched in rounds of increasing size. Each query carries its
current k-th best score (`floor`) into the next round, so later blocks are searched only to that
radius and rarely return a neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pledgelake.llm.memory import releasing
from pledgelake.llm.vectors import as_matrix, is_finite
from pledgelake.operators.lineage import materialize, materialize_with_metrics
from pledgelake.operators.ordered import top_per_group

# Number of pages per sorted array. Windows are expanded to page boundaries.
_PAGES = 128

# Batch sizes within a task: queries searched together, and vector elements scored at once.
_QUERIES, _ENTRIES = 128, 1 << 16

# Approximate factor by which each round increases the number of blocks searched.
_WAVE_GROWTH = 8

# Tolerance for floating-point error in a radius derived from a cosine.
_RADIUS_ERROR = 1e-6

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Configuration for an LSH search.

    Attributes:
        lines: Number of random projections. More projections leave fewer candidates to score.
        half_width: Window extent on each side of the query, as a multiple of the search radius.
        growth: Maximum factor by which the radius grows per iteration.
        miss: Maximum probability of missing a true neighbour. With 0, every vector is scored.
    """

    lines: int = 128
    half_width: float = 1.5
    growth: float = 2.0
    miss: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.lines < 1
            or self.half_width <= 0
            or self.growth <= 1
            or not 0 <= self.miss < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def threshold(self) -> int:
        """The highest collision count an in-radius vector reaches with probability >= 1 - miss."""
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        pmf = np.ones(1)
        for _ in range(self.lines):
            pmf = np.convolve(pmf, [1 - collision_prob, collision_prob])
        return int(np.searchsorted(np.cumsum(pmf), self.miss))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    hashing: LshConfig = LshConfig(),
    block_rows: int = 8192,
    group_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must have `vec_id` and `embedding`. The score is the double-precision cosine
    similarity of the input vectors, with ties broken by smaller id. Rows with the query's own id
    are excluded. A query with fewer than `k` candidates returns all of them, so empty input
    produces no rows.

    Rows with a null id or a null, zero or non-finite vector are ignored. Short vectors are
    zero-padded. Duplicate candidates are ranked separately. Queries are deduplicated by id, keeping
    the first vector in sort order.
    """
    if min(k, block_rows, group_rows) < 1:
        raise ValueError("k, block_rows and group_rows must be positive")
    stat_exprs = {"rows": "count(*)", "dimensions": "coalesce(max(size(embedding)), 0)"}
    vectors = _filter_valid_vectors(vectors)
    vector_stats = vectors.selectExpr(
        *(f"{expr} AS {name}" for name, expr in stat_exprs.items())
    ).first()
    queries, query_stats = materialize_with_metrics(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding")),
        **stat_exprs,
    )
    dimensions = max(vector_stats["dimensions"], query_stats["dimensions"])
    num_blocks = max(math.ceil(vector_stats["rows"] / block_rows), 1)
    group_ids = range(max(math.ceil(query_stats["rows"] / group_rows), 1))
    row_hash = xxhash64("vec_id", "embedding")
    vectors = vectors.withColumn("block", pmod(row_hash, num_blocks))
    queries = queries.withColumn("group", pmod(row_hash, len(group_ids)))

    top_k = vectors.sparkSession.createDataFrame(_RESULT_SCHEMA.empty_table()).limit(0)
    for block_ids in _plan_search_rounds(num_blocks):
        top_k = materialize(top_k) if block_ids.start else top_k
        min_scores = top_k.groupBy(col("query_id").alias("vec_id")).agg(
            F.expr(f"if(count(*) = {k:d}, min(score), NULL) AS floor")
        )
        bounded_queries = queries.join(min_scores.hint("merge"), "vec_id", "left")
        matches = _search_blocks(
            vectors, block_ids, bounded_queries, group_ids, k, dimensions, hashing
        )
        candidates = top_k.select(matches.columns).union(matches)
        top_k = top_per_group(candidates, ["query_id"], "score DESC, vec_id", k)
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def measure_recall(
    vectors: DataFrame, queries: DataFrame, k: int, hashing: LshConfig = LshConfig()
) -> float:
    """Return recall@k against an exact search, or 1 if there are no true neighbours."""
    exact, approximate = (
        find_nearest_neighbours(vectors, queries, k, hashing=config).select(
            "query_id", "vec_id"
        )
        for config in (LshConfig(lines=1, miss=0), hashing)
    )
    hits = exact.join(
        approximate.distinct().withColumn("hit", lit(1)), exact.columns, "left"
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


class CollisionIndex:
    """An index of one block's vectors, sorted along each projection.

    Each page of a sorted array has a prefix bitset of the vectors that precede it, so a window of
    any width is the difference of two bitsets.

    Attributes:
        verified: Number of exact cosine similarities computed across all searches.
    """

    def __init__(self, block: pa.Table, dimensions: int, hashing: LshConfig):
        self.verified = 0
        self._hashing = hashing
        self._threshold = hashing.threshold
        self._lines = np.random.default_rng(hashing.seed).normal(
            size=(hashing.lines, dimensions)
        )
        self._ids, self._vectors, self._norms = _unpack_vectors(
            block.sort_by("vec_id"), dimensions
        )
        unit_vectors = self._vectors / self._norms[:, None]
        self._first_radius = (
            max(math.sqrt(unit_vectors.var(axis=0).sum()), 1e-3) / hashing.growth**2
        )

        projections = self._lines @ unit_vectors.T
        order = np.argsort(projections, axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._page = math.ceil(len(unit_vectors) / _PAGES)
        pages = np.arange(len(unit_vectors)) // self._page + 1
        self._before = np.zeros(
            (hashing.lines, _PAGES + 1, math.ceil(len(unit_vectors) / 64)), np.uint64
        )
        for bitsets, vector_idx in zip(self._before, order, strict=True):
            bits = np.uint64(1) << (vector_idx & 63).astype(np.uint64)
            np.add.at(
                bitsets.reshape(-1), pages * bitsets.shape[1] + (vector_idx >> 6), bits
            )
            np.cumsum(bitsets, axis=0, out=bitsets)

    def search(self, queries: pa.RecordBatch, k: int) -> pa.Table:
        """Return each query's top `k` candidates, expanding the search radius as needed.

        A query with a `floor` starts at the radius for that score and returns no lower scores.
        """
        ids, vectors, norms = _unpack_vectors(queries, self._lines.shape[1])
        centres = self._lines @ (vectors / norms[:, None]).T
        num_vectors = len(self._ids)
        scores = np.full((len(ids), num_vectors + k), -np.inf)
        min_scores = np.full(len(ids), -np.inf)
        if "floor" in queries.column_names:
            min_scores[:] = queries["floor"].fill_null(-np.inf)
        radius = np.where(
            min_scores > -np.inf,
            _cosine_to_distance(min_scores) + _RADIUS_ERROR,
            self._first_radius,
        )
        seen = np.zeros((len(ids), num_vectors), bool)
        active = np.arange(len(ids))
        while len(active):
            is_candidate = self.frequent(centres[:, active], radius[active])
            query_idx, vector_idx = np.nonzero(is_candidate & ~seen[active])
            seen[active], query_idx = is_candidate, active[query_idx]
            dot_products = np.concatenate(
                [[], *self._products(vectors, query_idx, vector_idx)]
            )
            cosines = dot_products / (norms[query_idx] * self._norms[vector_idx])
            scores[query_idx, vector_idx] = np.where(
                ids[query_idx] == self._ids[vector_idx], -np.inf, cosines
            )

            kth_scores = np.partition(scores[active], -k, axis=1)[:, -k]
            min_scores[active] = np.maximum(min_scores[active], kth_scores)
            required_radius = _cosine_to_distance(min_scores)
            active = active[
                (required_radius > radius)[active] & ~is_candidate.all(axis=1)
            ]
            radius = np.minimum(radius * self._hashing.growth, required_radius)

        query_idx, vector_idx = np.nonzero(
            scores >= np.maximum(min_scores, -2)[:, None]
        )
        order = np.lexsort((vector_idx, -scores[query_idx, vector_idx], query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        query_idx = query_idx[top_k]
        vector_idx = vector_idx[top_k]
        return pa.table(
            [ids[query_idx], self._ids[vector_idx], scores[query_idx, vector_idx]],
            _RESULT_SCHEMA,
        )

    def frequent(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a mask of the (query, vector) pairs that meet the collision threshold.

        `centres` holds each query's position on each projection.
        """
        half_widths = radius * self._hashing.half_width
        windows = []
        for projections, prefix_bitsets, centre in zip(
            self._sorted, self._before, centres, strict=True
        ):
            start_page = projections.searchsorted(centre - half_widths) // self._page
            end_page = -(
                -projections.searchsorted(centre + half_widths, "right") // self._page
            )
            windows.append(prefix_bitsets[end_page] ^ prefix_bitsets[start_page])
        packed_mask = (
            find_frequent_members(windows, self._threshold).astype("<u8").view(np.uint8)
        )
        return np.unpackbits(
            packed_mask, axis=1, count=len(self._ids), bitorder="little"
        ).view(bool)

    def _products(
        self, vectors: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield dot products row-wise, so equal vectors score the same regardless of position."""
        self.verified += len(vector_idx)
        batch_size = max(_ENTRIES // vectors.shape[1], 1)
        for start in range(0, len(vector_idx), batch_size):
            batch = slice(start, start + batch_size)
            yield np.einsum(
                "ij,ij->i", vectors[query_idx[batch]], self._vectors[vector_idx[batch]]
            )


def find_frequent_members(bitsets: list[np.ndarray], min_count: int) -> np.ndarray:
    """Return the bits set in at least `min_count` bitsets. Requires `min_count <= len(bitsets)`.

    Full adders compute all counts one bit at a time, least significant bit first.
    """
    meets_threshold = ~np.zeros_like(bitsets[0])
    while bitsets:
        sum_bits, carries = bitsets[0], []
        for left, right in zip(bitsets[1::2], [*bitsets[2::2], 0], strict=False):
            half_sum = left ^ right
            carries.append(left & right | sum_bits & half_sum)
            sum_bits = sum_bits ^ half_sum
        meets_threshold = (
            sum_bits & meets_threshold if min_count & 1 else sum_bits | meets_threshold
        )
        bitsets, min_count = carries, min_count >> 1
    return meets_threshold


def _plan_search_rounds(num_blocks: int) -> list[range]:
    """Split block ids into ranges, each several times longer than all previous ones combined."""
    start = num_blocks // _WAVE_GROWTH
    return [*_plan_search_rounds(start), range(start, num_blocks)] if num_blocks else []


def _search_blocks(
    vectors: DataFrame,
    block_ids: range,
    queries: DataFrame,
    group_ids: range,
    k: int,
    dimensions: int,
    hashing: LshConfig,
) -> DataFrame:
    """Return each query's top `k` in each given block, excluding scores below its `floor`."""
    # Tasks are far more expensive than their input size suggests, so Spark must not coalesce them.
    num_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_partitions, len(block_ids) * len(group_ids))

    def replicate_and_group(df: DataFrame, id_col: str, ids: range):
        ids_expr = f"sequence({ids[0]}L, {ids[-1]}L)"
        return (
            df.selectExpr("*", f"explode({ids_expr}) AS `{id_col}`")
            .selectExpr(
                "*",
                f"int((block * {len(group_ids)} + `group`) % {num_partitions}) AS task",
            )
            .repartitionById(num_partitions, "task")
            .groupBy("task", "block", "group")
        )

    @releasing
    def search_block(block: pa.Table, group: pa.Table) -> pa.Table:
        if not (block.num_rows and group.num_rows):
            return _RESULT_SCHEMA.empty_table()
        index = CollisionIndex(block, dimensions, hashing)
        results = (
            index.search(batch, k)
            for batch in group.combine_chunks().to_batches(_QUERIES)
        )
        return pa.concat_tables(results)

    block_vectors = vectors.where(col("block").between(block_ids[0], block_ids[-1]))
    cogrouped = replicate_and_group(block_vectors, "group", group_ids).cogroup(
        replicate_and_group(queries, "block", block_ids)
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where("vec_id IS NOT NULL AND exists(embedding, entry -> entry <> 0)")
        .where(is_finite(col("embedding")))
    )


def _unpack_vectors(
    batch: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, scaled vectors and norms. Power-of-two scaling is exact and prevents overflow."""
    vectors = as_matrix(batch["embedding"], dimensions)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return batch["vec_id"].to_numpy(), vectors, np.linalg.norm(vectors, axis=1)
