"""Range partitioning into shards of nearly equal size, using sampled splitters.

Keys are sampled with probability proportional to their size. Quantiles of the sample split the
keys into ranges, whose exact sizes are then computed. A range that contains a shard boundary is
oversized if snapping the boundary to one of its edges could exceed the tolerance; such a range is
resampled and split again. Shard balance therefore doesn't depend on the quality of the sample.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from pledgelake.llm.corpus import uniform
from pledgelake.operators.lineage import materialize, materialize_with_metrics
from pledgelake.operators.ordered import with_row_number

# Bounds the data that is collected or broadcast, which is a few rows per shard.
MAX_SHARDS = 100_000

# Number of subranges per shard boundary in an oversized range, and number of samples per subrange.
_PARTS, _SAMPLES = 8, 8

# A (key, tie-breaker) pair. The tie-breaker is 0 unless the key's rows exceed one shard.
Position = tuple[int | str | None, int]


class _Range(NamedTuple):
    """Size and row count of positions `first` to `last`, plus totals for all preceding ranges."""

    number: int
    first: Position
    last: Position
    size: int
    rows: int
    size_before: int
    rows_before: int

    def shard_starts(self, num_shards: int, total_size: int) -> range:
        """Return the shards, excluding shard 0, whose ideal start offset falls in this range."""
        low, high = (
            -(-(self.size_before + offset) * num_shards // total_size)
            for offset in (0, self.size)
        )
        return range(max(low, 1), high)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column,
    identity: Column,
    size: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (row number within the shard, in key order).

    `key` must be an integer or a string, and nulls sort first. A `size` that is null or below 1
    counts as 1. Rows with the same key go to the same shard unless their total size exceeds the
    mean shard size, in which case they are split by a hash of `identity`. Rows with the same key
    and identity always stay together.

    A shard's size deviates from the mean by at most `tolerance` times the mean or the size of the
    largest unsplittable group, whichever is greater. Low-cardinality keys can leave some shards
    empty, and empty input returns no rows. Only splitters and per-range aggregates are collected.
    """
    if not 1 <= num_shards <= MAX_SHARDS or tolerance < 0:
        raise ValueError(f"need 1 to {MAX_SHARDS} shards and a tolerance of at least 0")
    records = df.select(
        struct("*").alias("record"),
        struct(key.alias("key")).alias("keyed"),
        shiftrightunsigned(xxhash64(identity), 2).alias("lot"),
        greatest(size.cast("long"), lit(1)).alias("size"),
    )
    sizes_df, metrics = materialize_with_metrics(
        records.drop("record"), total="coalesce(sum(size), 1)"
    )
    total_size = metrics["total"]
    size_sum = F.sum("size").alias("size")
    # Fewer than `num_shards` keys can exceed the mean shard size.
    skewed_keys = materialize(
        sizes_df.groupBy("keyed")
        .agg(size_sum)
        .where(f"size > {total_size // num_shards}")
    )

    def with_position(keyed_df: DataFrame) -> DataFrame:
        skew_flags = broadcast(skewed_keys.selectExpr("keyed", "true AS oversize"))
        position = expr("struct(keyed.key AS key, if(oversize, lot, 0L) AS tie)")
        return keyed_df.join(skew_flags, "keyed", "left").withColumn(
            "position", position
        )

    position_stats = (
        with_position(sizes_df)
        .groupBy("position")
        .agg(size_sum, expr("count(*) AS rows"))
    )
    boundaries = _compute_shard_boundaries(
        _refine_boundary_ranges(
            materialize(position_stats), num_shards, total_size, tolerance
        ),
        num_shards,
        total_size,
    )

    sort_cols = ["position", "lot"]
    numbered_df = with_row_number(
        with_position(records).select("record", *sort_cols), sort_cols, "number"
    )
    sharded_df = numbered_df.withColumn(
        "shard", _range_index(numbered_df, [start for start, _ in boundaries])
    )
    row_offset = get(
        _array_literal([0, *(offset for _, offset in boundaries)], LongType()), "shard"
    )
    output_record = col("record").withField("shard", col("shard"))
    output_record = output_record.withField("slot", col("number") - 1 - row_offset)
    return sharded_df.select(output_record.alias("record")).select("record.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` as `shard=N` partitions, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def _refine_boundary_ranges(
    position_stats: DataFrame, num_shards: int, total_size: int, tolerance: float
) -> list[_Range]:
    """Split ranges containing shard boundaries until each is within tolerance or one position."""
    splitters: set[Position] = set()
    for iteration in itertools.count():
        ranged_df = position_stats.withColumn(
            "range",
            _range_index(position_stats, sorted(splitters, key=_position_sort_key)),
        )
        boundary_ranges = [
            r
            for r in _collect_range_stats(ranged_df)
            if r.shard_starts(num_shards, total_size)
        ]
        steps = {
            r.number: r.size
            / len(r.shard_starts(num_shards, total_size))
            / _PARTS
            / _SAMPLES
            for r in boundary_ranges
            if r.size * num_shards > tolerance * total_size and r.first != r.last
        }
        if not steps:
            return boundary_ranges
        # Splitting before a range's last position guarantees progress even if the sample is empty.
        edges = ((r.first, r.last, _next_position(r.last)) for r in boundary_ranges)
        splitters = _sample_splitters(ranged_df, steps, iteration).union(*edges)


def _collect_range_stats(ranged_df: DataFrame) -> Iterable[_Range]:
    aggregates = F.min("position"), F.max("position"), F.sum("size"), F.sum("rows")
    size_before = rows_before = 0
    for range_id, first, last, size, row_count in sorted(
        ranged_df.groupBy("range").agg(*aggregates).collect()
    ):
        yield _Range(
            range_id,
            tuple(first),
            tuple(last),
            size,
            row_count,
            size_before,
            rows_before,
        )
        size_before = size_before + size
        rows_before = rows_before + row_count


def _sample_splitters(
    ranged_df: DataFrame, steps: dict[int, float], seed: int
) -> set[Position]:
    """Return splitters at the quantiles of a weighted sample of each range in `steps`.

    About one position is sampled per step. A quantile may land on a skewed position, so a splitter
    is placed on both sides of it.
    """
    steps_df = ranged_df.sparkSession.createDataFrame(
        list(steps.items()), "range int, step double"
    )
    subrange_size_sql = f"(step * {_SAMPLES})"
    quantiles = (
        ranged_df.join(broadcast(steps_df), "range")
        .where(uniform("position", lit(seed)) * col("step") < col("size"))
        .withColumn("weight", greatest("size", "step"))
        .selectExpr(
            "*", "sum(weight) OVER (PARTITION BY range ORDER BY position) AS so_far"
        )
        .where(
            f"floor(so_far / {subrange_size_sql}) > floor((so_far - weight) / {subrange_size_sql})"
        )
        .select("position.*")
    )
    return {
        splitter
        for row in quantiles.collect()
        for splitter in (tuple(row), _next_position(row))
    }


def _compute_shard_boundaries(
    boundary_ranges: Sequence[_Range], num_shards: int, total_size: int
) -> list[tuple[Position, int]]:
    """Return (start, row offset) for each shard but the first, snapped to the nearer range edge."""
    return [
        (
            (r.first, r.rows_before)
            if 2 * shard * total_size <= (2 * r.size_before + r.size) * num_shards
            else (_next_position(r.last), r.rows_before + r.rows)
        )
        for r in boundary_ranges
        for shard in r.shard_starts(num_shards, total_size)
    ]


def _next_position(position: Position) -> Position:
    return position[0], position[1] + 1


def _position_sort_key(position: Position) -> tuple:
    return position[0] is not None, *position


def _range_index(df: DataFrame, splitters: Sequence[Position]) -> Column:
    """Count the sorted splitters at or before each row's `position`, using binary search."""
    splitter_structs = [
        {"key": key, "tie": tie_breaker} for key, tie_breaker in splitters
    ]
    splitter_array = _array_literal(splitter_structs, df.schema["position"].dataType)
    steps = lit([1 << bit for bit in reversed(range(len(splitters).bit_length() or 1))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(splitter_array, index + step - 1) <= col("position")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array column that is sent to Spark as a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))
