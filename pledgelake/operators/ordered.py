"""Ranking and running aggregates that avoid sorting a whole table, or a hot key, in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from pledgelake.operators.joins import union_all
from pledgelake.operators.lineage import materialize

# The largest top-N that is merged in a single task from each partition's top rows.
MAX_MERGED_ROWS = 100_000

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
ROW_BITS = 33

# Keeps the quantile summary in `compute_quantile_boundaries` small on a very large cluster.
_MAX_SLICES = 4096

# Hot key threshold: a key with more rows than this is worth splitting across tasks.
CROWD = 20_000

# Boundaries for `with_running_aggregates` over monetary amounts, which are roughly log-uniform.
MONEY_BOUNDARIES = tuple(1.25**exponent for exponent in range(64))


def with_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add column `name` with consecutive, 1-based global row numbers in `order`.

    Rows are numbered within sorted range partitions, then offset by the sizes of the preceding
    partitions. Materializing fixes the range boundaries, which Spark picks by sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {1 << ROW_BITS} + 1 AS _place",
        )
    )
    # Collects only one row per shuffle partition, regardless of the input size.
    sizes = partitioned.groupBy("_range").count().collect()
    offsets, offset = {}, 0
    for index, size in sorted(sizes):
        offsets[index], offset = offset, offset + size
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.selectExpr(
        *df.columns, f"array({offsets_sql})[_range] + _place AS {name}"
    )


def rank_rows(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Return the top `n` rows in `order`, or all rows if `n` is None, with a 1-based `position`."""
    if n is not None and n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if n is not None and n <= MAX_MERGED_ROWS:
        top_rows = df.orderBy(*order).limit(n)
        return top_rows.withColumn(
            "position", row_number().over(Window.orderBy(*order))
        )
    numbered = with_row_number(df, order, "position")
    if n is not None:
        numbered = numbered.where(col("position") <= n)
    return numbered.withColumn("position", col("position").cast("int")).orderBy(
        "position"
    )


def top_per_group(df: DataFrame, keys: Sequence[str], order: str, n: int) -> DataFrame:
    """Return the top `n` rows of each group in the SQL `order`, with a 1-based `position`.

    Spark applies the limit in every map task before the shuffle, as long as `n` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`, so a large group isn't shuffled in full.
    """
    position = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return df.selectExpr("*", f"{position} AS position").where(f"position <= {n:d}")


class RunningAggregate(NamedTuple):
    """`sum`, `min` or `max` of a SQL value over a key's preceding rows (following, if `later`)."""

    function: str
    value: str
    later: bool = False


def compute_quantile_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles that split a numeric column evenly across shuffle partitions."""
    num_slices = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SLICES
    )
    probabilities = [i / num_slices for i in range(1, num_slices + 1)]
    return sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_slices)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    boundaries: Sequence[float] | None = None,
    crowded: str = "true",
) -> DataFrame:
    """Add running aggregates per key, without shuffling all of a key's rows to one task.

    The current row is excluded, and an aggregate is null where no other row contributes a value.
    `max` of a struct that starts with the order columns finds the latest preceding row, so this
    can also serve as an as-of join.

    Each key is range-partitioned into slices on the first `order` column, which must be numeric
    and non-null; pass `boundaries` to skip computing its quantiles. A window runs within each
    slice, and an extra row at the start of the slice carries the aggregate of preceding slices.

    Only hot keys, those matching the SQL condition `crowded`, are sliced, which avoids the extra
    rows for small keys. The condition must have the same value for all rows of a key.
    """
    boundaries = (
        compute_quantile_boundaries(df, order[0]) if boundaries is None else boundaries
    )
    sliced = df.selectExpr(
        "*",
        f"if({crowded}, {slice_index(order[0], boundaries)}, 0) AS _slice",
        *(f"{agg.value} AS _{name}" for name, agg in aggregates.items()),
    )

    def build_window_expr(
        name: str,
        partition_cols: Sequence[str],
        sort_prefix: Sequence[str],
        order_cols: Sequence[str],
    ) -> str:
        direction = "DESC" if aggregates[name].later else "ASC"
        sort_exprs = [*sort_prefix, *(f"{column} {direction}" for column in order_cols)]
        return (
            f"{aggregates[name].function}(_{name}) OVER (PARTITION BY {', '.join(partition_cols)}"
            f" ORDER BY {', '.join(sort_exprs)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    slice_keys = [*keys, "_slice"]
    prefix_aggregates = (
        sliced.where(crowded)
        .groupBy(*slice_keys)
        .agg(
            *(
                expr(f"{agg.function}(_{name}) AS _{name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            *slice_keys,
            "true AS _carried",
            *(
                f"{build_window_expr(name, keys, [], ['_slice'])} AS _{name}"
                for name in aggregates
            ),
        )
    )
    return (
        union_all([sliced, prefix_aggregates])
        .selectExpr(
            *df.columns,
            "_carried",
            *(
                f"{build_window_expr(name, slice_keys, ['_carried NULLS LAST'], order)} AS {name}"
                for name in aggregates
            ),
        )
        .where("_carried IS NULL")
        .drop("_carried")
    )


def slice_index(value: str, boundaries: Sequence[float]) -> str:
    """Return SQL that counts the sorted `boundaries` at or below `value`, using binary search."""
    if not boundaries:
        return "0"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    pivot = f"get(array({', '.join(f'{bound!r}D' for bound in boundaries)}), passed + step - 1)"
    return f"aggregate(array({steps}), 0, (passed, step) -> passed + if({pivot} <= {value}, step, 0))"
