"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same fractional expected number of copies. Rounding each one
independently would miss the source's target by the square root of its size. Instead, pairs of
documents exchange fractional mass, measured in words, until one has an integer count. This
preserves each document's expectation and keeps the source's total within one document of its
target.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    expr,
    getbit,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pledgelake.llm.corpus import replicate_rows, row_key, uniform
from pledgelake.operators.joins import lookup, union_all
from pledgelake.operators.lineage import materialize, materialize_with_metrics
from pledgelake.operators.ordered import with_row_number

# Children per node in the reduction tree. Their rounding results must fit in a 64-bit mask.
_FAN_IN = 64

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` either maps sources to weights (missing sources get 0) or is a sequence cycled over
    the sources in code point order, nulls last. The total budget is `volume` times the corpus word
    count. Each source is capped at `max_copies` times its own word count, and any excess is
    redistributed to the other sources.
    """

    weights: Weights
    volume: float = 1.0
    max_copies: int = 4
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `row_key`, `source`, `size`, `source_size`, `target` and `copies` for each row.

    Sizes are word counts, split on ASCII whitespace. Null texts and texts with no words get zero
    copies. A null source is treated as a separate source. Rows with a null or duplicate `doc_id`
    are rounded like any other row. The plan depends on the rows and the seed, but not on
    partitioning. Empty input produces an empty plan.
    """
    size = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            _mix_row_key().alias("row_key"),
            struct("source").alias("group"),
            size.alias("size"),
        )
    )
    sources = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("group_rows")
    )
    targets = _compute_targets(
        materialize(_with_source_weights(sources, config.weights)), config
    )
    expected_copies = lookup(doc_sizes, targets, "group").withColumn(
        "expected", expr("if(size = 0, 0, target / source_size)")
    )
    return pivotal_round(expected_copies, config.seed).select(
        "row_key", "group.source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate the rows of `docs` according to `plan_mix`, keeping all columns.

    Rows with the same `doc_id`, `text` and `source` are all represented by one of those rows.
    Empty input produces empty output.
    """
    return replicate_rows(
        docs, _mix_row_key(), plan_mix(docs, config).select("row_key", "copies")
    )


def pivotal_round(df: DataFrame, seed: int = 0) -> DataFrame:
    """Round `expected` up or down into `copies`, preserving each `group`'s `size`-weighted sum.

    `row_key` seeds a row's random draws and `group_rows` is the row count of its group. Each tree
    node rounds all but one of its rows and passes the remaining fraction to the next level. The
    fraction left at the root is rounded randomly. Regardless of group size, no task sorts more than
    a few thousand of a group's rows together. An existing `copies` column is overwritten.
    """
    pending_df = df.drop("copies").selectExpr(
        "struct(*) AS row", "floor(expected) AS copies", "expected % 1 * size AS mass"
    )
    rounded_dfs = []
    for level in itertools.count():
        level_df, metrics = materialize_with_metrics(
            _round_level(pending_df, level, seed), open="count(mass)"
        )
        rounded_dfs.append(level_df.where("mass IS NULL"))
        if not metrics["open"]:
            return union_all(rounded_dfs).select("row.*", "copies")
        pending_df = level_df.where("mass IS NOT NULL")


def _round_level(df: DataFrame, level: int, seed: int) -> DataFrame:
    row_hash = xxhash64(lit(seed), lit(level), "row.row_key")
    num_branches = ceil(col("row.group_rows") / float(_FAN_IN ** (level + 2)))
    branch_window = Window.partitionBy("group", "branch")
    nodes = (
        df.withColumns(
            {
                "group": col("row.group"),
                "lot": row_hash,
                "branch": pmod(row_hash, num_branches),
            }
        )
        .withColumn(
            "place", row_number().over(branch_window.orderBy("lot", "row", "mass")) - 1
        )
        .withColumn(
            "root", (num_branches == 1) & (count("*").over(branch_window) <= _FAN_IN)
        )
        .withColumn("coin", uniform("lot", "place"))
        .groupBy("group", "branch", "root", expr(f"place DIV {_FAN_IN}"))
        .agg(
            expr(
                "sort_array(collect_list(struct(place, coin, mass, copies, row))) AS members"
            )
        )
    )
    members = col("members")
    tail_indices = F.filter(
        transform(members, lambda _, index: index), lambda index: index > 0
    )
    initial_state = _state(lit(0), members[0]["mass"], lit(0).cast("long"))
    final_state = col("end")

    def round_member(member: Column, index: Column) -> Column:
        is_pivot = index == final_state["holder"]
        rounds_up = (
            uniform(member["coin"]) * member["row"]["size"] < final_state["mass"]
        )
        increment = getbit(final_state["filled"], index) + (
            is_pivot & col("root") & rounds_up
        ).cast("int")
        return struct(
            member["row"].alias("row"),
            (member["copies"] + increment).alias("copies"),
            when(is_pivot & ~col("root"), final_state["mass"]).alias("mass"),
        )

    reduction = aggregate(
        tail_indices,
        initial_state,
        lambda state, index: _pivotal_step(members, state, index),
    )
    return nodes.withColumn("end", reduction).select(
        inline(transform(members, round_member))
    )


def _pivotal_step(members: Column, state: Column, candidate: Column) -> Column:
    """Pool two rows' fractional mass and allocate it to a randomly selected one of them first.

    The selection probability preserves the expectation of both rows.
    """

    def size_at(index: Column) -> Column:
        return members[index]["row"]["size"]

    pivot = state["holder"]
    total_mass = state["mass"] + members[candidate]["mass"]
    min_mass = greatest(total_mass - size_at(candidate), lit(0))
    max_mass = least(total_mass, size_at(pivot))
    is_pivot_selected = (
        members[candidate]["coin"] * (max_mass - min_mass) < state["mass"] - min_mass
    )
    selected = when(is_pivot_selected, pivot).otherwise(candidate)
    unselected = pivot + candidate - selected
    filled_mask = state["filled"].bitwiseOR(
        call_function("shiftleft", lit(1).cast("long"), selected)
    )
    return (
        when(members[candidate]["mass"] == 0, state)
        .when(
            total_mass >= size_at(selected),
            _state(unselected, total_mass - size_at(selected), filled_mask),
        )
        .otherwise(_state(selected, total_mass, state["filled"]))
    )


def _state(pivot: Column, mass: Column, filled_mask: Column) -> Column:
    return struct(
        pivot.alias("holder"), mass.alias("mass"), filled_mask.alias("filled")
    )


def _mix_row_key() -> Column:
    return row_key(coalesce("text", lit("")), isnull("text"), "source")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        schema = "group struct<source: string>, weight double"
        weights_df = sources.sparkSession.createDataFrame(weight_rows, schema)
        return sources.join(broadcast(weights_df), "group", "left").fillna(
            {"weight": 0.0}
        )
    numbered = with_row_number(sources, [col("group.source").asc_nulls_last()], "place")
    weight_index = ((col("place") - 1) % len(values)).cast("int")
    return numbered.withColumn(
        "weight", lit(list(map(float, values)))[weight_index]
    ).drop("place")


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.volume - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        required_per_weight = sources.select(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if required_per_weight is None or required_per_weight <= words_per_weight:
            target = least(cap, col("weight") * words_per_weight)
            return sources.withColumn("target", target).drop("weight")
        words_per_weight = required_per_weight
