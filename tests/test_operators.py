"""Test the generic operators against pure Python reference results and under data skew."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from pledgelake.functions.money import ratio_sort_key
from pledgelake.operators.audiences import meetings
from pledgelake.operators.components import connected_components, resolve_chains
from pledgelake.operators.joins import lookup
from pledgelake.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_row_number,
)
from tests.support import CENT, get_query_plan


def test_lookup_uses_skew_join_between_aggregations(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS v"
    )
    totals_df = df.groupBy("key").agg(F.sum("v").alias("total"))
    result_df = (
        lookup(df, totals_df, "key").groupBy("key").agg(F.max(col("v") - col("total")))
    )
    assert len(result_df.collect()) == 60_001
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize("cuts", [None, [], [-3.0, 10.0, 11.0, 400.0]])
def test_running_aggregates_match_python_reference(spark, cuts):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "cold", None]),
            position,
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for position in [*rng.sample(range(-20, 500), 300), 2**62, 2**62 + 1]
    ]
    aggregates = {
        "before": RunningAggregate("sum", "v"),
        "ahead": RunningAggregate("min", "v", later=True),
    }
    df = spark.createDataFrame(rows, "key string, place long, v long")
    result = with_running_aggregates(df, ["key"], ["place"], aggregates, cuts).collect()
    assert len(result) == len(rows)
    for row in result:
        non_null = [
            (position, v)
            for key, position, v in rows
            if key == row.key and v is not None
        ]
        preceding = [v for position, v in non_null if position < row.place]
        assert row.before == (sum(preceding) if preceding else None)
        assert row.ahead == min(
            (v for position, v in non_null if position > row.place), default=None
        )


def test_row_numbers_have_no_gaps_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 5000, 1, 4).selectExpr("hash(id) % 7 AS coarse", "id")
    numbered_rows = with_row_number(df, [desc("coarse"), col("id")], "place").collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.coarse, row.id))
    assert [row.place for row in sorted_rows] == list(range(1, 5001))


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    groups = [range(600), range(1000, 1400), range(2000, 2030), range(3000, 3002)]
    edges = [
        *itertools.pairwise(groups[0]),
        *((1000, leaf) for leaf in groups[1]),
        *itertools.pairwise([*groups[2], 2000]),
        (3001, 3000),
        (3000, 3001),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, ["a", "b"])
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(group) for group in groups
    ]


def test_merging_chains_resolve_to_same_terminal_node(spark):
    successors = {link: link + 1 for link in range(300)} | {
        300: None,
        500: 150,
        600: None,
    }
    rows = [
        (link, next_link, f"value {link}") for link, next_link in successors.items()
    ]
    links_df = spark.createDataFrame(rows, "link long, next long, value string")
    resolved = {
        row.link: (row.value, row.hops) for row in resolve_chains(links_df).collect()
    }
    expected = {link: ("value 300", 301 - link) for link in range(301)}
    assert resolved == expected | {500: ("value 300", 152), 600: ("value 600", 1)}


def test_tiled_bucket_join_yields_each_pair_once(spark):
    rows = [*((0, number) for number in range(600)), (1, 5), (1, 6), (1, 700), (2, 800)]
    left_df, right_df = (spark.createDataFrame(rows, ["bucket", side]) for side in "ab")
    pairs_df = meetings(left_df, right_df, "bucket").where("a < b")
    assert pairs_df.distinct().count() == pairs_df.count() == 600 * 599 // 2 + 3


def test_ratio_sort_key_orders_ratios_beyond_double_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    rows = [
        (max_amount - CENT * step, max_amount - CENT * (step + 1)) for step in range(5)
    ]
    rows += [
        (max_amount * 10**9, CENT),
        (CENT, max_amount),
        (Decimal(1), Decimal(3)),
        (max_amount + CENT, max_amount - 1),
    ]
    df = spark.createDataFrame(rows, "total decimal(28,2), goal decimal(18,2)")
    sorted_rows = df.orderBy(expr(ratio_sort_key("total", "goal"))).collect()
    assert sorted_rows == sorted(
        rows, key=lambda row: Fraction(row[0]) / Fraction(row[1])
    )
