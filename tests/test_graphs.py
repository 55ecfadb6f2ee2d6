"""Test graph jobs against brute-force references, including topologies not in the sample data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from unittest import mock

import numpy as np
import pytest

from pledgelake.graphs import co_backing
from pledgelake.graphs.co_backing import co_backed_projects
from pledgelake.graphs.influence import committed_core, creator_influence
from tests.support import assert_same, pledges, read_rows, run_reference_sql


def reference_pagerank(data_dir):
    creators = {row["id"]: row["email"] for row in read_rows(data_dir, "projects")}
    weights = Counter()
    for row in read_rows(data_dir, "backs"):
        if creators.get(row["id"], row["email"]) != row["email"]:
            weights[row["email"], creators[row["id"]]] += float(row["amount"])
    node_index = {
        email: i for i, email in enumerate({node for edge in weights for node in edge})
    }
    n = len(node_index)
    adjacency = np.zeros((n, n))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    in_degrees = (adjacency > 0).sum(axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15)
    )
    return {email: (scores[i], in_degrees[i]) for email, i in node_index.items()}


def assert_pagerank(spark, data_dir):
    expected = reference_pagerank(data_dir)
    rows = creator_influence(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.score, row.supporters) == pytest.approx(
            expected[row.email], rel=1e-8
        )


def test_pagerank_on_sample_data(spark, sample):
    assert_pagerank(spark, sample("sf0.001"))


def test_pagerank_on_edge_case_data(spark, awkward):
    assert_pagerank(spark, awkward)


def test_pagerank_on_cyclic_graph(spark, make_site):
    day = date(2025, 1, 1)
    projects = [(pid, f"backer{pid}", "Maps", day, "Atlas", day, 1) for pid in (1, 2)]
    assert_pagerank(
        spark, make_site(projects=projects, backs=pledges([(1, 2), (2, 1), (3, 1)]))
    )


@pytest.mark.parametrize("max_basket", [0, 14])
def test_co_backed_projects_are_independent_of_max_basket(spark, awkward, max_basket):
    result_df = co_backed_projects(spark, awkward, max_basket=max_basket)
    assert_same(result_df, run_reference_sql("co_backed_projects", awkward))


def test_finds_projects_co_backed_only_by_bots(spark, make_site):
    rng = random.Random(8)
    bot_edges = [
        (bot, pid) for bot in range(5) for pid in range(400) if rng.random() < 0.8
    ]
    user_edges = [(rng.randrange(10, 300), rng.randrange(400)) for _ in range(900)]
    data_dir = make_site(backs=pledges(bot_edges + user_edges))
    assert_same(
        co_backed_projects(spark, data_dir),
        run_reference_sql("co_backed_projects", data_dir),
    )


def test_bots_among_regular_backers_do_not_cause_quadratic_pair_growth(
    spark, make_site
):
    def count_candidate_pairs(num_projects):
        rng = random.Random(3)
        bot_edges = [
            (~bot, pid)
            for bot in range(30)
            for pid in range(num_projects)
            if rng.random() < 0.5
        ]
        user_edges = [
            (pid // 8 * 100 + i, pid) for pid in range(num_projects) for i in range(30)
        ]
        data_dir = make_site(backs=pledges(bot_edges + user_edges))
        with mock.patch.object(
            co_backing, "count_shared", wraps=co_backing.count_shared
        ) as spy:
            result_df = co_backed_projects(spark, data_dir)
        assert_same(result_df, run_reference_sql("co_backed_projects", data_dir))
        return sum(call.args[0].count() for call in spy.call_args_list)

    assert count_candidate_pairs(800) < 2.5 * count_candidate_pairs(400)


def test_bot_only_candidate_pairs_are_bounded_by_cluster_size(spark, make_site):
    rng, pids = random.Random(7), range(600)
    global_edges = [
        (~bot, pid) for bot in range(10) for pid in pids if rng.random() < 0.7
    ]
    cluster_edges = [(pid // 12 * 100 + bot, pid) for bot in range(20) for pid in pids]
    data_dir = make_site(
        backs=pledges(
            global_edges + rng.sample(cluster_edges, len(cluster_edges) * 9 // 10)
        )
    )
    with mock.patch.object(co_backing, "meetings", wraps=co_backing.meetings) as spy:
        result_df = co_backed_projects(spark, data_dir, max_basket=0)
    assert_same(result_df, run_reference_sql("co_backed_projects", data_dir))
    candidate_pairs_df = (
        co_backing.meetings(*spy.call_args.args).select("a", "b").distinct()
    )
    assert candidate_pairs_df.count() <= 12 * len(pids)


def test_k_core_iteratively_prunes_low_degree_nodes(spark, make_site):
    core_edges = [(backer, pid) for backer in range(5) for pid in range(5)]
    chain_edges = [
        (backer, backer + offset) for backer in range(10, 22) for offset in range(5)
    ]
    data_dir = make_site(backs=pledges([*core_edges, *chain_edges, (10, 0), (0, 10)]))
    assert sorted(map(tuple, committed_core(spark, data_dir).collect())) == [
        (pid, 5, 5, 6 if pid == 0 else 5) for pid in range(5)
    ]
