"""Test that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

import pytest

from pledgelake.sketches.audiences import approx_active_backers, approx_audience_overlap
from pledgelake.sketches.distributions import (
    approx_heavy_hitters,
    approx_pledge_quantiles,
)
from pledgelake.sketches.twins import approx_twin_audiences
from tests.support import to_multiset, pledges, measure_row_metrics, run_sql

PLEDGES_WITH_TYPE_SQL = "(SELECT ptype, backs.* FROM backs JOIN projects USING (id))"
SIMILAR_PROJECTS_SQL = """
    WITH sized AS (SELECT email, id, count(*) OVER (PARTITION BY id) AS size FROM backs)
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.email = b.email AND a.id < b.id
    WHERE least(a.size, b.size) >= 5
    GROUP BY a.id, b.id, a.size, b.size HAVING jaccard >= 0.5"""


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample, awkward):
    return awkward if request.param == "awkward" else sample("sf0.1")


def index_by_pair(rows):
    return {row[:2]: row[2:] for row in to_multiset(rows)}


def test_active_backers(spark, folder):
    expected = index_by_pair(
        run_sql(
            folder,
            f"""SELECT ptype, day, count(*) AS pledges, count(DISTINCT email) AS backers
                FROM (SELECT *, backing + unnest(range(30))::INT AS day FROM {PLEDGES_WITH_TYPE_SQL})
                GROUP BY ptype, day HAVING max(backing) = day""",
        )
    )
    actual = index_by_pair(approx_active_backers(spark, folder))
    assert {key: row[0] for key, row in actual.items()} == {
        k: row[0] for k, row in expected.items()
    }
    for key, (_, backer_count) in expected.items():
        assert actual[key][1] == pytest.approx(backer_count, rel=0.05, abs=2)


def test_audience_overlap(spark, folder):
    grouped = run_sql(
        folder,
        f"SELECT ptype, list(email) AS emails FROM {PLEDGES_WITH_TYPE_SQL} GROUP BY ptype",
    )
    audiences = {row["ptype"]: set(row["emails"]) for row in grouped.to_pylist()}
    actual = index_by_pair(approx_audience_overlap(spark, folder))
    assert set(actual) == {(a, b) for a in audiences for b in audiences if a < b}
    for (a, b), (reach, shared) in actual.items():
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert (reach, shared) == pytest.approx(
            (union_size, intersection_size), abs=max(3, 0.04 * union_size)
        )
        assert 0 <= shared <= reach


def test_pledge_quantiles(spark, folder):
    grouped = run_sql(
        folder,
        f"SELECT ptype, list(amount) AS amounts FROM {PLEDGES_WITH_TYPE_SQL} GROUP BY ptype",
    )
    amounts = {row["ptype"]: row["amounts"] for row in grouped.to_pylist()}
    rows = approx_pledge_quantiles(spark, folder).collect()
    assert {row.ptype: row.pledges for row in rows} == {
        k: len(v) for k, v in amounts.items()
    }
    for row in rows:
        values, rank_tolerance = amounts[row.ptype], 0.001 * row.pledges + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= quantile * row.pledges + rank_tolerance
            )
            assert (
                sum(value <= estimate for value in values)
                >= quantile * row.pledges - rank_tolerance
            )


def test_heavy_hitters(spark, folder):
    expected_sql = """
        SELECT field, item, count(*) AS estimate,
               sum(count(*)) OVER (PARTITION BY field)::BIGINT AS field_rows
        FROM (UNPIVOT (SELECT pid::VARCHAR AS pid, email FROM submissions)
              ON pid, email INTO NAME field VALUE item)
        GROUP BY field, item QUALIFY estimate >= 0.002 * field_rows"""
    assert to_multiset(approx_heavy_hitters(spark, folder)) == to_multiset(
        run_sql(folder, expected_sql)
    )


def assert_similar_projects(spark, folder):
    expected = to_multiset(run_sql(folder, SIMILAR_PROJECTS_SQL))
    actual = to_multiset(approx_twin_audiences(spark, folder))
    assert expected
    assert actual == expected


def test_similar_projects_match_exact_jaccard(spark, folder):
    assert_similar_projects(spark, folder)


def test_similar_projects_with_duplicate_audiences_and_hot_backer_key(spark, make_site):
    overlapping_edges = [
        (backer, pid) for pid in range(40) for backer in range(8 if pid % 2 else 10)
    ]
    disjoint_edges = [
        (pid * 10 + offset, pid) for pid in range(100, 700) for offset in range(4)
    ]
    hot_key_edges = [(-1, pid) for pid in range(700)]
    assert_similar_projects(
        spark,
        make_site(backs=pledges(overlapping_edges + disjoint_edges + hot_key_edges)),
    )


def test_similar_projects_sharing_only_bots(spark, make_site):
    bot_edges = [(-bot, pid) for bot in range(1, 5) for pid in range(300)]
    human_edges = [
        (pid * 100 + offset, pid)
        for pid in range(300)
        for offset in range(1 if pid < 30 else 20)
    ]
    assert_similar_projects(spark, make_site(backs=pledges(bot_edges + human_edges)))


def test_similar_projects_sharing_mostly_high_degree_backers(spark, make_site):
    edges = []
    for pair in range(100):
        first_backer, extra_project_count = 100 * pair, 130 if pair % 2 else 100
        edges += [(first_backer + offset, 2 * pair) for offset in range(20)]
        edges += [(first_backer + offset, 2 * pair + 1) for offset in range(10)]
        for backer in range(first_backer, first_backer + 9):
            edges += [
                (backer, 1000 * (backer + 1) + i) for i in range(extra_project_count)
            ]
    result_df = approx_twin_audiences(spark, make_site(backs=pledges(edges)))
    assert sorted(result_df.collect()) == [
        (2 * pair, 2 * pair + 1, 10, 0.5) for pair in range(100)
    ]


def test_similarity_verification_avoids_shuffling_row_per_pair_and_backer(
    spark, make_site, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = [
        (backer, pid) for pid in range(60) for backer in range(100) if backer != pid
    ]
    folder = make_site(backs=pledges(edges))
    assert measure_row_metrics(spark, lambda: assert_similar_projects(spark, folder))[
        "shuffled"
    ] < 15 * len(edges)


def test_similar_projects_above_and_below_list_size_limit(
    spark, make_site, monkeypatch
):
    monkeypatch.setattr("pledgelake.sketches.twins.CROWD", 12)
    edges = [(backer, pid) for pid in range(5, 30) for backer in range(pid % 3, pid)]
    assert_similar_projects(spark, make_site(backs=pledges(edges)))
