"""Test that models outperform baselines on held-out data and do not leak future data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from pledgelake import open_tables
from pledgelake.models.campaigns import forecast_final_total, predict_project_success
from pledgelake.models.project_types import suggest_project_type
from pledgelake.models.recommendations import recommend_projects
from pledgelake.models.refund_risk import predict_refund_requests
from pledgelake.models.segments import segment_backers
from pledgelake.sources.tables import Changes
from tests.support import to_multiset, read_rows, run_sql

SCORED_PROJECTS = """
    SELECT id, coalesce(sum(amount) FILTER (backing < created + 7), 0) AS early_total,
           coalesce(sum(amount), 0) AS total, total >= goal AS funded
    FROM projects LEFT JOIN backs USING (id)
    WHERE deadline - created >= 14 AND created >= '2025-01-01' AND deadline < '2025-06-01'
    GROUP BY id, goal"""
SCORED_PLEDGES = """
    SELECT b.email, id, coalesce(request - deadline BETWEEN 1 AND 90, false) AS requested
    FROM backs b JOIN projects USING (id) WHERE deadline BETWEEN '2025-01-01' AND '2025-02-28'
    QUALIFY sum(amount) OVER (PARTITION BY id) >= goal"""
CUTOFF = date(2025, 2, 1)


def area_under_curve(labels, scores) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def collect_predictions(df, column):
    pdf = df.toPandas()
    return pdf.set_index([name for name in ("email", "id") if name in pdf])[
        column
    ].sort_index()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_success_model_exceeds_auc_threshold(spark, sample, size):
    pdf = predict_project_success(spark, sample(size)).toPandas()
    assert area_under_curve(pdf.funded, pdf.probability) > 0.85


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_first_week_baseline(spark, sample, size):
    log_pdf = np.log1p(
        forecast_final_total(spark, sample(size)).toPandas().astype(float)
    )
    errors = log_pdf.sub(log_pdf.total, axis=0).abs().mean()
    assert errors.forecast < 0.7 * errors.early_total


def test_campaign_models_score_all_eligible_edge_case_projects(spark, awkward):
    expected = run_sql(awkward, SCORED_PROJECTS)
    success_df = predict_project_success(spark, awkward)
    assert to_multiset(success_df.drop("probability")) == to_multiset(
        expected.select(["id", "funded"])
    )
    assert all(0 <= row.probability <= 1 for row in success_df.collect())
    forecast_df = forecast_final_total(spark, awkward)
    assert to_multiset(forecast_df.drop("forecast")) == to_multiset(
        expected.drop_columns("funded")
    )
    assert all(
        float(row.early_total) <= row.forecast < np.inf for row in forecast_df.collect()
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [(predict_project_success, "probability"), (forecast_final_total, "forecast")],
)
def test_campaign_predictions_ignore_pledges_after_first_week(
    spark, sample, model, column
):
    tables = open_tables(spark, sample("sf0.01"))
    masked_backs_df = (
        tables.backs.join(tables.projects.select("id", "created"), "id")
        .where("created < '2025-01-01' OR backing < date_add(created, 7)")
        .drop("created")
    )
    masked_result_df = model(
        spark, tables.changed(Changes(replaced={"backs": masked_backs_df}))
    )
    assert np.allclose(
        collect_predictions(masked_result_df, column),
        collect_predictions(model(spark, tables), column),
    )


def test_refund_model_exceeds_auc_threshold(spark, sample):
    pdf = predict_refund_requests(spark, sample("sf0.1")).toPandas()
    assert area_under_curve(pdf.requested, pdf.probability) > 0.63


def test_refund_model_scores_all_eligible_edge_case_pledges(spark, awkward):
    result_df = predict_refund_requests(spark, awkward)
    assert to_multiset(result_df.drop("probability")) == to_multiset(
        run_sql(awkward, SCORED_PLEDGES)
    )
    assert all(0 <= row.probability <= 1 for row in result_df.collect())


def test_refund_predictions_ignore_data_after_deadline(spark, sample):
    tables = open_tables(spark, sample("sf0.01"))
    cutoff_sql = "DATE '2025-01-20'"
    masked_tables = {
        "backs": tables.backs.withColumn(
            "request", expr(f"if(request <= {cutoff_sql}, request, NULL)")
        ),
        "updates": tables.updates.where(f"CAST(posted AS date) <= {cutoff_sql}"),
    }
    closed_df = tables.projects.where(f"deadline <= {cutoff_sql}")
    full_predictions, masked_predictions = (
        collect_predictions(
            predict_refund_requests(spark, data).join(closed_df, "id", "semi"),
            "probability",
        )
        for data in (tables, tables.changed(Changes(replaced=masked_tables)))
    )
    assert len(full_predictions) > 50
    assert np.allclose(full_predictions, masked_predictions)


def evaluate_recommendations(spark, folder, cutoff):
    """Validate the recommendations and return their hit count and the random baseline."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for row in read_rows(folder, "backs"):
        (history if row["backing"] < cutoff else holdout)[row["email"]].add(row["id"])
    projects = read_rows(folder, "projects")
    active_ids = {
        row["id"] for row in projects if row["created"] < cutoff <= row["deadline"]
    }
    for row in sorted(recommend_projects(spark, folder, cutoff=cutoff).collect()):
        recommendations[row.email].append(row)
    eligible_backers = [
        email for email, backed_ids in history.items() if len(backed_ids) >= 3
    ]
    assert eligible_backers and set(recommendations) <= set(eligible_backers)
    hits = baseline_hits = 0
    for email in eligible_backers:
        candidates, rows = active_ids - history[email], recommendations[email]
        ids = {row.id for row in rows}
        scores = [row.score for row in rows]
        assert ids <= candidates and len(ids) == min(10, len(candidates))
        assert [row.position for row in rows] == list(range(1, len(ids) + 1))
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        hits += len(ids & holdout[email])
        baseline_hits += (
            len(ids) * len(candidates & holdout[email]) / max(1, len(candidates))
        )
    return hits, baseline_hits


def test_recommendations_outperform_random_baseline(spark, sample):
    hits, baseline_hits = evaluate_recommendations(spark, sample("sf0.1"), CUTOFF)
    assert hits > 4 * baseline_hits


@pytest.mark.parametrize("cutoff", [CUTOFF, date(2025, 5, 1)])
def test_recommendations_handle_edge_cases(spark, awkward, cutoff):
    evaluate_recommendations(spark, awkward, cutoff)


def evaluate_segments(spark, folder) -> float:
    """Check nearest-centroid assignment and return the fraction of unexplained variance."""
    pdf = segment_backers(spark, folder).toPandas()
    features = np.c_[
        np.log(pdf.pledges), np.log(pdf.total.astype(float)), pdf.idle_days
    ]
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-9
    )
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    return (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum() / (features**2).sum()
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, sample, size):
    assert evaluate_segments(spark, sample(size)) < 0.33


def test_segmentation_handles_edge_cases(spark, awkward):
    evaluate_segments(spark, awkward)


def test_five_distinct_feature_vectors_yield_five_segments(spark, make_site):
    amounts = [10] * 200 + [11, 12, 13, 10**9]
    backs = [
        (f"backer{i}", "print", 1, CUTOFF, None, amount)
        for i, amount in enumerate(amounts)
    ]
    assert evaluate_segments(spark, make_site(backs=backs)) == pytest.approx(
        0, abs=1e-9
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_type_classifier_outperforms_majority_class_baseline(spark, sample, size):
    rows = suggest_project_type(spark, sample(size)).collect()
    majority_count = max(Counter(row.ptype for row in rows).values())
    assert sum(
        row.suggested == row.ptype for row in rows
    ) - majority_count > 0.25 * len(rows)


def test_out_of_vocabulary_name_falls_back_to_majority_class(spark, make_site):
    train_date = date(2024, 1, 1)
    holdout_date = date(2025, 1, 1)
    examples = [
        (train_date, "Maps", "River atlas"),
        (train_date, "Maps", ""),
        (train_date, "Kites", "Über kite"),
    ]
    examples += [
        (holdout_date, "Tents", name)
        for name in ("", "?!", "unheard of", "ÜBER, KITE!")
    ]
    projects = [
        (pid, "maker", ptype, day, name, day, 1)
        for pid, (day, ptype, name) in enumerate(examples)
    ]
    rows = sorted(suggest_project_type(spark, make_site(projects=projects)).collect())
    assert [row.suggested for row in rows] == ["Maps", "Maps", "Maps", "Kites"]
