"""Backer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from pledgelake.functions.conditions import sql_date
from pledgelake.operators.lineage import materialize_with_metrics
from pledgelake.policy import DEFAULT_TODAY
from pledgelake.sources.tables import Data, open_tables

log = logging.getLogger(__name__)

_RFM_FEATURES = {
    "frequency": "ln(pledges)",
    "value": "ln(total)",
    "recency": "idle_days",
}


def segment_backers(
    spark: SparkSession,
    data: Data,
    *,
    today: date = DEFAULT_TODAY,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster backers who have pledged by `today` using k-means on standardised RFM features."""
    backers, stats = materialize_with_metrics(
        open_tables(spark, data)
        .backs.where(f"backing <= {sql_date(today)}")
        .groupBy("email")
        .agg(
            F.expr("count(*) AS pledges"),
            F.expr("sum(amount) AS total"),
            F.expr(f"datediff({sql_date(today)}, max(backing)) AS idle_days"),
        ),
        **{f"{name}_mean": f"avg({expr})" for name, expr in _RFM_FEATURES.items()},
        **{
            f"{name}_spread": f"stddev_pop({expr})"
            for name, expr in _RFM_FEATURES.items()
        },
    )
    scaled_features = [
        (F.expr(expr) - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name, expr in _RFM_FEATURES.items()
        if stats[f"{name}_spread"]
    ]
    if not scaled_features:
        return backers.selectExpr("*", "0 AS segment")
    vectors = backers.withColumn("features", array_to_vector(array(*scaled_features)))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        initSteps=5,
        tol=0.01,
        maxIter=100,
        predictionCol="segment",
    )
    model = kmeans.fit(vectors)
    if model.summary.numIter >= kmeans.getMaxIter():
        log.warning(
            "the segments may still be moving after %d iterations", kmeans.getMaxIter()
        )
    return model.transform(vectors).drop("features")
