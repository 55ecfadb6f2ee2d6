"""Fit a generalised linear model on a DataFrame's training rows and score the remaining rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pledgelake.operators.lineage import materialize_with_metrics

log = logging.getLogger(__name__)


def fit_and_predict(
    examples: DataFrame,
    output_cols: Sequence[str],
    label: str,
    features: Sequence[str],
    family: str,
) -> DataFrame:
    """Fit a model on the rows where `training` is true, and predict `label` for the rest.

    Returns their `output_cols` and the `prediction`. The label and the features are non-null SQL
    expressions. `family` is "binomial" for a probability or "gaussian" for a continuous value.
    The solver aggregates one small matrix per iteration and needs only a few iterations. If the
    label is constant, the prediction is its mean; if there are no training rows, it is 0.
    """
    examples, label_stats = materialize_with_metrics(
        examples.selectExpr(
            *output_cols,
            "training",
            f"double({label}) AS label",
            f"array({', '.join(f'double({feature})' for feature in features)}) AS inputs",
        ),
        rows="count_if(training)",
        mean="coalesce(avg(if(training, label, NULL)), 0)",
        variance="coalesce(var_pop(if(training, label, NULL)), 0)",
    )
    if not label_stats["variance"]:
        constant = lit(label_stats["mean"]).alias("prediction")
        return examples.where("NOT training").select(*output_cols, constant)
    vectors = examples.withColumn("features", array_to_vector("inputs"))
    # Weight the penalty as one example, so it stabilises small samples and vanishes on large ones.
    glm = GeneralizedLinearRegression(
        family=family, regParam=1 / label_stats["rows"], tol=1e-3
    )
    model = glm.fit(vectors.where("training"))
    if model.summary.numIterations >= glm.getMaxIter():
        log.warning(
            "the fit of %s stopped at its limit of %d passes", label, glm.getMaxIter()
        )
    return model.transform(vectors.where("NOT training")).select(
        *output_cols, "prediction"
    )
