"""PCA whitening of embeddings: centre, project onto the principal axes and scale to unit variance.

Spark aggregates the mean and covariance over all vectors. Only the covariance, whose size depends
on the number of dimensions, is collected to the driver; `feast` computes its leading eigenpairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from pledgelake.llm.feast import compute_leading_eigenpairs
from pledgelake.llm.vectors import as_matrix, as_vectors, is_finite

# A covariance matrix with this many dimensions takes 128 MB.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """Vector count, mean and population covariance (divisor `n`)."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening transform fitted on `n` vectors, with one `components` row per variance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, spark: SparkSession, vector: Column) -> Column:
        """Return the whitened vector, or null if the input is null or has a non-finite element.

        Short vectors are zero-padded, and elements beyond the fitted dimensions are ignored.
        """
        dimensions = len(self.mean)
        scaled_components = self.components.T / np.sqrt(self.variances)
        model_bc = spark.sparkContext.broadcast((self.mean, scaled_components))

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection = model_bc.value
            return as_vectors((as_matrix(vectors, dimensions) - mean) @ projection)

        is_valid = is_finite(vector)
        return when(is_valid, whiten(when(is_valid, F.slice(vector, 1, dimensions))))

    def identity_error(self, df: DataFrame, vector: Column) -> float:
        """Return the maximum absolute difference between the whitened covariance and identity."""
        whitened = df.select(self.apply(df.sparkSession, vector).alias("whitened"))
        covariance = compute_moments(whitened, col("whitened")).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def fit_whitening(
    df: DataFrame, vector: Column, components: int | None = None
) -> WhiteningModel:
    """Fit the leading `components` principal components on all rows, or every component if None.

    Vectors that are null or contain null, NaN or infinity are skipped. Short vectors are
    zero-padded, and duplicates are kept. Zero-variance directions can't be scaled and are dropped,
    so the model has no components if the input is empty or all its vectors are equal.
    """
    if components is not None and components < 1:
        raise ValueError(f"components must be positive, got {components}")
    n, mean, covariance = compute_moments(df, vector)
    variances, axes = compute_leading_eigenpairs(
        df.sparkSession, covariance, components or len(mean)
    )
    return WhiteningModel(n, mean, axes, variances, float(np.trace(covariance)))


def compute_moments(df: DataFrame, vector: Column) -> Moments:
    """Compute the moments of the finite vectors in two passes, centring before multiplying.

    Raises ValueError if the vectors have more than `MAX_DIMENSIONS` dimensions.
    """
    vectors = df.select(vector.alias("vector")).where(is_finite(col("vector")))
    # Prepend 1 to each vector so that the first sum is the row count.
    sums = (
        vectors.selectExpr("posexplode(array(1D) || CAST(vector AS array<double>))")
        .where(f"pos <= {MAX_DIMENSIONS + 1}")
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    n, *totals = [total for _, total in sorted(sums)] or [0]
    if len(totals) > MAX_DIMENSIONS:
        raise ValueError(f"vectors have more than {MAX_DIMENSIONS} dimensions")
    if not totals:
        return Moments(int(n), np.empty(0), np.empty((0, 0)))
    mean = np.array(totals) / n
    return Moments(int(n), mean, _compute_scatter_matrix(vectors, mean) / n)


def _compute_scatter_matrix(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the centred vectors' outer products. Each task emits one partial matrix, row by row."""
    dimensions = len(mean)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = as_matrix(batch["vector"], dimensions) - mean
            scatter += centred.T @ centred
        yield pa.record_batch(
            {"row": np.arange(dimensions), "sums": as_vectors(scatter)}
        )

    lower_triangle = (
        vectors.mapInArrow(sum_outer_products, "row long, sums array<double>")
        .selectExpr("row", "posexplode(sums) AS (place, part)")
        .where("place <= row")
        .groupBy("row", "place")
        .agg(F.sum("part"))
        .toArrow()
    )
    rows, cols, sums = (column.to_numpy() for column in lower_triangle.columns)
    scatter = np.zeros((dimensions, dimensions))
    scatter[rows, cols] = scatter[cols, rows] = sums
    return scatter
