"""Shared helpers for embedding operators: vector validation and Arrow/NumPy conversion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinity. Never returns null."""
    return forall(vector, lambda x: F.abs(x) < math.inf).eqNullSafe(True)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padding short or null vectors."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
