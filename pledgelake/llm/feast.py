"""Leading eigenpairs of a covariance matrix via FEAST contour integration (Polizzi, 2009).

The integral of (zI - V)^-1 around a circle is the projector onto the eigenvectors whose eigenvalues
lie inside it. Quadrature reduces that to a few complex shifted solves, and Rayleigh-Ritz extracts
the eigenpairs from the projected subspace. Inertia counts give the number of eigenvalues in each
interval up front, so an interval converges only when all are found. Intervals are independent, and
each is solved in its own Spark task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pledgelake.llm.vectors import as_matrix, as_vectors

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error.
NOISE_FLOOR = 1e-12

# Quadrature nodes on the upper half of the contour. The lower half follows by conjugate symmetry.
_QUADRATURE_NODES = 16

# Beyond this many radii from the contour's centre, one projection damps an eigenvector by 1000x.
_NEARBY_RADIUS_FACTOR = 1.25

# Step of the geometric grid of interval endpoints, and the maximum high/low ratio of an interval.
_GRID_STEP, _WIDEST = 1.01, 1.25

_MAX_PROJECTIONS = 30
_EPSILON = np.finfo(float).eps


class Interval(NamedTuple):
    """A search interval with `count` eigenvalues inside it and `nearby` inside or close to it."""

    low: float
    high: float
    count: int
    nearby: int


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above a shift, without computing them.

    By Sylvester's law of inertia, the count equals the number of positive pivots of the shifted
    matrix. Householder tridiagonalization makes each count linear-time and numerically stable.
    """

    def __init__(self, matrix: np.ndarray):
        work = np.array(matrix, float)
        self._couplings = np.zeros(len(work))
        for i in range(1, len(work)):
            reflector = work[i:, i - 1].copy()
            submatrix = work[i:, i:]
            self._couplings[i] = norm = np.linalg.norm(reflector)
            if norm:
                reflector[0] += math.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= 2 * (
                    np.outer(reflector, update) + np.outer(update, reflector)
                )
        self._diagonal = work.diagonal().copy()

    def above(self, shifts: np.ndarray) -> np.ndarray:
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diagonal, off_diagonal in zip(self._diagonal, self._couplings, strict=True):
            pivots = diagonal - shifts - off_diagonal**2 / pivots
            pivots[pivots == 0] = -(_EPSILON**2)
            counts += pivots > 0
        return counts


def compute_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int, per_interval: int = 32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Eigenvalues below `NOISE_FLOOR` times the trace are treated as zero and omitted. Each vector's
    largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary orthonormal basis of
    their eigenspace.
    """
    trace = np.trace(covariance)
    if not trace > 0:
        return np.empty(0), np.empty((0, len(covariance)))
    intervals = slice_spectrum(covariance / trace, k, per_interval)
    broadcast_matrix = spark.sparkContext.broadcast(covariance / trace)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for interval_id in batch["id"].to_pylist():
                values, vectors = find_eigenpairs_in_interval(
                    broadcast_matrix.value, intervals[interval_id]
                )
                yield pa.record_batch({"value": values, "vector": as_vectors(vectors)})

    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = interval_ids.mapInArrow(
        solve_intervals, "value double, vector array<double>"
    ).toArrow()
    broadcast_matrix.destroy()
    eigenpairs = eigenpairs.sort_by([("value", "descending")])[:k]
    vectors = as_matrix(eigenpairs["vector"], len(covariance))
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
    )
    return eigenpairs["value"].to_numpy() * trace, vectors * np.sign(largest_entries)


def slice_spectrum(matrix: np.ndarray, k: int, per_interval: int) -> list[Interval]:
    """Split the `k` largest eigenvalues of a unit-trace matrix into narrow intervals.

    Intervals are returned in descending order. An interval holds more than `per_interval`
    eigenvalues only if they are too tightly clustered to separate.
    """
    inertia = InertiaCounter(matrix)
    grid = _GRID_STEP ** np.arange(1.5, math.log(NOISE_FLOOR, _GRID_STEP), -1)
    # An eigenvalue within rounding error of a boundary could be counted on either side of it.
    margin = 1e-9 * grid + _compute_tolerance(matrix)
    bounds = grid[inertia.above(grid - margin) == inertia.above(grid + margin)]
    counts_above = inertia.above(bounds)

    index_ranges: list[list[int]] = []
    for cell in np.flatnonzero((np.diff(counts_above) > 0) & (counts_above[:-1] < k)):
        has_capacity = (
            index_ranges
            and counts_above[cell + 1] - counts_above[index_ranges[-1][0]]
            <= per_interval
        )
        if has_capacity and bounds[index_ranges[-1][0]] <= _WIDEST * bounds[cell + 1]:
            index_ranges[-1][1] = cell + 1
        else:
            index_ranges.append([cell, cell + 1])

    high_idx, low_idx = np.transpose(index_ranges)
    centres = (bounds[high_idx] + bounds[low_idx]) / 2
    radii = (bounds[high_idx] - bounds[low_idx]) / 2
    nearby_counts = inertia.above(
        centres - _NEARBY_RADIUS_FACTOR * radii
    ) - inertia.above(centres + _NEARBY_RADIUS_FACTOR * radii)
    return list(
        map(
            Interval,
            bounds[low_idx],
            bounds[high_idx],
            counts_above[low_idx] - counts_above[high_idx],
            nearby_counts,
        )
    )


def find_eigenpairs_in_interval(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return all eigenvalues in the interval, and their eigenvectors as rows.

    Raises ArithmeticError if any of them fails to converge.
    """
    basis = np.random.default_rng(0).standard_normal((len(matrix), interval.nearby))
    all_converged = False
    for _ in range(_MAX_PROJECTIONS):
        basis = np.linalg.qr(apply_spectral_projector(matrix, interval, basis)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        in_interval = (interval.low < values) & (values <= interval.high)
        converged = in_interval & (residuals <= _compute_tolerance(matrix))
        # One extra projection after convergence reduces the error to machine precision.
        if all_converged and converged.sum() == interval.count:
            return values[converged], basis.T[converged]
        all_converged = converged.sum() == interval.count
    raise ArithmeticError(f"found {converged.sum()} eigenpairs in {interval}")


def apply_spectral_projector(
    matrix: np.ndarray, interval: Interval, basis: np.ndarray
) -> np.ndarray:
    """Project `basis` using the trapezoidal rule for the contour integral around the interval."""
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES
    )
    identity = np.eye(len(matrix))
    terms = (
        offset * np.linalg.solve((centre + offset) * identity - matrix, basis)
        for offset in node_offsets
    )
    return sum(terms).real / _QUADRATURE_NODES


def _compute_tolerance(matrix: np.ndarray) -> float:
    return 16 * _EPSILON * math.sqrt(len(matrix)) * np.linalg.norm(matrix)
