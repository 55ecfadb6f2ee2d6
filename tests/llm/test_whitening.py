from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from pledgelake.llm import feast, queries, whitening
from tests.llm.made_up import EMBEDDINGS, INVALID_VECTORS, frame, write_corpus
from tests.support import read_rows

SPECTRA = {
    "flat": np.linspace(1, 0.9, 40),
    "steep": 0.5 ** np.arange(30),
    "ties": [3, 3, 3, 2, 2, 1 + 1e-13, 1, 1 - 1e-13, 0.1],
    "all equal": np.ones(12),
    "low rank": [5, 1, 0, 0, 0, 0],
    "one dimension": [7],
}


def make_matrix_with_spectrum(eigenvalues) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = (basis * eigenvalues) @ basis.T
    return (matrix + matrix.T) / 2


def reference_whitening(rows, num_components=4):
    """Map (vec_id, component) to (n, deviation, whitened, explained) using a dense eigensolver."""
    quantized = [
        (vec_id, [math.floor(256 * float(np.float32(value))) for value in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(value is not None and math.isfinite(value) for value in vector)
    ]
    num_dims = max(len(x) for _, x in quantized)
    quantized = [(vec_id, x + [0] * (num_dims - len(x))) for vec_id, x in quantized]
    fit_vectors = np.array(sorted({tuple(x) for _, x in quantized}))
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(fit_vectors.T, bias=True))
    expected = {}
    for component in range(1, num_components + 1):
        eigenvalue = eigenvalues[-component]
        eigenvector = eigenvectors[:, -component]
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for vec_id, x in quantized:
            deviation = int(
                ((len(fit_vectors) * np.array(x) - fit_vectors.sum(axis=0)) ** 2).sum()
            )
            whitened = (
                (x - fit_vectors.mean(axis=0)) @ eigenvector / math.sqrt(eigenvalue)
            )
            expected[vec_id, component] = (
                len(fit_vectors),
                deviation,
                whitened,
                eigenvalue / eigenvalues.sum(),
            )
    return expected


def assert_matches(actual, expected):
    assert {(row.vec_id, row.component) for row in actual} == set(expected)
    for row in actual:
        n, deviation, *expected_floats = expected[row.vec_id, row.component]
        assert (row.n, row.deviation) == (n, deviation)
        assert [row.whitened, row.explained] == pytest.approx(
            expected_floats, abs=1e-10
        )
        assert row.identity_error == actual[0].identity_error < 1e-12


@pytest.mark.parametrize("name", SPECTRA)
def test_inertia_counts_eigenvalues_above_shift(name):
    shifts = np.random.default_rng(2).uniform(-1, 8, 200)
    expected = (np.array(SPECTRA[name])[:, None] > shifts).sum(axis=0)
    assert list(
        feast.InertiaCounter(make_matrix_with_spectrum(SPECTRA[name])).above(shifts)
    ) == list(expected)


def test_spectral_projector_filters_out_eigenvalues_outside_interval():
    matrix = np.diag([0.1, 0.3, 0.6])
    interval = feast.Interval(0.2, 0.4, count=1, nearby=1)
    assert feast.apply_spectral_projector(matrix, interval, np.eye(3)) == pytest.approx(
        np.diag([0, 1, 0]), abs=1e-9
    )


def test_missing_eigenvalue_raises_arithmetic_error():
    with pytest.raises(ArithmeticError):
        feast.find_eigenpairs_in_interval(
            np.diag([0.3, 0.3, 0.4]), feast.Interval(0.25, 0.35, count=2, nearby=1)
        )


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("wanted", [4, 100])
def test_finds_all_leading_eigenpairs(spark, name, wanted):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = feast.compute_leading_eigenpairs(
        spark, matrix, wanted, per_interval=8
    )
    assert eigenvalues == pytest.approx(
        [value for value in SPECTRA[name] if value][:wanted], abs=1e-14
    )
    assert eigenvectors @ matrix == pytest.approx(
        eigenvectors * eigenvalues[:, None], abs=1e-14
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-7
    )


def test_sample_embeddings_match_dense_eigensolver(spark, sample):
    corpus_dir = sample("sf0.01")
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(corpus_dir, "embeddings")
    ]
    result_df = queries.whitened_embeddings(spark, corpus_dir)
    expected_dtypes = "bigint int bigint bigint double double double".split()
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    assert_matches(result_df.collect(), reference_whitening(rows))


def test_drops_invalid_vectors_pads_short_vectors_and_fits_on_distinct(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(30, 6)).tolist()
    duplicates = [(100 + n, vectors[0]) for n in range(15)] + [(0, vectors[0])]
    edge_cases = [(None, vectors[1]), (200, []), (201, [0.5, -0.001]), *INVALID_VECTORS]
    rows = [*enumerate(vectors), *duplicates, *edge_cases]
    actual = queries.whitened_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()
    assert len(actual) == 4 * (len(rows) - len(INVALID_VECTORS))
    assert_matches(actual, reference_whitening(rows))


@pytest.mark.parametrize(
    "rows",
    [[], INVALID_VECTORS, [(1, [])], [(1, [0.1, 0.7]), (2, [0.1, 0.7])]],
    ids=len,
)
def test_zero_variance_produces_no_components(spark, tmp_path, rows):
    assert not queries.whitened_embeddings(
        spark, write_corpus(tmp_path, embeddings=rows)
    ).collect()


def test_two_points_produce_one_component_with_null_on_overflow(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, embeddings=[(1, [0.0, 0.0]), (2, [1e9, 0.0])])
    assert sorted(queries.whitened_embeddings(spark, corpus_dir).collect()) == [
        (1, 1, 2, None, pytest.approx(-1), pytest.approx(1), pytest.approx(0)),
        (2, 1, 2, None, pytest.approx(1), pytest.approx(1), pytest.approx(0)),
    ]


def test_full_whitening_produces_identity_covariance_with_large_mean(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 1e6
    df = frame(spark, [*enumerate(vectors.tolist()), *INVALID_VECTORS], EMBEDDINGS)
    model = whitening.fit_whitening(df.repartition(7), col("embedding"))
    whitened = dict(df.select("vec_id", model.apply(spark, col("embedding"))).collect())
    assert [whitened.pop(vec_id) for vec_id, _ in INVALID_VECTORS] == [None] * 4
    covariance = np.cov(np.transpose(list(whitened.values())), bias=True)
    assert covariance == pytest.approx(np.eye(12), abs=1e-9)
    assert model.n == 400 and model.explained.sum() == pytest.approx(1)


def test_rejects_vectors_exceeding_max_dimensions(spark):
    df = frame(spark, [(1, [1.0] * (whitening.MAX_DIMENSIONS + 1))], EMBEDDINGS)
    with pytest.raises(ValueError, match="dimensions"):
        whitening.fit_whitening(df, col("embedding"))
