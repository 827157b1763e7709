"""Test whitening against a covariance eigendecomposition, and its SVD solver on hard spectra."""

from fractions import Fraction
from math import prod

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array

from claimspan.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalise,
    right_singular_vectors,
    squared_singular_values,
)
from claimspan.llm.quantised import integer_vectors
from claimspan.llm.queries import whiten_embeddings
from claimspan.llm.whitening import Centre, fit_whitening
from tests.llm.support import embeddings, with_conflicting_columns
from tests.support import rows, get_sample_data_dir

SPECTRA = {
    "single": [3.0],
    "spread": np.linspace(9, 1, 40),
    "steep": 10.0 ** -np.arange(10),
    "equal": np.ones(30),
    "repeated": np.repeat([5.0, 2.0, 1.0], 8),
    "nearly equal": 1 + np.array([1e-4, 1e-7, 1e-10, 1e-12, 1e-13, 1e-14, 1e-15, 0]),
    "singular": [4.0, 2.0, 2.0, 0.0, 0.0, 0.0],
}


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("name", SPECTRA)
def test_solver_recovers_known_spectrum(name, seed):
    spectrum = np.array(SPECTRA[name])
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(len(spectrum),) * 2)).Q for _ in range(2)
    )
    matrix = left * spectrum @ right if seed else np.diag(spectrum)
    bidiagonal, basis = bidiagonalise(matrix)
    sigma_sq = squared_singular_values(bidiagonal)
    assert np.sqrt(sigma_sq) == pytest.approx(spectrum, abs=1e-13)
    positive_sq = sigma_sq[spectrum > 0]
    vectors = basis @ right_singular_vectors(bidiagonal, positive_sq)
    assert np.abs(vectors.T @ vectors - np.eye(len(positive_sq))).max() < 1e-12
    assert (
        np.abs(matrix.T @ matrix @ vectors - vectors * positive_sq).max()
        < 1e-12 * sigma_sq[0]
    )


def test_tiny_singular_values_preserve_relative_accuracy():
    diagonal = 10.0 ** -np.arange(0, 60, 5)[::-1]
    sigma_sq = squared_singular_values(Bidiagonal(diagonal, diagonal[1:]))
    determinant = prod(map(Fraction, diagonal)) ** 2
    assert float(prod(map(Fraction, sigma_sq)) / determinant) == pytest.approx(
        1, abs=1e-13
    )


def test_clustered_singular_values_without_small_off_diagonals_yield_orthogonal_vectors():
    wilkinson = (
        np.diag(np.abs(np.arange(-15.0, 16)) + 3) + np.eye(31, k=1) + np.eye(31, k=-1)
    )
    upper = np.linalg.cholesky(wilkinson).T
    bidiagonal = Bidiagonal(upper.diagonal(), upper.diagonal(1))
    sigma_sq = squared_singular_values(bidiagonal)
    vectors = right_singular_vectors(bidiagonal, sigma_sq)
    assert np.abs(vectors * sigma_sq @ vectors.T - wilkinson).max() < 1e-11


def collect_whitened_rows(spark, tmp_path, vectors) -> list[tuple]:
    embeddings_df = with_conflicting_columns(embeddings(spark, vectors))
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    return rows(whiten_embeddings(spark, str(tmp_path)))


def test_whitening_matches_eigendecomposition(spark):
    source = get_sample_data_dir("sf0.01")
    table = pq.read_table(f"{source}/embeddings.parquet").sort_by("vec_id").to_pydict()
    quantised = np.floor(256 * np.array(table["embedding"])).astype(np.int64)
    distinct = np.unique(quantised, axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top_k = slice(-1, -5, -1)
    expected = (
        (quantised - distinct.mean(axis=0))
        @ directions[:, top_k]
        / np.sqrt(variances[top_k])
    )

    result = whiten_embeddings(spark, source).orderBy("vec_id", "component").toArrow()
    actual = {
        name: result[name].to_numpy().reshape(-1, 4) for name in result.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == table["vec_id"]
    assert (actual["component"] == [1, 2, 3, 4]).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * quantised - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] * signs - expected).max() < 1e-10
    assert np.allclose(
        actual["explained"], variances[top_k] / variances.sum(), rtol=1e-12, atol=0
    )
    assert actual["identity_error"].max() < 1e-12


def test_multilevel_merge_whitens_ill_conditioned_data(spark, many_partitions):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-(10**9), 10**9, (400, 1)) + rng.integers(-2, 3, (400, 5)) + 10**13
    )
    vectors_df = integer_vectors(
        embeddings(spark, enumerate(vectors.astype(float).tolist())), scale=1
    )
    whitening = fit_whitening(vectors_df.repartition(9), fan_in=2)
    assert (
        whitening.directions.shape == (5, 5)
        and whitening.identity_error(vectors_df) < 1e-5
    )
    assert whitening.variances == pytest.approx(
        fit_whitening(vectors_df).variances, rel=1e-5
    )


def test_handles_invalid_duplicate_and_empty_vectors(spark, tmp_path):
    step = 1 / 256
    invalid = [None, [1.0, None], [float("nan"), 0.0], [float("-inf"), 0.0]]
    collinear = [
        (1, [2 * step, 0.0]),
        (1, [2 * step, 0.0]),
        (2, [2.5 * step, 0.0]),
        (None, []),
    ]
    assert collect_whitened_rows(
        spark, tmp_path, [*collinear, *enumerate(invalid, 10)]
    ) == [
        pytest.approx((vec_id, 1, 2, 4, whitened, 1.0, 0.0), abs=1e-14)
        for vec_id, whitened in [(None, -1.0), (1, 1.0), (1, 1.0), (2, 1.0)]
    ]


def test_whitens_components_with_equal_variances(spark, tmp_path):
    axis_vectors = np.vstack([np.eye(6), -np.eye(6)]).tolist()
    result = collect_whitened_rows(spark, tmp_path, enumerate(axis_vectors))
    assert len(result) == 48
    assert all(row[-2:] == pytest.approx((1 / 6, 0), abs=1e-12) for row in result)


@pytest.mark.parametrize("vectors", [[], [(1, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    assert collect_whitened_rows(spark, tmp_path, vectors) == []


def test_deviation_is_null_on_int64_overflow(spark):
    deviation = Centre(10**9, np.zeros(1, object)).scaled_deviation(array("id"))
    assert rows(spark.range(3, 5).select(deviation)) == [(None,), (9 * 10**18,)]
