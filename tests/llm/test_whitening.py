import math

import numpy as np
import pytest

from shelfcast.llm.kernels.eigen import compute_eigenpairs, pivoted_cholesky
from shelfcast.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import make_documents_df, add_conflicting_columns
from tests.test_executor_loss import simulate_executor_loss

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf]]


def make_embeddings_df(spark, vectors):
    return make_documents_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def random_orthogonal_matrix(seed, size):
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


@pytest.mark.parametrize("n_rows, width", [(200, 64), (200, 7), (5, 12), (1, 1)])
def test_cholesky_factor_is_triangular_and_eigenpairs_are_correct(n_rows, width):
    matrix = np.random.default_rng(0).normal(size=(n_rows, width))
    scatter = matrix.T @ matrix
    rank = min(n_rows, width)
    factor, pivots = pivoted_cholesky(scatter)
    assert (
        factor @ factor.T == pytest.approx(scatter)
        and not np.triu(factor[pivots], 1).any()
    )
    assert len(pivots) == rank and (np.diff(factor[pivots].diagonal()) <= 0).all()

    eigenvalues, eigenvectors = compute_eigenpairs(scatter)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(scatter)[::-1][:rank], rel=1e-12
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(rank), abs=1e-13)
    assert scatter @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=1e-10
    )


def test_tiny_and_repeated_eigenvalues_retain_precision():
    scales = np.array([1e-20, 1.0, 1e-10])
    correlation = np.full((3, 3), 0.5) + 0.5 * np.eye(3)
    eigenvalues, _ = compute_eigenpairs(correlation * np.outer(scales, scales))
    assert eigenvalues == pytest.approx([1, 0.75e-20, 2e-40 / 3], rel=1e-12, abs=0)
    assert compute_eigenpairs(correlation)[0] == pytest.approx([2, 0.5, 0.5])


def test_whitening_matches_numpy_with_large_offset_and_edge_case_rows(spark):
    matrix = (
        np.random.default_rng(1).normal(size=(300, 6))
        * [5, 4, 3, 2, 1, 0.5]
        @ random_orthogonal_matrix(2, 6)
    )
    matrix[:, :4] += 1e9
    matrix[1], matrix[2, 4:] = matrix[0], 0
    vectors = [
        *matrix[:2].tolist(),
        matrix[2, :4].tolist(),
        *matrix[3:].tolist(),
        *INVALID_VECTORS,
    ]
    df = add_conflicting_columns(make_embeddings_df(spark, vectors)).withColumnRenamed(
        "size", "whitened"
    )
    model = fit_whitening(df, 4)

    centred = (matrix - matrix[0]) - (matrix - matrix[0]).mean(axis=0)
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ components / np.sqrt(eigenvalues))[:, :1:-1]
    result_df = whiten(df, model)
    actual = [
        row.whitened for row in sorted(result_df.select("vec_id", "whitened").collect())
    ]
    assert result_df.columns == df.columns and actual[300:] == [None] * len(
        INVALID_VECTORS
    )
    assert actual[:300] == pytest.approx(
        expected * np.sign(expected[0] * actual[0]), abs=1e-10
    )
    assert (model.n_vectors, *model.explained) == pytest.approx(
        (300, *(eigenvalues[:1:-1] / eigenvalues.sum()))
    )
    assert (
        identity_error(df, model)
        < 1e-12
        < identity_error(df.filter("vec_id < 30"), model)
    )


def test_distinguishes_low_variance_components_from_null_space(spark):
    latent = np.random.default_rng(3).normal(size=(400, 3)) * [1e9, 1e4, 1]
    df = make_embeddings_df(
        spark, (latent @ random_orthogonal_matrix(4, 8)[:3]).tolist()
    )
    model = fit_whitening(df)
    assert model.variances == pytest.approx(
        compute_eigenpairs(np.cov(latent.T, bias=True))[0], rel=1e-6
    )
    assert identity_error(df, model) < 1e-6


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[]], [[0.1, 0.7]] * 3],
    ids=["no rows", "null", "empty", "equal"],
)
def test_zero_variance_input_has_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df, 16)
    assert [row.whitened for row in whiten(df, model).collect()] == [
        None if v is None else [] for v in vectors
    ]
    assert (len(model.explained), identity_error(df, model)) == (0, 0)


def test_whitened_rows_are_unchanged_after_executor_loss(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 4)) * [8, 4, 2, 1]
    df = make_embeddings_df(spark, vectors.tolist()).repartition(3)
    whitened_df = whiten(df, fit_whitening(df)).select("vec_id", "whitened")
    before = np.array([row.whitened for row in sorted(whitened_df.collect())])
    simulate_executor_loss(spark)
    assert np.array(
        [row.whitened for row in sorted(whitened_df.collect())]
    ) == pytest.approx(before)
    assert np.cov(before.T, bias=True) == pytest.approx(np.eye(4))
