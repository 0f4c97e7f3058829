"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark aggregates the scatter matrix of the centred vectors, so only a single d x d matrix is collected. The
eigendecomposition uses :mod:`~shelfcast.llm.kernels.eigen`: pivoted Cholesky, then one-sided Jacobi on the factor.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, when

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.averaging import sum_arrays
from shelfcast.llm.kernels.eigen import EPSILON, compute_eigenpairs
from shelfcast.llm.kernels.moments import project, sum_products
from shelfcast.llm.text import kernel_udf
from shelfcast.llm.vectors import MAX_DIMENSIONS, validate_width, is_finite

# Thresholds relative to the largest variance. Below _BLURRED, the summed products have lost half their significant
# digits. Below _NOISE, a variance is just rounding error in the input vectors.
_BLURRED, _NOISE = 1e-7, 1e-24


@dataclass(frozen=True)
class WhiteningModel:
    """``components`` holds unit column vectors in descending order of ``variances`` (normalised by ``n_vectors``).

    The mean is ``origin + offset``, stored in two parts so that centring stays precise even for a very large mean.
    """

    n_vectors: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``n_components`` principal components with non-zero variance, using all vectors without sampling.

    Null vectors and vectors with null or non-finite elements are skipped. Duplicate rows are counted separately, and
    shorter vectors are zero-padded. Components of equal variance form an arbitrary orthogonal basis. Each component's
    largest-magnitude element is positive. Fewer than two distinct vectors give no components. Other columns are ignored.
    """
    vectors = _filter_finite_vectors(df, vector_col)
    origin = _approximate_mean(vectors)
    n_vectors, offset, covariance = _compute_moments(vectors, origin)
    variances, components = compute_eigenpairs(covariance)

    max_components = (
        len(origin) if n_components is None else min(n_components, len(origin))
    )
    if (
        len(variances)
        and np.count_nonzero(variances > _BLURRED * variances[0]) < max_components
    ):
        # Recompute in the estimated eigenbasis, where small variances are summed separately and keep their precision.
        axes = np.linalg.qr(components, mode="complete")[0]
        variances, rotation = compute_eigenpairs(
            _compute_moments(vectors, origin, axes)[2]
        )
        components = axes @ rotation

    noise_floor = max(
        _NOISE * variances.max(initial=0),
        (EPSILON * np.abs(origin).max(initial=0)) ** 2,
    )
    indices = np.flatnonzero(variances > noise_floor)[:max_components]
    signs = [np.sign(max(components[:, i], key=abs)) for i in indices]
    return WhiteningModel(
        n_vectors,
        origin,
        offset,
        components[:, indices] * signs,
        variances[indices],
        covariance.trace(),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add or overwrite ``whitened``, an array with one element per component.

    The result is null if the vector is null or has a null or non-finite element. Empty input produces empty output.
    """
    kernel = partial(
        project,
        origin=model.origin,
        offset=model.offset,
        axes=model.components / model.variances**0.5,
    )
    vector = column_named(vector_col)
    whitened = kernel_udf(df.sparkSession, kernel, "array<double>")(
        when(is_finite(vector), vector)
    )
    return df.withColumn("whitened", when(is_finite(vector), whitened))


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    On the training data this checks numerical accuracy; on other data it measures drift.
    """
    whitened = _filter_finite_vectors(whiten(df, model, vector_col), "whitened")
    covariance = _compute_moments(whitened, np.zeros(len(model.variances)))[2]
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _filter_finite_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    return df.select(column_named(vector_col).alias("vector")).filter(
        is_finite(col("vector"))
    )


def _approximate_mean(vectors: DataFrame) -> np.ndarray:
    by_dimension = vectors.select(posexplode("vector")).groupBy("pos")
    sums = (
        by_dimension.agg(F.sum(col("col").cast("double")), count("*"))
        .orderBy("pos")
        .take(MAX_DIMENSIONS + 1)
    )
    validate_width(len(sums))
    return np.array([total for _, total, _ in sums]) / max(
        (n for _, _, n in sums), default=1
    )


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray, axes: np.ndarray | None = None
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vector count, the mean's offset from ``origin``, and the covariance. ``origin`` must be near the mean."""
    upper_triangle = sum_arrays(
        vectors, partial(sum_products, origin=origin, axes=axes), (len(origin) + 1,) * 2
    )
    moments = (upper_triangle + np.triu(upper_triangle, 1).T) / max(
        upper_triangle[0, 0], 1
    )
    return (
        int(upper_triangle[0, 0]),
        moments[0, 1:],
        moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]),
    )
