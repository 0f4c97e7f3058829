"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

If ``A = L Lᵀ``, rotating pairs of columns of ``L`` preserves that product. Once the columns are orthogonal they
are the eigenvectors of ``A``, each with norm equal to the square root of its eigenvalue. Unlike tridiagonalisation,
this computes small eigenvalues to full relative accuracy even when the dimensions differ widely in scale.
"""

import math
from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps

_MAX_SWEEPS = 60


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as columns."""
    rotated = orthogonalise_columns(pivoted_cholesky(scatter)[0])
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, rotated[:, order] / norms[order]


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return a Cholesky factor of shape (n, rank) and the pivot order that makes its rows triangular.

    Each step pivots on the largest residual diagonal entry. Residuals within rounding error are treated as zero.
    """
    factor, pivots = np.zeros_like(scatter), []
    residual = scatter.diagonal().copy()
    tolerance = 4 * len(scatter) * EPSILON * np.abs(residual)
    while (is_candidate := residual > tolerance).any():
        pivot = int(np.where(is_candidate, residual, 0).argmax())
        rank = len(pivots)
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / math.sqrt(residual[pivot])
        column[pivots] = 0
        factor[:, rank] = column
        residual -= column * column
        residual[pivot] = 0
        pivots.append(pivot)
    return factor[:, : len(pivots)], pivots


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to batches of disjoint column pairs until all are orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = 2 * math.sqrt(len(factor)) * EPSILON
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left, right in _disjoint_pairs(len(columns)):
            a, b = columns[left], columns[right]
            aa, bb, ab = (
                np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b))
            )
            needs_rotation = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
            if needs_rotation.any():
                # Use the smallest angle that orthogonalises the pair, as it perturbs the other pairs least.
                angles = (
                    needs_rotation
                    * np.arctan2(np.where(bb >= aa, 2, -2) * ab, np.abs(bb - aa))
                    / 2
                )[:, None]
                cosines, sines = np.cos(angles), np.sin(angles)
                columns[left], columns[right] = (
                    cosines * a - sines * b,
                    sines * a + cosines * b,
                )
                converged = False
        if converged:
            return columns.T
    raise ArithmeticError(f"The columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _disjoint_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair once, in rounds of disjoint pairs that have the same sum modulo ``n_columns``."""
    left = np.arange(n_columns)
    for index_sum in range(n_columns):
        right = (index_sum - left) % n_columns
        yield left[left < right], right[left < right]
