"""Exact Shapley values of a tree ensemble against a single baseline row, without enumerating feature subsets.

Each leaf is a hyperrectangle with one interval per feature. A hybrid of an input row and the baseline reaches it
only if it uses the row's value wherever the baseline is out of bounds, and the baseline's value wherever the row
is out of bounds. A feature's Shapley weight depends only on the sizes of those two feature sets.

Rows that fall on the same side of every split in a tree have identical contributions, which are computed once.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from math import comb

import numpy as np

from shelfcast.kernels.predictors import TreePredictor

# Target number of (row, leaf) pairs processed per chunk.
_PAIRS_PER_CHUNK = 262_144


@dataclass(frozen=True)
class TreeExplainer:
    """Shapley explainer whose leaves cover ``(lower, upper]``; both bounds have shape (n_leaves, n_features)."""

    lower: np.ndarray
    upper: np.ndarray
    leaf_value: np.ndarray
    tree_no: np.ndarray
    fill_values: np.ndarray
    baseline: np.ndarray

    @classmethod
    def of(cls, trees: TreePredictor, baseline: np.ndarray) -> "TreeExplainer":
        lower = np.full((len(trees.feature), len(baseline)), -np.inf)
        upper = -lower
        right, left = trees.right_then_left.reshape(-1, 2).T
        is_leaf = left == np.arange(len(left))
        frontier = trees.roots
        while len(splits := frontier[~is_leaf[frontier]]):
            for children in (left[splits], right[splits]):
                lower[children], upper[children] = lower[splits], upper[splits]
            np.minimum.at(
                upper, (left[splits], trees.feature[splits]), trees.threshold[splits]
            )
            np.maximum.at(
                lower, (right[splits], trees.feature[splits]), trees.threshold[splits]
            )
            frontier = np.concatenate([left[splits], right[splits]])
        # Missing values that are not imputed always take the right branch, so treat them as +inf.
        fill_values = np.where(np.isnan(trees.fill_values), np.inf, trees.fill_values)
        tree_no = trees.roots.searchsorted(np.flatnonzero(is_leaf), side="right")
        return cls(
            lower[is_leaf],
            upper[is_leaf],
            trees.leaf_value[is_leaf],
            tree_no,
            fill_values,
            baseline,
        )

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each row's per-feature contributions relative to the baseline prediction."""
        imputed = np.where(np.isnan(features), self.fill_values, features)
        columns = imputed.T.copy()
        shap_values = np.zeros_like(imputed)
        for tree, bin_edges in self._trees:
            unique_indices, inverse = _deduplicate_binned_rows(columns, bin_edges)
            shap_values += tree._explain_all(imputed[unique_indices]).take(
                inverse, axis=0
            )
        return shap_values

    @cached_property
    def _trees(self) -> list[tuple["TreeExplainer", list[np.ndarray]]]:
        """One explainer per tree, paired with that tree's split thresholds for each feature."""
        trees = []
        leaf_fields = ("lower", "upper", "leaf_value", "tree_no")
        for leaves in np.split(
            np.arange(len(self.tree_no)), np.flatnonzero(np.diff(self.tree_no)) + 1
        ):
            tree = replace(
                self, **{name: getattr(self, name)[leaves] for name in leaf_fields}
            )
            bounds = np.vstack([tree.lower, tree.upper]).T
            trees.append(
                (
                    tree,
                    [
                        np.unique(edges[(edges < np.inf) & np.isfinite(edges).any()])
                        for edges in bounds
                    ],
                )
            )
        return trees

    @cached_property
    def _layout(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        baseline_outside = (self.baseline <= self.lower) | (self.baseline > self.upper)
        bounded_leaves = [
            np.flatnonzero(column)
            for column in (np.isfinite(self.lower) | np.isfinite(self.upper)).T
        ]
        return baseline_outside, bounded_leaves, _shapley_weights(len(self.baseline))

    def _explain_all(self, rows: np.ndarray) -> np.ndarray:
        n_chunks = 1 + len(rows) * len(self.leaf_value) // _PAIRS_PER_CHUNK
        return np.concatenate(
            [
                self._explain(chunk, *self._layout)
                for chunk in np.array_split(rows, n_chunks)
            ]
        )

    def _explain(
        self,
        rows: np.ndarray,
        baseline_outside: np.ndarray,
        bounded_leaves: list[np.ndarray],
        weights: np.ndarray,
    ) -> np.ndarray:
        n_outside = np.zeros((len(self.leaf_value), len(rows)), dtype=np.uint8)
        is_reachable = np.ones_like(n_outside, dtype=bool)
        masks = []
        for feature, (leaves, values) in enumerate(
            zip(bounded_leaves, rows.T.copy(), strict=True)
        ):
            row_outside = (values <= self.lower[leaves, feature, None]) | (
                values > self.upper[leaves, feature, None]
            )
            n_outside[leaves] += row_outside
            is_reachable[leaves] &= ~(
                row_outside & baseline_outside[leaves, feature, None]
            )
            masks.append(row_outside)

        weight_indices = (
            baseline_outside.sum(axis=1, keepdims=True) * len(weights) + n_outside
        ) * is_reachable
        gain_weights = weights.ravel().take(weight_indices)
        loss_weights = weights.T.ravel().take(weight_indices)
        gains = gain_weights.T @ (baseline_outside * self.leaf_value[:, None])
        losses = [
            self.leaf_value[i] @ (loss_weights[i] * mask)
            for i, mask in zip(bounded_leaves, masks, strict=True)
        ]
        return gains - np.column_stack(losses)


def _deduplicate_binned_rows(
    columns: np.ndarray, bin_edges: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Bin rows by ``bin_edges``; return one row index per distinct bin combination, and the inverse mapping."""
    keys = np.zeros(columns.shape[1], dtype=np.int64)
    cardinality = 1
    for values, edges in zip(columns, bin_edges, strict=True):
        if len(edges):
            if cardinality * (len(edges) + 1) >= 2**63:
                keys, cardinality = np.unique(keys, return_inverse=True)[1], len(keys)
            bin_ids = (values > edges[:, np.newaxis]).sum(
                axis=0, dtype=np.min_scalar_type(len(edges))
            )
            keys = keys * (len(edges) + 1) + bin_ids
            cardinality = cardinality * (len(edges) + 1)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), dtype=np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


def _shapley_weights(n_features: int) -> np.ndarray:
    """Return weights where [a, b] is the fraction of permutations with a given feature after a - 1 and before b others."""
    sizes = range(n_features + 1)
    return np.array(
        [[1 / (a * comb(a + b, a)) if a else 0.0 for b in sizes] for a in sizes]
    )
