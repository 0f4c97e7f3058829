"""Array-based predictors for saved models. Each scores a matrix with one column per feature and NaN for missing values."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Traversals (rows x trees) per chunk; small enough for the working arrays to stay in the CPU cache.
_TRAVERSALS_PER_CHUNK = 32_768
# Maximum model size (splits x trees) for building lookup tables. Each cell takes at most 8 bytes.
_MAX_TABLE_CELLS = 2_000_000
_MAX_LEAVES = 64


@dataclass(frozen=True)
class LinearPredictor:
    intercept: float
    weights: np.ndarray
    fill_values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        imputed = np.where(np.isnan(features), self.fill_values, features)
        # Accumulate term by term, since a matrix product may round the same row differently across batches.
        prediction = np.full(len(features), self.intercept, dtype=float)
        for column, weight in zip(imputed.T, self.weights, strict=True):
            prediction += weight * column
        return prediction


@dataclass(frozen=True)
class LeafBitmaskTables:
    """Tree ensemble encoded with one bit per leaf, so scoring a row takes one lookup per feature across all trees.

    ``by_feature`` maps each feature to its thresholds and, for each interval between them, a bitmask of the
    reachable leaves in each tree. ANDing the masks of all features leaves exactly one bit set per tree.
    """

    all_leaves: np.ndarray
    by_feature: dict[int, tuple[np.ndarray, np.ndarray]]
    first_leaf: np.ndarray
    leaf_value: np.ndarray

    def look_up(self, features: np.ndarray) -> np.ndarray:
        leaf_masks = np.tile(self.all_leaves, (len(features), 1))
        for feature, (thresholds, table) in self.by_feature.items():
            leaf_masks &= table.take(
                thresholds.searchsorted(features[:, feature]), axis=0
            )
        # With a single bit set, the float32 exponent gives that bit's index.
        leaf_idx = (leaf_masks.astype(np.float32).view(np.int32) >> 23) - 127
        return self.leaf_value.take(self.first_leaf + leaf_idx).sum(axis=1)


@dataclass(frozen=True)
class TreePredictor:
    """Tree ensemble flattened into shared node arrays. Leaves point to themselves, so extra traversal steps are no-ops."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    right_then_left: np.ndarray
    leaf_value: np.ndarray
    depth: int
    fill_values: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        imputed = np.where(np.isnan(features), self.fill_values, features)
        n_chunks = 1 + len(imputed) * len(self.roots) // _TRAVERSALS_PER_CHUNK
        score_chunk = self._tables.look_up if self._tables else self._walk
        return np.concatenate(
            [score_chunk(chunk) for chunk in np.array_split(imputed, n_chunks)]
        )

    @cached_property
    def _tables(self) -> LeafBitmaskTables | None:
        """Build the lookup tables, or return None if the trees are too large, share nodes or have a NaN threshold."""
        nodes, (right, left) = (
            np.arange(len(self.feature)),
            self.right_then_left.reshape(-1, 2).T,
        )
        is_leaf = (left == nodes) & (right == nodes)
        tree_idx = self.roots.searchsorted(nodes, side="right") - 1
        leaves, splits = nodes[is_leaf], nodes[~is_leaf]
        referenced_nodes = np.sort(
            np.concatenate([self.roots, left[splits], right[splits]])
        )
        are_disjoint = (
            np.array_equal(referenced_nodes, nodes)
            and (tree_idx[left] == tree_idx).all()
            and (tree_idx[right] == tree_idx).all()
        )
        if (
            not len(splits)
            or not are_disjoint
            or np.isnan(self.threshold[splits]).any()
        ):
            return None
        first_leaf = leaves.searchsorted(self.roots)
        leaf_idx = np.arange(len(leaves)) - first_leaf[tree_idx[leaves]]
        if (
            leaf_idx.max() >= _MAX_LEAVES
            or len(splits) * len(self.roots) > _MAX_TABLE_CELLS
        ):
            return None

        subtree_masks = np.zeros(
            len(nodes), dtype=np.min_scalar_type(2 ** int(leaf_idx.max()))
        )
        subtree_masks[leaves] = np.uint64(1) << leaf_idx.astype(np.uint64)
        for _ in range(self.depth):
            subtree_masks = subtree_masks[left] | subtree_masks[right]

        def build_feature_table(feature: int) -> tuple[np.ndarray, np.ndarray]:
            feature_splits = splits[self.feature[splits] == feature]
            thresholds, threshold_idx = np.unique(
                self.threshold[feature_splits], return_inverse=True
            )
            excluded_left, excluded_right = np.zeros(
                (2, len(thresholds) + 1, len(self.roots)), dtype=subtree_masks.dtype
            )
            np.bitwise_or.at(
                excluded_left,
                (threshold_idx + 1, tree_idx[feature_splits]),
                subtree_masks[left[feature_splits]],
            )
            np.bitwise_or.at(
                excluded_right,
                (threshold_idx, tree_idx[feature_splits]),
                subtree_masks[right[feature_splits]],
            )
            excluded = (
                np.bitwise_or.accumulate(excluded_left)
                | np.bitwise_or.accumulate(excluded_right[::-1])[::-1]
            )
            return thresholds, ~excluded

        by_feature = {
            feature: build_feature_table(feature)
            for feature in np.unique(self.feature[splits]).tolist()
        }
        return LeafBitmaskTables(
            subtree_masks[self.roots], by_feature, first_leaf, self.leaf_value[leaves]
        )

    def _walk(self, features: np.ndarray) -> np.ndarray:
        """Traverse all trees for all rows, one level at a time. Comparisons with NaN are false, so they branch right."""
        n_rows, n_features = features.shape
        values = features.ravel()
        row_offsets = np.arange(n_rows)[:, np.newaxis] * n_features
        node = np.tile(self.roots, (n_rows, 1))
        for _ in range(self.depth):
            goes_left = values.take(
                row_offsets + self.feature.take(node)
            ) <= self.threshold.take(node)
            node = self.right_then_left.take(2 * node + goes_left)
        return self.leaf_value.take(node).sum(axis=1)
