"""A kd-tree for low-dimensional points, with incremental nearest neighbour search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROOT = 1


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree. Node ``n`` has bounds ``lows[n]`` to ``highs[n]`` and children ``2n`` and ``2n + 1``.

    The bounding boxes cover the whole space, so points not seen during fitting can also be assigned to a leaf.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build a tree of the given ``depth``, splitting each node at the median of its widest axis."""
        axes = np.zeros(1 << depth, np.intp)
        thresholds = np.zeros(1 << depth)
        lows = np.full((2 << depth, points.shape[1]), -np.inf)
        highs, points_by_node = -lows, {_ROOT: points}
        for node in range(_ROOT, 1 << depth):
            subset = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axes[node] = axis = np.ptp(subset, axis=0).argmax() if len(subset) else 0
            thresholds[node] = (
                np.median(subset[:, axis])
                if len(subset)
                else np.clip(0, lows[node, 0], highs[node, 0])
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = thresholds[node]
            is_right = subset[:, axis] > thresholds[node]
            points_by_node[left], points_by_node[right] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(depth, axes, thresholds, lows, highs)

    @property
    def n_leaves(self) -> int:
        return 1 << self.depth

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        nodes = np.full(len(points), _ROOT)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes - self.n_leaves

    def gaps(self, points: np.ndarray, nodes: np.ndarray | slice) -> np.ndarray:
        """Return the minimum distances from ``points`` to the bounding boxes of ``nodes``."""
        return np.linalg.norm(
            points - np.clip(points, self.lows[nodes], self.highs[nodes]), axis=1
        )

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point and leaf indices for every leaf within a point's radius."""
        point_indices = np.arange(len(points))
        nodes = np.full(len(points), _ROOT)
        for _ in range(self.depth):
            point_indices = point_indices.repeat(2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_radius = self.gaps(points[point_indices], nodes) <= radii[point_indices]
            point_indices = point_indices[in_radius]
            nodes = nodes[in_radius]
        return point_indices, nodes - self.n_leaves


class PointIndex:
    """A spatial index that fits a kd-tree to the points and groups them by leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._tree = KdTree.fit(points, required_depth(len(points), leaf_size))
        leaves = self._tree.leaves_of(points)
        self._members = [
            np.flatnonzero(leaves == leaf) for leaf in range(self._tree.n_leaves)
        ]
        self._points = [points[indices] for indices in self._members]

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (indices, distances), nearest first, using best-first search (Hjaltason and Samet, 1999).

        A point is emitted once no unvisited node could contain a closer one. This is checked each time the number
        of visited leaves doubles.
        """
        node_distances = self._tree.gaps(point, slice(None)).tolist()
        n_leaves = self._tree.n_leaves
        heap = [(0.0, _ROOT)]
        indices = np.zeros(0, np.intp)
        distances = np.zeros(0)
        n_visited = 0
        while heap:
            leaves = []
            while heap and len(leaves) <= n_visited:
                _, node = heapq.heappop(heap)
                if node >= n_leaves:
                    leaves.append(node - n_leaves)
                else:
                    for child in (2 * node, 2 * node + 1):
                        heapq.heappush(heap, (node_distances[child], child))
            n_visited += len(leaves)

            deltas = np.concatenate([self._points[leaf] for leaf in leaves]) - point
            distances = np.concatenate(
                [distances, np.sqrt(np.einsum("ij,ij->i", deltas, deltas))]
            )
            indices = np.concatenate(
                [indices, *(self._members[leaf] for leaf in leaves)]
            )
            is_ready = distances <= (heap[0][0] if heap else np.inf)
            order = np.argsort(distances[is_ready])
            yield indices[is_ready][order], distances[is_ready][order]
            indices = indices[~is_ready]
            distances = distances[~is_ready]


def required_depth(n_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which a balanced tree has at most ``leaf_size`` points per leaf."""
    return (max(n_points - 1, 0) // leaf_size).bit_length()
