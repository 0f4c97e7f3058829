"""Approximate nearest neighbour search using Gaussian random projections and a chi-square early stopping test."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.kernels.batches import (
    lists_to_matrix,
    matrix_to_lists,
    iter_sorted_groups,
)
from shelfcast.llm.kernels.kd_tree import KdTree, PointIndex

_LEAF_SIZE = 64
_VERIFY_BATCH_SIZE = 512
_ROUTING_BATCH_ENTRIES = 1 << 21

# Equal vectors may not have bit-identical projections. Rounding error is far below this fraction of a point's norm.
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(level: float, n_degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``level``, computed by bisection."""

    def cdf(x: float) -> float:
        half_x, shape = x / 2, n_degrees / 2
        powers = [shape + n for n in range(math.ceil(x) + 50)]
        return math.fsum(
            math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
            for power in powers
        )

    if level >= 1:
        return math.inf
    low, high = 0.0, 4.0 * n_degrees + 150
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < level else (low, mid)
    return high


@dataclass(frozen=True)
class RandomProjection:
    """A Gaussian random projection. ``directions`` has one row per input dimension and standard normal entries."""

    directions: np.ndarray

    def points(self, vectors: pa.Array) -> np.ndarray:
        return lists_to_matrix(vectors, len(self.directions)) @ self.directions

    def __call__(self, vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(self.points(vectors))


def cells_of(vectors: pa.Array, projection: RandomProjection, top: KdTree) -> pa.Array:
    return pa.array(top.leaves_of(projection.points(vectors)))


@dataclass(frozen=True)
class NeighbourSearch:
    """A sharded k-nearest neighbour search, with k = ``n_wanted``.

    A query stops at a projected distance of ``stretch`` times its ``bound``, the distance to its k-th neighbour.
    """

    projection: RandomProjection
    top: KdTree
    n_wanted: int
    stretch: float

    def reach(self, points: np.ndarray, bounds: np.ndarray | float) -> np.ndarray:
        """Return the search radius: the projected distance beyond which the stopping test is satisfied."""
        return self.stretch * (
            bounds
            + _ROUNDING_TOLERANCE * np.linalg.norm(points, axis=-1)
            + np.finfo(float).tiny
        )

    def to_other_cells(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every ``cell`` within its search radius, excluding its own."""
        chunk_size = max(
            _ROUTING_BATCH_ENTRIES
            // (self.top.n_leaves * max(len(self.projection.directions), 1)),
            1,
        )
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                queries = batch[start : start + chunk_size]
                points = self.projection.points(queries["vector"])
                query_indices, cells = self.top.leaves_within(
                    points, self.reach(points, queries["bound"].to_numpy())
                )
                is_other = cells != queries["cell"].to_numpy()[query_indices]
                yield queries.drop_columns("cell").take(
                    query_indices[is_other]
                ).append_column("cell", cells[is_other])

    def in_shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's nearest neighbours within each ``shard``.

        Input must be grouped by shard, with each shard's data rows first, sorted by ID, followed by its queries.
        """
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            shard = None
            for is_query, group_batches in iter_sorted_groups(
                shard_batches, "is_query"
            ):
                if not is_query:
                    shard = Shard(self, pa.Table.from_batches(group_batches))
                elif shard:
                    yield from map(shard.answer, group_batches)


class Shard:
    """The vectors of one shard, indexed by a local kd-tree that forms the lower levels of the search tree."""

    def __init__(self, search: NeighbourSearch, table: pa.Table):
        self.search = search
        self.ids = table["id"].combine_chunks()
        self.vectors = lists_to_matrix(
            table["vector"].combine_chunks(), len(search.projection.directions)
        )
        self.index = PointIndex(self.vectors @ search.projection.directions, _LEAF_SIZE)
        self.n_verified = 0

    def answer(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        n_dims = max(
            self.vectors.shape[1],
            pc.max(pc.list_value_length(queries["vector"])).as_py(),
        )
        results = list(
            map(
                self.nearest,
                lists_to_matrix(queries["vector"], n_dims),
                queries["bound"].to_numpy(),
            )
        )
        indices, scores = zip(*results, strict=True)
        query_numbers = queries["query_no"].to_numpy().repeat(list(map(len, indices)))
        columns = [
            pa.array(query_numbers),
            self.ids.take(np.concatenate(indices)),
            pa.array(np.concatenate(scores)),
        ]
        return pa.record_batch(columns, ["query_no", "id", "score"])

    def nearest(
        self, vector: np.ndarray, bound: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of the nearest rows found within ``bound``, breaking ties by row order."""
        vector, extra_dims = np.split(vector, [self.vectors.shape[1]])
        point = vector @ self.search.projection.directions
        indices = np.zeros(0, np.intp)
        scores = np.zeros(0)
        radius = self.search.reach(point, bound)
        for batch_indices, projected_distances in self._candidates(point):
            candidates = batch_indices[projected_distances <= radius]
            deltas = self.vectors[candidates] - vector
            distances = np.sqrt(
                np.square(deltas, out=deltas).sum(axis=1) + extra_dims @ extra_dims
            )
            self.n_verified += len(candidates)
            if (within_bound := distances <= bound).any():
                indices = np.append(indices, candidates[within_bound])
                scores = np.append(scores, distances[within_bound])
                top_k = np.lexsort((indices, scores))[: self.search.n_wanted]
                indices, scores = indices[top_k], scores[top_k]
                bound = scores[-1] if len(top_k) == self.search.n_wanted else bound
                radius = self.search.reach(point, bound)
            if projected_distances[-1] > radius:
                break
        return indices, scores

    def _candidates(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate batches by projected distance. Batches start small, as early ones tighten the bound most."""
        size = self.search.n_wanted
        for indices, distances in self.index.nearest_first(point):
            while len(indices):
                yield indices[:size], distances[:size]
                indices = indices[size:]
                distances = distances[size:]
                size = min(2 * size, _VERIFY_BATCH_SIZE)
