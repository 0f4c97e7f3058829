import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.kernels.batches import matrix_to_lists
from shelfcast.llm.kernels.kd_tree import KdTree, PointIndex
from shelfcast.llm.kernels.projected_search import (
    RandomProjection,
    NeighbourSearch,
    Shard,
    chi_square_quantile,
)
from shelfcast.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from shelfcast.llm.queries import nearest_embeddings
from tests.llm.corpus import make_documents_df, sort_rows, add_conflicting_columns
from tests.test_executor_loss import simulate_executor_loss

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
SMALL_SHARD_SETTINGS = IndexSettings(shard_rows=100, max_top_depth=3)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def brute_force_neighbours(rows, queries, n_neighbours=10):
    def zero_pad(vector):
        return [*vector, *[0.0] * (n_dims - len(vector))]

    def filter_valid(pairs):
        return [
            (i, v)
            for i, v in pairs
            if v and None not in v and np.isfinite(v).all() and any(v)
        ]

    n_dims = max(len(vector or ()) for _, vector in rows + queries)
    neighbours = []
    for query_id, query in filter_valid(queries):
        candidates = [
            (math.dist(zero_pad(query), zero_pad(vector)), i is None, i)
            for i, vector in filter_valid(rows)
        ]
        if (0, query_id is None, query_id) in candidates:
            candidates.remove((0, query_id is None, query_id))
        nearest = enumerate(sorted(candidates)[:n_neighbours], start=1)
        neighbours += [
            (query_id, rank, vec_id, round(score, 9))
            for rank, (score, _, vec_id) in nearest
        ]
    return neighbours


def collect_rounded(df):
    return [(*row[:3], round(row.score, 9)) for row in df.collect()]


def compute_recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(
    "level, n_degrees, value",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.99, 12, 26.2170)],
)
def test_chi_square_quantile_matches_tabulated_values(level, n_degrees, value):
    assert chi_square_quantile(level, n_degrees) == pytest.approx(value, abs=1e-4)


@pytest.mark.parametrize("n_points", [1, 7, 500])
def test_nearest_first_yields_each_point_once_in_distance_order(n_points):
    points = np.random.default_rng(0).integers(0, 4, (n_points, 3)).astype(float)
    indices, distances = map(
        np.concatenate,
        zip(*PointIndex(points, 4).nearest_first(points[0] + 0.3), strict=True),
    )
    assert (
        sorted(indices) == list(range(n_points))
        and (np.diff(distances) >= -1e-12).all()
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[indices] - points[0] - 0.3, axis=1)
    )


def test_early_termination_prunes_most_rows_and_cells_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.05, (4000, 64)
    )
    projection = RandomProjection(rng.normal(size=(64, 12)))
    points = vectors @ projection.directions
    search = NeighbourSearch(
        projection, KdTree.fit(points, 6), 10, math.sqrt(chi_square_quantile(0.99, 12))
    )
    shard = Shard(
        search, pa.table({"id": range(4000), "vector": matrix_to_lists(vectors)})
    )
    actual, scores = map(
        np.array,
        zip(*(shard.nearest(query, math.inf) for query in vectors[::100]), strict=True),
    )
    expected = [
        np.linalg.norm(vectors - query, axis=1).argsort()[:10]
        for query in vectors[::100]
    ]
    assert np.mean(list(map(np.isin, expected, actual))) > 0.98
    bounds = scores[:, -1]
    assert shard.n_verified < 0.05 * 40 * 4000
    assert (
        len(
            search.top.leaves_within(
                points[::100], search.reach(points[::100], bounds)
            )[0]
        )
        < 0.15 * 40 * 64
    )


def test_full_confidence_matches_brute_force_on_ties_duplicates_and_edge_cases(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    lattice = np.random.default_rng(2).integers(-2, 3, (1500, 5)).astype(float).tolist()
    rows = [
        (n, [1.0] * 5 if n % 3 == 0 else vector) for n, vector in enumerate(lattice)
    ]
    edge_cases = [
        (None, [1.0] * 5),
        (None, [9.0]),
        (-7, [9.0, 1.0]),
        (-7, [9.0, 1.0]),
        (-7, [8.0]),
        (-8, [1e6] * 5),
    ]
    edge_cases += list(enumerate(INVALID_VECTORS, start=2000))
    queries = [*rows[::50], *edge_cases, (3000, [1.0] * 7)]
    index = build_index(
        add_conflicting_columns(
            make_documents_df(spark, rows + edge_cases, EMBEDDING_SCHEMA)
        ),
        SMALL_SHARD_SETTINGS,
    )
    assert (index.top.n_leaves, index.shards_per_cell) == (8, 2)
    actual = nearest_neighbours(
        index,
        add_conflicting_columns(make_documents_df(spark, queries, EMBEDDING_SCHEMA)),
        confidence=1,
    )
    assert sort_rows(collect_rounded(actual)) == sort_rows(
        brute_force_neighbours(rows + edge_cases, queries)
    )


def test_finds_all_neighbours_within_projected_distance_bound(spark):
    vectors = np.random.default_rng(3).normal(size=(1200, 24))
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        make_documents_df(spark, rows, EMBEDDING_SCHEMA), SMALL_SHARD_SETTINGS
    )
    actual = collect_rounded(
        nearest_neighbours(
            index,
            make_documents_df(spark, rows[::30], EMBEDDING_SCHEMA),
            confidence=0.9,
        )
    )
    expected = brute_force_neighbours(rows, rows[::30])
    points = vectors @ index.projection.directions
    max_ratio = math.sqrt(chi_square_quantile(0.9, 12))
    assert (
        compute_recall(
            actual,
            [
                row
                for row in expected
                if math.dist(points[row[0]], points[row[2]]) < max_ratio * row[3]
            ],
        )
        == 1
    )
    assert len(actual) == len(expected) and 0.85 < compute_recall(actual, expected) < 1


def test_recall_on_sample_embeddings(spark, sample_shop):
    table = pq.read_table(f"{sample_shop}/embeddings.parquet")
    rows = list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    result = nearest_embeddings(spark, sample_shop)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert (
        compute_recall(
            collect_rounded(result),
            brute_force_neighbours(rows, [row for row in rows if row[0] % 100 == 0]),
        )
        >= 0.9
    )


def test_index_and_results_survive_executor_loss(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(300, 6)).tolist()))
    index = build_index(
        make_documents_df(spark, rows, EMBEDDING_SCHEMA).repartition(3),
        SMALL_SHARD_SETTINGS,
    )
    simulate_executor_loss(spark)
    actual = nearest_neighbours(
        index, make_documents_df(spark, rows[::30], EMBEDDING_SCHEMA), confidence=1
    )
    simulate_executor_loss(spark)
    assert sorted(collect_rounded(actual)) == brute_force_neighbours(rows, rows[::30])


@pytest.mark.parametrize("n_rows, n_queries", [(0, 2), (3, 0), (3, 2)])
def test_returns_all_available_neighbours_when_fewer_than_requested(
    spark, n_rows, n_queries
):
    rows = [(n, [n + 1.0, 2.0]) for n in range(3)]
    index = build_index(make_documents_df(spark, rows[:n_rows], EMBEDDING_SCHEMA))
    actual = nearest_neighbours(
        index, make_documents_df(spark, rows[:n_queries], EMBEDDING_SCHEMA)
    )
    assert sorted(collect_rounded(actual)) == brute_force_neighbours(
        rows[:n_rows], rows[:n_queries]
    )
