"""Approximate nearest neighbour search using a kd-tree over Gaussian projections (Sun, Wang, Qin, Zhang and Lin, 2014).

The normal distribution is 2-stable: over ``m`` such projections, the squared projected distance between two vectors
is their true squared distance times a chi-square variable with ``m`` degrees of freedom. A search therefore scans
rows in order of projected distance and verifies each against the original vectors. It stops once any row closer than
the current k-th neighbour would, with the chosen confidence, already have been seen.

The top levels of the tree are broadcast, and their leaves partition the rows into *cells*. The task that processes a
cell builds the subtree for it. A query searches its own cell first, then only the cells that the stopping condition
cannot prune. Pruning depends on the data: if the nearest rows are barely closer than the rest, most cells are searched.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.groups import numbered, deterministic_uniform
from shelfcast.llm.kernels.batches import lists_to_matrix
from shelfcast.llm.kernels.kd_tree import KdTree, required_depth
from shelfcast.llm.kernels.projected_search import (
    RandomProjection,
    NeighbourSearch,
    cells_of,
    chi_square_quantile,
)
from shelfcast.llm.text import kernel_udf, map_batches
from shelfcast.llm.vectors import validate_width, is_finite
from shelfcast.operators.joins import shuffle_join
from shelfcast.operators.spans import spread_by
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Each task holds about ``shard_rows`` vectors at a time.

    The top-level tree has up to ``max_top_depth`` levels and is fitted on ``sample_rows_per_cell`` distinct vectors
    per leaf. Cells that still exceed the shard size are split across multiple shards.
    """

    n_projections: int = 12
    shard_rows: int = 8192
    max_top_depth: int = 12
    sample_rows_per_cell: int = 64
    seed: int = 0


@dataclass(frozen=True)
class ProjectedIndex:
    """Nearest neighbour index. ``rows`` holds the ``id``, ``vector`` and ``cell`` of every indexed row."""

    rows: DataFrame
    projection: RandomProjection
    top: KdTree
    shards_per_cell: int


def build_index(
    rows: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ProjectedIndex:
    """Build an index, skipping rows whose vector is null, empty, all zero, or has a null or non-finite element.

    Shorter vectors are zero-padded to the length of the longest. Other columns are ignored. Empty input produces an
    index that returns no neighbours.
    """
    valid_rows = _filter_valid_vectors(rows, id_col, vector_col)
    n_rows, width = valid_rows.agg(count("*"), F.max(size("vector"))).first()
    shape = validate_width(width), settings.n_projections
    projection = RandomProjection(
        np.random.default_rng(settings.seed).standard_normal(shape)
    )

    depth = min(required_depth(n_rows, settings.shard_rows), settings.max_top_depth)
    n_sampled = settings.sample_rows_per_cell << depth if depth else 0
    sample = (
        valid_rows.select("vector")
        .filter(deterministic_uniform(settings.seed, "vector") * n_rows < n_sampled)
        .distinct()
    )
    points = sample.select(
        kernel_udf(rows.sparkSession, projection, "array<double>")("vector")
    ).limit(2 * n_sampled)
    top = KdTree.fit(
        lists_to_matrix(points.toArrow()[0].combine_chunks(), settings.n_projections),
        depth,
    )
    shards_per_cell = max(math.ceil(n_rows / (top.n_leaves * settings.shard_rows)), 1)
    return ProjectedIndex(
        _with_cells(valid_rows, projection, top), projection, top, shards_per_cell
    )


def nearest_neighbours(
    index: ProjectedIndex,
    queries: DataFrame,
    n_neighbours: int = 10,
    confidence: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's neighbours: ``query_id``, 1-based ``rank``, neighbour ID and Euclidean distance ``score``.

    Each true neighbour is found with probability at least ``confidence``; 1 makes the search exact. Scores are always
    exact, in double precision. Ties are broken by ascending ID, with nulls last.

    One indexed row with the same ID and vector as the query is excluded as a self-match. Further duplicates of it are
    treated as ordinary neighbours, and duplicate queries each get their own results. Queries with a vector that
    :func:`build_index` would skip return no rows. Other columns are ignored, and empty input returns an empty result.
    """
    if n_neighbours < 1 or not 0 < confidence <= 1:
        raise ValueError(
            "Ask for at least one neighbour, with a confidence above 0 and at most 1"
        )
    radius_factor = math.sqrt(
        chi_square_quantile(confidence, index.projection.directions.shape[1])
    )
    search = NeighbourSearch(
        index.projection, index.top, n_neighbours + 1, radius_factor
    )

    def find_neighbours() -> DataFrame:
        valid_queries = _with_cells(
            _filter_valid_vectors(queries, id_col, vector_col),
            index.projection,
            index.top,
        )
        valid_queries = numbered(valid_queries).withColumnsRenamed(
            {"row_no": "query_no", "id": "query_id"}
        )
        matches = _search_all_cells(index, valid_queries.drop("query_id"), search)

        is_self_match = col("id").eqNullSafe(col("query_id")) & (col("score") == 0)
        self_match_rank = F.min(when(is_self_match, col("rank"))).over(
            Window.partitionBy("query_no")
        )
        return (
            shuffle_join(
                matches, valid_queries.select("query_no", "query_id"), ["query_no"]
            )
            .withColumn("own_rank", coalesce(self_match_rank, lit(search.n_wanted)))
            .filter(col("rank") != col("own_rank"))
            .withColumn(
                "rank", col("rank") - (col("rank") > col("own_rank")).cast("int")
            )
            .select("query_id", "rank", col("id").alias(id_col), "score")
        )

    return materialize_with_cleanup(queries.sparkSession, find_neighbours)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        column_named(id_col).alias("id"), column_named(vector_col).alias("vector")
    )
    return vectors.filter(is_finite(col("vector")) & exists("vector", lambda x: x != 0))


def _with_cells(
    rows: DataFrame, projection: RandomProjection, top: KdTree
) -> DataFrame:
    cell_udf = kernel_udf(
        rows.sparkSession, partial(cells_of, projection=projection, top=top), "long"
    )
    return rows.withColumn("cell", cell_udf("vector"))


def _top_n_per_group(
    rows: DataFrame, group_col: str, n_rows: int, *order_cols: str
) -> DataFrame:
    """Add ``rank`` and keep the top ``n_rows`` per group. Spark also applies the limit map-side, which avoids skew."""
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(*order_cols, asc_nulls_last("id"))
    )
    return rows.withColumn("rank", rank).filter(col("rank") <= n_rows)


def _search_all_cells(
    index: ProjectedIndex, queries: DataFrame, search: NeighbourSearch
) -> DataFrame:
    """Return ``query_no``, ``id``, ``score`` and ``rank`` for the nearest rows found across all cells."""
    # Identical vectors tie on distance, so only the first n_wanted by ID can appear in any result.
    candidates = _top_n_per_group(index.rows, "vector", search.n_wanted)
    first_shard = col("cell") * index.shards_per_cell
    shard = first_shard + pmod(xxhash64("vector"), lit(index.shards_per_cell))
    candidates = materialize(
        candidates.select(
            shard.alias("shard"), lit(False).alias("is_query"), "id", "vector"
        )
    )
    n_tasks = min(
        index.top.n_leaves * index.shards_per_cell,
        get_shuffle_partitions(queries.sparkSession),
    )

    def search_cells(cell_queries: DataFrame) -> DataFrame:
        shards = explode(
            sequence(first_shard, first_shard + index.shards_per_cell - 1)
        ).alias("shard")
        shard_queries = cell_queries.select(
            shards, lit(True).alias("is_query"), "query_no", "vector", "bound"
        )
        combined = candidates.unionByName(shard_queries, allowMissingColumns=True)
        ordered = combined.repartitionById(
            n_tasks, (col("shard") % n_tasks).cast("int")
        ).sortWithinPartitions("shard", "is_query", asc_nulls_last("id"))
        id_type = candidates.schema["id"].dataType.simpleString()
        return map_batches(
            ordered, search.in_shards, f"query_no long, id {id_type}, score double"
        )

    own_cell_matches = search_cells(queries.withColumn("bound", lit(math.inf)))
    own_cell_matches = materialize(
        _top_n_per_group(own_cell_matches, "query_no", search.n_wanted, "score")
    )
    bounds = own_cell_matches.filter(col("rank") == search.n_wanted).select(
        "query_no", col("score").alias("bound")
    )
    bounded = shuffle_join(
        spread_by(queries, "query_no"), bounds, ["query_no"], "left"
    ).fillna({"bound": math.inf})
    bounded = bounded.select("query_no", "vector", "bound", "cell")
    other_cell_matches = search_cells(
        map_batches(bounded, search.to_other_cells, bounded.schema.simpleString())
    )
    return _top_n_per_group(
        own_cell_matches.drop("rank").unionByName(other_cell_matches),
        "query_no",
        search.n_wanted,
        "score",
    )
