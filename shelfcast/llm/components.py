"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from shelfcast.llm.kernels.stars import spanning_stars
from shelfcast.operators.joins import shuffle_join
from shelfcast.sources.scratch import materialize

_LINKS_PER_TASK = 500_000


def random_priority(node_col: str, seed: int = 0) -> Column:
    """Return a pseudorandom node priority that varies with ``seed``. Distinct 64-bit integers never collide."""
    return xxhash64(lit(seed), node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list ``(a, b)`` a ``label``: a representative node of its component.

    In each iteration, every task first reduces its bounded partition of edges to star graphs. Each node is then
    contracted into the lowest-ranked of itself and its neighbours. This removes a constant fraction of the nodes
    for any topology, so even a chain converges in O(log n) iterations. The only grouped aggregation is a minimum,
    which benefits from map-side combining, and Spark can split join partitions skewed by high-degree nodes.
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")))
    mappings = []
    while n_edges := edges.count():
        ranks = {
            f"{endpoint}_rank": random_priority(endpoint, len(mappings))
            for endpoint in ("a", "b")
        }
        ranked_edges = edges.coalesce(math.ceil(n_edges / _LINKS_PER_TASK)).withColumns(
            ranks
        )
        stars = materialize(ranked_edges.mapInArrow(spanning_stars, "a long, b long"))
        endpoints = stars.select(explode(array("a", "b")).alias("node"), "a")
        mappings.append(
            materialize(
                endpoints.groupBy("node").agg(
                    min_by("a", ranks["a_rank"]).alias("label")
                )
            )
        )
        contracted_edges = relabel(relabel(stars, "a", mappings[-1]), "b", mappings[-1])
        edges = materialize(contracted_edges.filter(col("a") != col("b")).distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels. Unlabelled nodes are left unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("new_label"))
    joined = shuffle_join(df, mapping, [column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)
