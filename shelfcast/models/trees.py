"""A saved regression tree ensemble whose prediction is the sum of one leaf value from each tree."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, arrow_udf, col, lit, posexplode

from shelfcast.defaults import FEATURES
from shelfcast.kernels.arrays import to_matrix
from shelfcast.kernels.predictors import TreePredictor
from shelfcast.models.common import ModelError

# The whole model is sent to every task, at 40 bytes per node. 300 full trees of depth 8 have 153,300 nodes.
MAX_NODES = 2_000_000


@dataclass(frozen=True)
class TreeModel:
    _predictor: TreePredictor

    @classmethod
    def load(
        cls, trees: DataFrame, fill_values: Mapping[str, float] | None = None
    ) -> "TreeModel":
        """Load from a table with one row per tree. Null features without a fill value take the right branch."""
        feature_index = array_position(lit(list(FEATURES)), col("node.feature")) - 1
        nodes = (
            trees.select("tree_id", posexplode("nodes").alias("position", "node"))
            .select("tree_id", "position", feature_index.alias("feature_no"), "node.*")
            .drop("feature")
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if len(nodes) > MAX_NODES:
            raise ModelError(f"The model has more than {MAX_NODES} nodes")
        fill_array = np.array(
            [(fill_values or {}).get(name, np.nan) for name in FEATURES]
        )
        return cls(
            _build_tree_predictor(
                nodes.sort_by([("tree_id", "ascending"), ("position", "ascending")]),
                fill_array,
            )
        )

    def prediction(self) -> Column:
        """Return the unclipped prediction for each row of model inputs.

        Uses a UDF because the equivalent SQL expression has too many branches for Spark to compile.
        """
        predictor = self._predictor

        @arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(predictor.predict(to_matrix(features, len(FEATURES))))

        return predict_batch(array(*FEATURES))

    def predictor(self) -> TreePredictor:
        return self._predictor


def _build_tree_predictor(nodes: pa.Table, fill_values: np.ndarray) -> TreePredictor:
    """Build a predictor, converting per-tree node positions to global node indexes."""

    def get_column(name: str, default: float) -> np.ndarray:
        return nodes[name].fill_null(default).to_numpy()

    if (get_column("feature_no", 0) < 0).any():
        raise ModelError(
            f"The model splits on something other than the features {FEATURES}"
        )
    node_index = np.arange(len(nodes))
    root_index = node_index - get_column("position", 0)
    is_leaf = get_column("feature_no", -1) < 0
    children = np.column_stack(
        [
            np.where(is_leaf, node_index, root_index + get_column(side, 0))
            for side in ("right_pos", "left_pos")
        ]
    )

    depth, frontier = 0, np.unique(root_index)
    while not is_leaf[frontier].all():
        depth = depth + 1
        frontier = np.unique(children[frontier[~is_leaf[frontier]]])
        if depth > len(nodes):
            raise ModelError("The model's nodes form a loop")
    return TreePredictor(
        roots=np.unique(root_index),
        feature=get_column("feature_no", 0),
        threshold=get_column("threshold", 0.0),
        right_then_left=children.ravel(),
        leaf_value=get_column("leaf_value", 0.0),
        depth=depth,
        fill_values=fill_values,
    )
