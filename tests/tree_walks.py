"""NumPy reference implementation for scoring stored tree ensembles."""

from collections.abc import Mapping

import numpy as np


def reference_ensemble_predictions(
    trees: list[tuple], features: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Recursively evaluate each (tree_id, nodes) row and sum the predictions.

    Missing feature values are represented as NaN and follow the right branch.
    """

    def evaluate_node(nodes: list[dict], node_index: int) -> np.ndarray:
        node = nodes[node_index]
        if "feature" not in node:
            return node["leaf_value"]
        goes_left = features[node["feature"]] <= node["threshold"]
        return np.where(
            goes_left,
            evaluate_node(nodes, node["left_pos"]),
            evaluate_node(nodes, node["right_pos"]),
        )

    return sum(evaluate_node(nodes, 0) for _, nodes in trees)
