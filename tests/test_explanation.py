"""Test feature contributions against brute-force Shapley values computed over all feature subsets."""

from math import comb

import numpy as np
import pandas as pd
import pytest

from shelfcast.defaults import FEATURES
from shelfcast.kernels.shapley import TreeExplainer
from shelfcast.models.explanation import contributions
from shelfcast.models.trees import TreeModel
from shelfcast.sources import tables
from shelfcast.sources.readers import create_local_dataframe
from tests.awkward_shop import make_tree_rows
from tests.tree_walks import reference_ensemble_predictions

BASELINE_FEATURES = dict.fromkeys(FEATURES, 2.0)


def brute_force_shapley_values(
    trees: list[tuple], row: list[float | None]
) -> list[float]:
    subsets = np.arange(2 ** len(FEATURES))
    values = np.array(row, dtype=float)
    in_subset = [(subsets >> i) & 1 for i in range(len(FEATURES))]
    masked_features = {
        name: np.where(in_subset[i], values[i], BASELINE_FEATURES[name])
        for i, name in enumerate(FEATURES)
    }
    predictions = reference_ensemble_predictions(trees, masked_features) + np.zeros(
        len(subsets)
    )
    weights = np.array(
        [0]
        + [
            1 / (size * comb(len(FEATURES), size))
            for size in range(1, len(FEATURES) + 1)
        ]
    )[sum(in_subset)]
    return [
        predictions[0],
        *(
            weights @ (predictions - predictions[subsets & ~(1 << i)])
            for i in range(len(FEATURES))
        ),
    ]


@pytest.mark.parametrize(
    "trees",
    [make_tree_rows(), make_tree_rows()[:1], []],
    ids=["ensemble", "single leaf", "no trees"],
)
def test_contributions_are_shapley_values(spark, trees):
    rows = (
        np.random.default_rng(5)
        .choice([None, -1.0, 0.0, 1.0, 2.0, 3.0, 4.5, 350.0], (12, len(FEATURES)))
        .tolist()
    )
    model = TreeModel.load(
        create_local_dataframe(spark, trees, tables.TREE_NODES.schema)
    )
    input_df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in FEATURES)
    )
    for row, (actual,) in zip(
        rows,
        input_df.select(contributions(model, BASELINE_FEATURES)).collect(),
        strict=True,
    ):
        assert actual == pytest.approx(brute_force_shapley_values(trees, row), abs=1e-9)


def test_explainer_deduplicates_equivalent_rows_per_tree(spark, monkeypatch):
    model = TreeModel.load(
        create_local_dataframe(spark, make_tree_rows(), tables.TREE_NODES.schema)
    )
    explainer = TreeExplainer.of(model.predictor(), np.full(15, 2.0))
    row_leaf_counts = []
    original_explain = TreeExplainer._explain

    def explain_spy(tree, rows, *args):
        row_leaf_counts.append(len(rows) * len(tree.leaf_value))
        return original_explain(tree, rows, *args)

    monkeypatch.setattr(TreeExplainer, "_explain", explain_spy)
    rows = np.random.default_rng(5).uniform(-1, 6, (10_000, len(FEATURES)))
    actual = explainer.contributions(rows)
    assert sum(row_leaf_counts) < len(rows) * len(explainer.leaf_value) / 4
    for i in (0, 4_321, -1):
        assert actual[i] == pytest.approx(
            brute_force_shapley_values(make_tree_rows(), rows[i])[1:], abs=1e-9
        )
