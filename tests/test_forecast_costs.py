"""Test that the optimizations for forecasting many SKUs match the unoptimized implementations."""

import numpy as np
import pytest

from shelfcast.defaults import FEATURES
from shelfcast.kernels.predictors import TreePredictor
from shelfcast.models.trees import TreeModel
from shelfcast.operators import panel
from shelfcast.sources import tables
from shelfcast.sources.readers import create_local_dataframe
from tests.builders import nth_day, make_sales_df
from tests.expectations import assert_tables_equal
from tests.tree_walks import reference_ensemble_predictions


def random_nodes(rng, n_leaves, position=0):
    if n_leaves == 1:
        return [{"leaf_value": float(rng.integers(-999, 999))}]
    n_left = int(rng.integers(1, n_leaves))
    left = random_nodes(rng, n_left, position + 1)
    children = {"left_pos": position + 1, "right_pos": position + 1 + len(left)}
    split = {
        "feature": str(rng.choice(FEATURES)),
        "threshold": float(rng.integers(6)),
        **children,
    }
    return [split, *left, *random_nodes(rng, n_leaves - n_left, children["right_pos"])]


def assert_scores_match_reference(spark, trees):
    features = np.random.default_rng(1).choice(
        [*range(7), 2.5, np.nan, np.inf, -np.inf], (3_000, len(FEATURES))
    )
    actual = (
        TreeModel.load(create_local_dataframe(spark, trees, tables.TREE_NODES.schema))
        .predictor()
        .predict(features)
    )
    assert np.array_equal(
        actual,
        reference_ensemble_predictions(
            trees, dict(zip(FEATURES, features.T, strict=True))
        ),
    )


@pytest.mark.parametrize("n_leaves", [8, 9, 32, 33, 64])
def test_small_trees_use_lookup_tables_instead_of_traversal(
    spark, monkeypatch, n_leaves
):
    monkeypatch.setattr(
        TreePredictor, "_walk", lambda *_: pytest.fail("The trees were walked")
    )
    rng = np.random.default_rng(n_leaves)
    assert_scores_match_reference(
        spark, list(enumerate(random_nodes(rng, n) for n in (n_leaves, 1, 5, n_leaves)))
    )


def test_trees_unsupported_by_lookup_tables_match_reference(spark):
    split = {"feature": FEATURES[0], "threshold": 2.0}
    leaves = [{"leaf_value": 1.0}, {"leaf_value": 2.0}]
    shared_leaf_splits = [
        split | {"left_pos": 1, "right_pos": 3},
        split | {"feature": FEATURES[1], "left_pos": 2, "right_pos": 3},
    ]
    nan_threshold_splits = [
        split | {"threshold": np.nan, "left_pos": 1, "right_pos": 2}
    ]
    for nodes in (
        random_nodes(np.random.default_rng(0), 65),
        shared_leaf_splits + leaves,
        nan_threshold_splits + leaves,
    ):
        assert_scores_match_reference(spark, [(0, nodes)])


def test_sales_are_packed_into_multi_day_rows_before_shuffle(spark, monkeypatch):
    shuffle_row_counts = []
    original_spread_by = panel.spread_by
    monkeypatch.setattr(
        panel,
        "spread_by",
        lambda df, key: shuffle_row_counts.append(df.count())
        or original_spread_by(df, key),
    )
    sales_df = make_sales_df(
        spark, A=range(-3, 157), B=[0, *[None] * 50, 2.5, 0], C=[0]
    )
    sales_df = sales_df.unionByName(make_sales_df(spark, A=[3, 1]))
    sales_by_sku_df = panel.materialize_sales_by_sku(sales_df)
    assert shuffle_row_counts[0] <= 15
    assert sales_by_sku_df.filter("sku_id = 'B'").first()[2:6] == (
        3,
        nth_day(1),
        nth_day(53),
        [(nth_day(52), 2.5)],
    )
    assert_tables_equal(
        panel.build_dense_panel(sales_by_sku_df), panel.build_dense_panel(sales_df)
    )
