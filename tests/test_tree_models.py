"""Tests for tree models: holdout accuracy, persistence, and preventing train/test leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, lit

from shelfcast.defaults import FEATURES, LABEL, TREE_MODEL_TYPE
from shelfcast.models.common import ModelError
from shelfcast.models.trees import TreeModel
from shelfcast.operators.encoding import (
    filter_complete_rows,
    build_model_inputs_from_table,
)
from shelfcast.operators.features import split_train_test
from shelfcast.plans.features import build_feature_splits, read_both_splits
from shelfcast.sources import tables
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.scratch import materialize
from shelfcast.sources.store import Store
from tests.builders import make_calendar, nth_day, make_sales_df


@pytest.fixture(scope="module")
def store(spark):
    """Store with train/test features for 100 SKUs, each with its own demand level, weekly seasonality and noise."""
    rng = np.random.default_rng(3)
    seasonality = np.resize([1, 1, 1, 1, 2, 3, 0.2], 170)
    sales = make_sales_df(
        spark,
        **{f"S{n}": rng.poisson(0.08 * n * seasonality).tolist() for n in range(100)},
    )
    store = Store.temporary(spark)
    build_feature_splits(sales, make_calendar(spark), store, split_date=nth_day(120))
    return store


@pytest.fixture(scope="module")
def inputs(store):
    return materialize(build_model_inputs_from_table(read_both_splits(store.current())))


def compute_mean(df, column):
    return df.agg(avg(column)).first()[0]


def compute_baseline_mae(inputs):
    train, test = split_train_test(filter_complete_rows(inputs))
    return compute_mean(test, F.abs(col(LABEL) - compute_mean(train, LABEL)))


def make_inputs_with_level(spark, n_rows, level):
    """Build model inputs with distinct calendar features per row, and the label and ``sku_avg_28d`` set to ``level``."""
    divisors = {"day_of_year": 1, "days_to_holiday": 50, "days_since_holiday": 2500}
    columns = dict.fromkeys(FEATURES, lit(0.0)) | dict.fromkeys(
        ("sku_avg_28d", LABEL), level
    )
    columns |= {
        name: floor(col("id") / divisor) % 50 for name, divisor in divisors.items()
    }
    return spark.range(n_rows).withColumns(
        {**columns, "sku_id": col("id"), "sale_date": lit(nth_day(1))}
    )


@pytest.mark.parametrize(
    "feature, left_pos",
    [("price", 1), ("qty_lag_1", 0)],
    ids=["unknown feature", "loop"],
)
def test_load_rejects_invalid_trees(spark, feature, left_pos):
    nodes = [
        {"feature": feature, "threshold": 1.0, "left_pos": left_pos, "right_pos": 1},
        {"leaf_value": 1.0},
    ]
    with pytest.raises(ModelError):
        TreeModel.load(
            create_local_dataframe(spark, [(1, nodes)], tables.TREE_NODES.schema)
        )
