"""Tests for linear models against the NumPy and MLlib least-squares solvers."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from shelfcast.defaults import FEATURES, LABEL
from shelfcast.models.common import ModelError
from shelfcast.models.linear import LinearModel, fit_linear
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.tables import WEIGHTS
from tests.awkward_shop import make_weight_rows


def build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[list(FEATURES)]])


def fit_least_squares(pdf):
    return np.linalg.lstsq(build_design_matrix(pdf), pdf[LABEL], rcond=None)[0]


def is_full_rank(pdf):
    return np.linalg.matrix_rank(build_design_matrix(pdf)) == 1 + len(FEATURES)


def compute_rmse(pdf, weights):
    return np.sqrt(np.mean((build_design_matrix(pdf) @ weights - pdf[LABEL]) ** 2))


def compute_clipped_errors(pdf, weights):
    return np.abs(np.maximum(build_design_matrix(pdf) @ weights, 0) - pdf[LABEL])


def test_fit_matches_mllib(spark, expected_inputs):
    train_df = spark.createDataFrame(
        expected_inputs.query("is_complete")[[*FEATURES, LABEL]]
    )
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    mllib_model = LinearRegression(labelCol=LABEL, solver="normal").fit(assembled_df)
    model = fit_linear(train_df)
    expected = [mllib_model.intercept, *mllib_model.coefficients]
    np.testing.assert_allclose(
        [model.intercept, *model.weights.values()], expected, rtol=1e-6
    )


@pytest.mark.parametrize(
    "terms",
    [
        make_weight_rows()[1:],
        [*make_weight_rows(), ("price", 1.0, 0.0)],
        [("category_te", None, 0.0), *make_weight_rows()[1:]],
    ],
    ids=["missing term", "extra term", "null weight"],
)
def test_load_rejects_invalid_model_terms(spark, terms):
    with pytest.raises(ModelError):
        LinearModel.load(create_local_dataframe(spark, terms, WEIGHTS.schema))


def test_model_serialization_round_trip(spark):
    model = LinearModel.load(
        create_local_dataframe(spark, make_weight_rows(), WEIGHTS.schema)
    )
    assert LinearModel.load(model.terms(spark)) == model
