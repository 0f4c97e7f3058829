"""A global linear model for all SKUs, with built-in imputation of missing features."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.defaults import FEATURES
from shelfcast.kernels.predictors import LinearPredictor
from shelfcast.models.common import ModelError, feature_medians, require_rows
from shelfcast.models.least_squares import solve_one
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.tables import WEIGHTS

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]
    fill_values: Mapping[str, float]

    @classmethod
    def load(cls, terms_df: DataFrame) -> "LinearModel":
        """Load a model from a table with one row for the intercept and one per feature, in any order."""
        expected = sorted([INTERCEPT, *FEATURES])
        rows = terms_df.take(len(expected) + 1)
        found = sorted(str(row["term"]) for row in rows)
        if found != expected:
            raise ModelError(
                f"The model must have exactly the terms {expected}, but has {found}"
            )
        weights = {row["term"]: row["weight"] for row in rows}
        fill_values = {
            row["term"]: row["fill_value"] for row in rows if row["term"] != INTERCEPT
        }
        if None in (*weights.values(), *fill_values.values()):
            raise ModelError("The model lacks a weight or a fill value")
        return cls(weights.pop(INTERCEPT), weights, fill_values)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame in the format expected by :meth:`load`."""
        rows = [(name, self.weights[name], self.fill_values[name]) for name in FEATURES]
        return create_local_dataframe(
            spark, [(INTERCEPT, self.intercept, None), *rows], WEIGHTS.schema
        )

    def prediction(self) -> Column:
        """Return a column expression for the unclipped prediction."""
        terms = (
            value * self.weights[name]
            for name, value in _impute_features(self.fill_values).items()
        )
        return sum(terms, lit(self.intercept))

    def predictor(self) -> LinearPredictor:
        weights = np.array([self.weights[name] for name in FEATURES])
        return LinearPredictor(
            self.intercept,
            weights,
            np.array([self.fill_values[name] for name in FEATURES]),
        )


def _impute_features(fill_values: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: coalesce(col(name).cast("double"), lit(fill_values[name]))
        for name in FEATURES
    }


def fit_linear(
    train_inputs: DataFrame, medians: Mapping[str, float] | None = None
) -> LinearModel:
    """Fit ordinary least squares on all rows, imputing nulls with the feature medians.

    The inputs are scanned several times, so they should be materialized.
    """
    require_rows(train_inputs)
    medians = medians or feature_medians(train_inputs)
    intercept, *weights = solve_one(train_inputs.withColumns(_impute_features(medians)))
    return LinearModel(intercept, dict(zip(FEATURES, weights, strict=True)), medians)
