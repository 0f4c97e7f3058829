"""Exceptions and imputation helpers shared by all models."""

from pyspark.sql import DataFrame

from shelfcast.defaults import FEATURES
from shelfcast.operators.ordering import column_medians


class ModelError(ValueError):
    """Raised when a saved model has an unknown type or does not match the expected features."""


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


def require_rows(df: DataFrame) -> None:
    if df.isEmpty():
        raise NoTrainingRowsError(
            "There are no rows to train on; check the split date and the holidays"
        )


def feature_medians(inputs: DataFrame) -> dict[str, float]:
    """Return the exact median of each feature's non-null values, or 0 if it has none."""
    return dict.fromkeys(FEATURES, 0.0) | column_medians(inputs, FEATURES)
