"""Forecast error metrics."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from shelfcast.functions.stats import percent


class ZeroPolicy(Enum):
    """How to compute percentage error when actual demand is not positive."""

    ZERO = "zero"
    SKIP = "skip"
    FLOOR = "floor"


def abs_error(actual: str, predicted: str) -> Column:
    return F.abs(col(actual) - col(predicted))


def pct_error(
    actual: str, zero_policy: ZeroPolicy, error: Column | str = "abs_error"
) -> Column:
    """Return the absolute error as a percentage of actual demand.

    When demand is not positive, the result is 0 for ``ZERO`` and null for ``SKIP``. ``FLOOR`` clamps
    the denominator to a minimum of 1.
    """
    if zero_policy is ZeroPolicy.FLOOR:
        return percent(error, greatest(col(actual), lit(1.0)))
    pct_or_null = when(col(actual) > 0, percent(error, actual))
    return pct_or_null.otherwise(0.0) if zero_policy is ZeroPolicy.ZERO else pct_or_null


def error_columns(
    actual: str, predicted: str, zero_policy: ZeroPolicy
) -> dict[str, Column]:
    error = abs_error(actual, predicted)
    return {"abs_error": error, "pct_error": pct_error(actual, zero_policy, error)}


def wape(actual: Column | str) -> Column:
    """Return total ``abs_error`` as a percentage of total demand (WAPE), or null if total demand is 0."""
    return percent(F.sum("abs_error"), F.sum(actual))


def clip_negative(prediction: Column | str) -> Column:
    return greatest(prediction, lit(0.0))
