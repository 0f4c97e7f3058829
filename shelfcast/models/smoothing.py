"""Per-SKU exponential smoothing with a level and weekly seasonality, as a challenger to the global models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    date_add,
    exists,
    explode,
    get,
    lit,
    sequence,
    weekday,
)

from shelfcast.functions.errors import clip_negative
from shelfcast.kernels.arrays import from_matrix, to_matrix
from shelfcast.kernels.smoothing import fit_best_smoothing_params
from shelfcast.operators.spans import Span, date_literal

SMOOTHING_HORIZON_DAYS = 90

_FIT_SCHEMA = "alpha double, gamma double, fit_rmse double, level double, weekday_effects array<double>"


@dataclass(frozen=True)
class SmoothingSettings:
    """Grid search settings. Each day's error updates the level at rate alpha and the weekday effect at rate gamma."""

    alphas: Sequence[float] = (0.01, 0.03, 0.1, 0.3)
    gammas: Sequence[float] = (0.0, 0.01, 0.03, 0.1)
    warm_up_days: int = 28
    min_history_days: int = 90

    def __post_init__(self) -> None:
        if not 0 < self.warm_up_days < self.min_history_days:
            raise ValueError(
                "The warm-up must take some of the shortest history, but not all of it"
            )


def fit_smoothing_models(
    skus: DataFrame, history: Span, settings: SmoothingSettings = SmoothingSettings()
) -> DataFrame:
    """Return each SKU's best parameters, one-day-ahead ``fit_rmse`` and state on the ``last_date`` of ``history``.

    ``skus`` must come from a panel that starts on the first day of ``history``. A SKU's own history starts on its
    first day with demand, and SKUs with too little history are skipped. Ties are broken by the smaller alpha, then
    the smaller gamma.
    """
    param_grid = np.array(
        sorted(product(settings.alphas, settings.gammas)), dtype=float
    )
    n_days = len(history)
    first_weekday = history.first.weekday()
    warm_up_days = settings.warm_up_days

    @arrow_udf(_FIT_SCHEMA)
    def fit(quantities: pa.Array) -> pa.Array:
        best_fit = fit_best_smoothing_params(
            to_matrix(quantities, n_days), first_weekday, param_grid, warm_up_days
        )
        columns = [
            from_matrix(values) if values.ndim > 1 else pa.array(values)
            for values in best_fit.values()
        ]
        return pa.StructArray.from_arrays(columns, list(best_fit))

    early_quantities = F.slice("qty", 1, max(n_days - settings.min_history_days + 1, 0))
    return (
        skus.filter(exists(early_quantities, lambda qty: qty != 0))
        .withColumn("fit", fit(F.slice("qty", 1, n_days)))
        .select("sku_id", date_literal(history.last).alias("last_date"), "fit.*")
    )


def forecast_with_smoothing(
    models: DataFrame, horizon_days: int = SMOOTHING_HORIZON_DAYS
) -> DataFrame:
    """Return one row per model and ``step_no``, with ``demand_date`` and a non-negative ``predicted_qty``."""
    if horizon_days < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon_days}")
    return (
        models.withColumn("step_no", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("demand_date", date_add("last_date", "step_no"))
        .withColumn(
            "predicted_qty",
            clip_negative(
                col("level") + get("weekday_effects", weekday("demand_date"))
            ),
        )
    )
