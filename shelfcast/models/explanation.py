"""Explain tree model predictions with per-feature Shapley values relative to a baseline row."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, inline, lit, struct

from shelfcast.defaults import FEATURES
from shelfcast.functions.dates import year_month
from shelfcast.kernels.arrays import from_matrix, to_matrix
from shelfcast.kernels.shapley import TreeExplainer
from shelfcast.models.trees import TreeModel

TERMS = ("baseline", *FEATURES)


def contributions(model: TreeModel, baseline_features: Mapping[str, float]) -> Column:
    """Return an array column with one contribution per entry of ``TERMS``, summing to the row's unclipped prediction.

    The baseline term is the prediction for ``baseline_features``. Features not used by any tree contribute 0.
    """
    baseline = np.array([baseline_features[name] for name in FEATURES], dtype=float)
    explainer = TreeExplainer.of(model.predictor(), baseline)
    baseline_prediction = model.predictor().predict(baseline[np.newaxis]).item()

    @arrow_udf("array<double>")
    def explain(features: pa.Array) -> pa.Array:
        shapley_values = explainer.contributions(to_matrix(features, len(FEATURES)))
        return from_matrix(np.insert(shapley_values, 0, baseline_prediction, axis=1))

    return explain(array(*FEATURES))


def monthly_contributions(
    inputs: DataFrame, model: TreeModel, baseline_features: Mapping[str, float]
) -> DataFrame:
    """Compute each term's total and mean absolute contribution per SKU and month.

    Terms are exploded only after aggregation, so just one row per SKU and month is shuffled.
    """
    values = [col("contributions")[i] for i in range(len(TERMS))]
    term_aggs = [
        struct(
            lit(term).alias("term"),
            count("*").alias("n_days"),
            F.sum(value).alias("contribution_qty"),
            avg(F.abs(value)).alias("mean_abs_contribution"),
        )
        for term, value in zip(TERMS, values, strict=True)
    ]
    return (
        inputs.withColumn("contributions", contributions(model, baseline_features))
        .groupBy("sku_id", year_month("sale_date").alias("year_month"))
        .agg(array(*term_aggs).alias("terms"))
        .select("sku_id", "year_month", inline("terms"))
    )
