"""Correlograms: autocorrelation of demand series over a range of lags.

Joining every day to each of 40 to 90 earlier days would multiply the row count by that factor. Instead, Spark
collects each series into one row with at most one value per day, and NumPy computes the lagged products.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    struct,
    unix_date,
)

from shelfcast.kernels.arrays import from_vectors, to_vectors
from shelfcast.kernels.correlation import (
    autocorrelations,
    bartlett_band,
    fill_gaps,
    lag_correlations,
    partial_autocorrelations,
    white_noise_band,
)
from shelfcast.operators.series import SERIES_KEYS


def _collect_series_points(series: DataFrame) -> DataFrame:
    points = collect_list(struct(unix_date("sale_date").alias("day"), "qty"))
    return series.groupBy(*SERIES_KEYS).agg(points.alias("points"))


def _compute_correlogram(
    series: DataFrame,
    output_col: str,
    correlation_fn: Callable[[np.ndarray], np.ndarray],
    band_fn: Callable[[np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Compute correlations and confidence bands from lag 0 for each zero-filled series and its first difference."""

    @arrow_udf(f"array<struct<{output_col}: double, band: double>>")
    def correlogram_udf(
        days: pa.Array, quantities: pa.Array, n_differences: pa.Array
    ) -> pa.Array:
        filled = map(fill_gaps, to_vectors(days), to_vectors(quantities))
        differenced = list(map(np.diff, filled, n_differences.to_pylist()))
        correlations = list(map(correlation_fn, differenced))
        bands = from_vectors(list(map(band_fn, correlations, map(len, differenced))))
        lag_structs = pa.StructArray.from_arrays(
            [from_vectors(correlations).values, bands.values], [output_col, "band"]
        )
        return pa.ListArray.from_arrays(bands.offsets, lag_structs)

    series_forms = posexplode(lit(["level", "difference"])).alias(
        "n_differences", "series_form"
    )
    exploded_lags = posexplode(
        correlogram_udf("points.day", "points.qty", "n_differences")
    ).alias("lag_k", "lag")
    return (
        _collect_series_points(series)
        .select("*", series_forms)
        .select(*SERIES_KEYS, "series_form", exploded_lags)
        .select(*SERIES_KEYS, "series_form", "lag_k", "lag.*")
    )


def autocorrelation(series: DataFrame, max_lag: int = 40) -> DataFrame:
    """Compute the ACF of each series and its first difference, with Bartlett's 95% band. Gaps are filled with 0."""
    return _compute_correlogram(
        series, "acf", lambda values: autocorrelations(values, max_lag), bartlett_band
    )


def partial_autocorrelation(series: DataFrame, max_lag: int = 40) -> DataFrame:
    """Compute the Yule-Walker PACF of each zero-filled series and its first difference, with a 95% band."""
    return _compute_correlogram(
        series,
        "pacf",
        lambda values: partial_autocorrelations(values, max_lag),
        white_noise_band,
    )


def lag_correlation(series: DataFrame, max_lag: int = 90) -> DataFrame:
    """Compute each series' Pearson correlation with itself at lags of 1 to ``max_lag`` values. Gaps are skipped."""

    @arrow_udf("array<double>")
    def lag_correlation_udf(days: pa.Array, quantities: pa.Array) -> pa.Array:
        sorted_by_date = map(
            np.take, to_vectors(quantities), map(np.argsort, to_vectors(days))
        )
        return from_vectors(
            [lag_correlations(values, max_lag) for values in sorted_by_date]
        )

    return (
        _collect_series_points(series)
        .withColumn("n_values", size("points").cast("long"))
        .select(
            *SERIES_KEYS,
            "n_values",
            posexplode(lag_correlation_udf("points.day", "points.qty")).alias(
                "skipped", "correlation"
            ),
        )
        .withColumn("lag_k", col("skipped") + 1)
        .select(
            *SERIES_KEYS,
            "lag_k",
            (col("n_values") - col("lag_k")).alias("n_pairs"),
            "correlation",
        )
    )
