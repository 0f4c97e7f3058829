"""Autocorrelation statistics for a single time series. Undefined values are NaN."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Critical z-value for a two-sided 95% confidence band.
_Z_95 = 1.96


def fill_gaps(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build a dense daily series from unordered day indices and values, filling missing days with zero."""
    return np.bincount(days - days.min(), values)


def _lagged_view(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return a view whose row ``k`` is ``values[k:]``, padded with zeros."""
    return sliding_window_view(np.concatenate([values, np.zeros(max_lag)]), len(values))


def autocorrelations(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute the ACF at lags 0 to ``max_lag``, limited by the series length and centered on the overall mean."""
    max_lag = min(max_lag, len(values) - 1)
    if max_lag < 0 or values.min() == values.max():
        return np.full(max_lag + 1, np.nan)
    centered = values - values.mean()
    lagged_products = np.einsum("kt,t->k", _lagged_view(centered, max_lag), centered)
    return lagged_products / lagged_products[0]


def bartlett_band(acf: np.ndarray, n_values: int) -> np.ndarray:
    """Return the half-width of the 95% confidence band at each lag, using Bartlett's formula."""
    variance = (2 * np.cumsum(acf[:-1] ** 2) - 1) / n_values
    return np.concatenate([0 * acf[:1], _Z_95 * np.sqrt(variance)])


def white_noise_band(correlations: np.ndarray, n_values: int) -> np.ndarray:
    return _Z_95 / np.sqrt(np.full(len(correlations), n_values))


def partial_autocorrelations(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute the PACF by Durbin-Levinson recursion at lags 0 to ``max_lag``, capped below half the series length."""
    acf = autocorrelations(values, min(max_lag, (len(values) - 1) // 2))
    pacf = acf.copy()
    coefficients = np.zeros(len(acf))
    residual_variance = 1.0
    for lag in range(1, len(acf)):
        prev_coefficients = coefficients[1:lag]
        pacf[lag] = coefficients[lag] = (
            acf[lag] - prev_coefficients @ acf[lag - 1 : 0 : -1]
        ) / residual_variance
        prev_coefficients -= pacf[lag] * prev_coefficients[::-1]
        residual_variance *= 1 - pacf[lag] ** 2
    return pacf


def lag_correlations(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute Pearson correlations at lags 1 to ``max_lag``, using each segment's own mean and variance."""
    max_lag = min(max_lag, len(values) - 1)
    pair_mask = _lagged_view(np.ones(len(values)), max_lag)[1:]
    n_pairs = pair_mask.sum(axis=1, keepdims=True)

    def center(segments: np.ndarray) -> np.ndarray:
        # Subtract the first value so that a constant segment becomes exactly 0.
        shifted = (segments - segments[:, :1]) * pair_mask
        return (shifted - shifted.sum(axis=1, keepdims=True) / n_pairs) * pair_mask

    earlier = center(values[np.newaxis])
    later = center(_lagged_view(values, max_lag)[1:])
    denominator = np.sqrt(
        np.einsum("kt,kt->k", earlier, earlier) * np.einsum("kt,kt->k", later, later)
    )
    return np.einsum("kt,kt->k", earlier, later) / np.where(
        denominator > 0, denominator, np.nan
    )
