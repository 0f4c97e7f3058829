"""Tests for the NumPy kernels against their textbook definitions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.kernels.arrays import map_lists
from shelfcast.kernels.correlation import (
    autocorrelations,
    lag_correlations,
    partial_autocorrelations,
)

QUANTITIES_STRATEGY = st.lists(
    st.integers(-30, 300).map(lambda n: n / 10), min_size=1, max_size=60
).map(np.array)
deterministic_settings = settings(derandomize=True, deadline=None, database=None)


def test_correlations_match_known_values():
    values = np.arange(1.0, 6.0)
    assert autocorrelations(values, 2) == pytest.approx([1, 0.4, -0.1])
    assert partial_autocorrelations(values, 40) == pytest.approx(
        [1, 0.4, -0.309524], abs=1e-6
    )
    assert lag_correlations(values, 90) == pytest.approx([1, 1, 1, np.nan], nan_ok=True)


@deterministic_settings
@given(QUANTITIES_STRATEGY)
def test_lag_correlations_match_pearson(values):
    expected = [
        (
            np.corrcoef(values[k:], values[:-k])[0, 1]
            if np.ptp(values[k:]) and np.ptp(values[:-k])
            else np.nan
        )
        for k in range(1, min(len(values), 21))
    ]
    np.testing.assert_allclose(lag_correlations(values, 20), expected, atol=1e-9)


@deterministic_settings
@given(QUANTITIES_STRATEGY)
def test_autocorrelations_are_offset_and_scale_invariant(values):
    np.testing.assert_allclose(
        autocorrelations(3 * values + 1000, 20), autocorrelations(values, 20), atol=1e-9
    )


def test_correlation_is_undefined_for_constant_or_empty_series():
    for kernel in (autocorrelations, partial_autocorrelations):
        assert np.isnan(kernel(np.full(9, 0.1), 3)).all()
        assert len(kernel(np.array([]), 3)) == 0


def test_map_lists_respects_slices_and_converts_nan_to_null():
    list_array = pa.array([[9.0], [], [1.0, None]]).slice(1)
    assert map_lists(lambda values: values * 2, list_array).to_pylist() == [
        [],
        [2.0, None],
    ]
