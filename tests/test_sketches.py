"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np

from shelfcast.defaults import FEATURES
from shelfcast.queries import accuracy, accuracy_sql, features, profiles
from tests.expectations import assert_tables_equal, run_duckdb_query


def assert_near_quantile(values, percentile, n_values, estimate):
    assert n_values == len(values)
    assert np.isclose(values, estimate, rtol=1e-9).any()
    assert 100 * np.mean(values < estimate - 1e-9) <= percentile + 0.5
    assert 100 * np.mean(values <= estimate + 1e-9) >= percentile - 0.5


def test_approx_feature_quantiles_are_within_tolerance(
    spark, awkward_shop, expected_inputs
):
    rows = features.approx_feature_quantiles(spark, awkward_shop).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 2 * len(FEATURES) * 4
    for split_name, feature, *quantile_stats in rows:
        assert_near_quantile(
            expected_inputs[expected_inputs.split_name == split_name][feature].dropna(),
            *quantile_stats
        )


def test_approx_error_quantiles_are_within_tolerance(
    spark, awkward_shop, expected_inputs
):
    comparison = run_duckdb_query(
        accuracy_sql.DAILY_COMPARISON, awkward_shop
    ).to_pandas()
    error_groups = comparison.merge(
        expected_inputs[["sku_id", "category"]].drop_duplicates()
    ).groupby(["model_type", "category"])
    rows = accuracy.approx_error_quantiles(spark, awkward_shop).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 3 * len(error_groups)
    for model_type, category, *quantile_stats in rows:
        assert_near_quantile(
            error_groups.get_group((model_type, category)).abs_error, *quantile_stats
        )


def test_approx_active_skus_is_exact_at_low_cardinality(spark, awkward_shop):
    exact_count_sql = """
        SELECT category, coalesce(month, 'all') AS year_month, count(*) AS n_rows, count(DISTINCT sku_id) AS approx_skus
        FROM (SELECT *, strftime(sale_date, '%Y-%m') AS month FROM sku_sales)
        WHERE sale_date IS NOT NULL AND sku_id IS NOT NULL AND category IS NOT NULL
        GROUP BY category, ROLLUP (month)
    """
    assert_tables_equal(
        profiles.approx_active_skus(spark, awkward_shop),
        run_duckdb_query(exact_count_sql, awkward_shop),
    )
