"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from shelfcast.defaults import FEATURES, LABEL
from shelfcast.models.linear import fit_linear
from shelfcast.models.many_linear import compare_category_models, fit_category_models
from shelfcast.operators.encoding import filter_complete_rows
from shelfcast.operators.error_analysis import sku_monthly_view, top_sku_comparison
from shelfcast.operators.features import build_feature_rows
from shelfcast.plans.features import stored_inputs
from shelfcast.queries import accuracy, calendars, features, forecasts, series
from shelfcast.queries.shop import ShopDataset
from shelfcast.sources.readers import create_local_dataframe
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DAILY_COMPARISON, MONTHLY_COMPARISON, TRAIN

# Methods whose bytecode exceeds this size are interpreted by the JVM instead of JIT-compiled.
JIT_BYTECODE_LIMIT = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_feature_rows_shuffle_only_sparse_aggregates_and_avoid_python_udfs(
    spark, awkward_shop, plan_of
):
    shop = ShopDataset(spark, awkward_shop)
    plan = plan_of(build_feature_rows(shop.sales, shop.calendar))
    post_explode_plan = plan[: plan.index("Generate")]
    assert not re.search("Exchange|Sort|Window", post_explode_plan)
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|Arrow|received_at", plan)


def test_largest_generated_method_stays_under_jit_limit(
    spark, configure, awkward_shop, plan_of
):
    configure("spark.sql.adaptive.enabled", False)
    inputs_df = filter_complete_rows(features.model_inputs(spark, awkward_shop))
    generated_code = plan_of(
        compare_category_models(inputs_df, materialize(fit_category_models(inputs_df))),
        "codegen",
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_BYTECODE_LIMIT
    )


def test_matched_days_pushes_down_latest_run_filter_and_avoids_broadcast(
    spark, awkward_shop, plan_of
):
    plan = plan_of(accuracy.compare_matched_days(spark, awkward_shop), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(issued_at", plan)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [series.moving_averages, series.seasonal_decomposition, series.autocorrelation],
)
def test_query_shuffles_by_series_key_once(spark, awkward_shop, plan_of, query):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(series_",
                plan_of(query(spark, awkward_shop)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [series.autocorrelation, series.lag_correlation, forecasts.walk_forward_daily],
)
def test_python_udf_is_evaluated_once_per_row(spark, awkward_shop, plan_of, query):
    assert plan_of(query(spark, awkward_shop)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("view", [sku_monthly_view, top_sku_comparison])
def test_top_n_per_model_is_applied_before_shuffle(spark, plan_of, view):
    monthly_df = create_local_dataframe(
        spark,
        [("m", 30, "A", "2023-01", 1.0, 1.0, 0.0, 0.0)] * 9,
        MONTHLY_COMPARISON.schema,
    )
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(view(monthly_df, ["model_type"]))
    )


@pytest.mark.parametrize(
    "query", [features.calendar_days, calendars.period_uplift, series.calendar_heatmap]
)
def test_range_and_grid_queries_avoid_nested_loop_joins(
    spark, awkward_shop, plan_of, query
):
    assert not re.search("NestedLoop|Cartesian", plan_of(query(spark, awkward_shop)))


@pytest.mark.parametrize("query", [series.resample_daily, series.weekday_profile])
def test_all_series_levels_share_one_file_scan(spark, awkward_shop, plan_of, query):
    assert plan_of(query(spark, awkward_shop)).count("FileScan") == 1


def test_stored_inputs_add_derived_features_without_shuffle_join(
    spark, awkward_shop, plan_of
):
    shop = ShopDataset(spark, awkward_shop)
    plan = plan_of(stored_inputs(shop.store_with(shop.splits.train).current(), TRAIN))
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|FileScan parquet [^ ]*qty_lag", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        features.build_feature_splits,
        features.model_inputs,
        forecasts.walk_forward_backtest,
    ],
)
def test_feature_jobs_scan_sales_once(spark, awkward_shop, monkeypatch, query):
    sales_df = ShopDataset(spark, awkward_shop).sales
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        ShopDataset, "sales", sales_df.mapInArrow(count_rows, sales_df.schema)
    )
    assert query(spark, awkward_shop).count() > 0
    assert rows_read.value == sales_df.count()


def test_global_linear_fit_is_single_pass_without_python_udfs(
    spark, plan_of, monkeypatch
):
    train_df = spark.range(50).withColumns(
        {name: col("id") * 1.0 for name in (*FEATURES, LABEL)}
    )
    plans = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    fit_linear(train_df, dict.fromkeys(FEATURES, 0.0))
    assert len(plans) == 1 and not re.search("Python|Arrow", plans[0])


def test_global_linear_fit_aggregates_use_whole_stage_codegen(
    spark, configure, plan_of, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    train_df = spark.range(50).withColumns(
        {name: col("id") * 1.0 for name in (*FEATURES, LABEL)}
    )
    plans = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: plans.append(plan_of(df)) or original_collect(df),
    )
    fit_linear(train_df, dict.fromkeys(FEATURES, 0.0))
    assert (
        len(re.findall(r"\*\(\d+\) HashAggregate", plans[0]))
        == plans[0].count("HashAggregate")
        == 2
    )
