"""Grouped linear models: one per category, and one per test month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    stack,
    trunc,
    when,
)

from shelfcast.defaults import FEATURES, LABEL
from shelfcast.functions.dates import year_month
from shelfcast.functions.errors import clip_negative, wape
from shelfcast.models.least_squares import pool, prediction, product_sums, solve
from shelfcast.models.linear import INTERCEPT
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import TRAIN


def weights_by_term(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight_map = map_from_arrays(lit([INTERCEPT, *FEATURES]), "weights")
    return models.select(*keys, explode(weight_map).alias("term", "weight"))


def _is_train() -> Column:
    return col("split_name") == TRAIN.name


def fit_category_models(df: DataFrame) -> DataFrame:
    """Fit ``weights`` for each category with training rows, and add ``global_weights`` fitted on all training rows."""
    sums = materialize(
        pool(product_sums(df.filter(_is_train()), "category"), ["category"])
    )
    global_weights = solve(pool(sums, []), []).select("weights").scalar()
    return solve(sums, ["category"]).withColumn("global_weights", global_weights)


def compare_category_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute train RMSE and test MAE per category, for both the category model and the global model."""
    is_category_model = col("is_own")
    predicted = col("predicted")

    def train_rmse(model_filter: Column) -> Column:
        return sqrt(
            avg(when(model_filter & _is_train(), (predicted - col(LABEL)) ** 2))
        )

    def test_mae(model_filter: Column) -> Column:
        return avg(
            when(
                model_filter & ~_is_train(),
                F.abs(clip_negative(predicted) - col(LABEL)),
            )
        )

    # Score the models on separate rows: one expression for both generates too much code for the JVM to JIT-compile.
    stacked_models = stack(
        lit(2), lit(True), "weights", lit(False), "global_weights"
    ).alias("is_own", "model")
    return (
        lookup_join(df, models.select("category", stacked_models), ["category"])
        .withColumn("predicted", prediction("model"))
        .groupBy("category")
        .agg(
            count_if(is_category_model & _is_train()).alias("train_rows"),
            count_if(is_category_model & ~_is_train()).alias("test_rows"),
            train_rmse(is_category_model).alias("own_train_rmse"),
            train_rmse(~is_category_model).alias("global_train_rmse"),
            test_mae(is_category_model).alias("own_test_mae"),
            test_mae(~is_category_model).alias("global_test_mae"),
        )
    )


def rolling_origin_backtest(df: DataFrame) -> DataFrame:
    """Evaluate each test month with a model fitted on all earlier rows. ``df`` is scanned twice."""
    # Training rows get a null month, which sorts before every test month.
    with_month = df.withColumn("month", when(~_is_train(), trunc("sale_date", "month")))
    expanding_window = (
        Window.partitionBy("cell")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_sums = pool(product_sums(with_month, "month"), ["month"])
    preceding_sums = monthly_sums.withColumn(
        "product_sum", F.sum("product_sum").over(expanding_window)
    )
    return (
        lookup_join(
            with_month.filter(~_is_train()),
            materialize(solve(preceding_sums, ["month"])),
            ["month"],
        )
        .withColumn(
            "abs_error", F.abs(clip_negative(prediction("weights")) - col(LABEL))
        )
        .groupBy("month", "fit_rows")
        .agg(
            count("*").alias("scored_rows"),
            avg("abs_error").alias("mae"),
            coalesce(wape(F.abs(LABEL)), lit(0.0)).alias("wape"),
        )
        .select(
            year_month("month").alias("year_month"),
            "fit_rows",
            "scored_rows",
            "mae",
            "wape",
        )
    )
