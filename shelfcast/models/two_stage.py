"""A two-stage (hurdle) model for intermittent demand: sale probability times expected quantity given a sale."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.defaults import LABEL
from shelfcast.functions.errors import clip_negative
from shelfcast.models.common import require_rows
from shelfcast.models.packed_trees import PackedRows, needs_packing
from shelfcast.models.tree_features import WORKING_COLUMNS, TreeInputs, feature_stages
from shelfcast.session import run_concurrently


@dataclass(frozen=True)
class ForestSettings:
    n_trees: int = 12
    max_depth: int = 7
    min_leaf_rows: int = 20
    seed: int = 42


@dataclass(frozen=True)
class TwoStageModel:
    """Two random forests. Leaf values are label means, so probabilities lie in [0, 1] and sizes are non-negative."""

    chance: PipelineModel
    size: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``sale_probability``, ``size_if_sold`` and their product to complete model inputs."""
        for stage in (self.chance, self.size):
            df = stage.transform(df).drop(*WORKING_COLUMNS)
        return df.withColumn(
            "predicted_qty", col("sale_probability") * col("size_if_sold")
        )


def fit_two_stage(
    train: DataFrame, settings: ForestSettings = ForestSettings()
) -> TwoStageModel:
    """Fit both stages on complete model inputs, which should be materialized."""
    require_rows(train)
    is_sold = col(LABEL) > 0
    # If there are no positive labels, train the size model on all rows so that it predicts 0.
    size_train = train if train.filter(is_sold).isEmpty() else train.filter(is_sold)

    def fit_stage(df: DataFrame, label: Column, prediction_col: str) -> PipelineModel:
        return PipelineModel(
            [*feature_stages(), _fit_forest(df, label, prediction_col, settings)]
        )

    fit_tasks = [
        lambda: fit_stage(train, is_sold.cast("double"), "sale_probability"),
        lambda: fit_stage(size_train, clip_negative(LABEL), "size_if_sold"),
    ]
    return TwoStageModel(*run_concurrently(train.sparkSession, fit_tasks))


def _fit_forest(
    df: DataFrame, label: Column, prediction_col: str, settings: ForestSettings
) -> RandomForestRegressionModel:
    params = {
        "predictionCol": prediction_col,
        "numTrees": settings.n_trees,
        "maxDepth": settings.max_depth,
    }
    if needs_packing(df.count(), settings.n_trees):
        binning, _ = feature_stages()
        with PackedRows.of(
            binning.transform(df), label=label, draw=F.hash(*df.columns)
        ) as packed:
            trees = packed.grow_forest(
                settings.n_trees,
                settings.max_depth,
                settings.min_leaf_rows,
                settings.seed,
            )
            return packed.as_model(
                RandomForestRegressionModel, trees, seed=settings.seed, **params
            )
    inputs = TreeInputs.of(df.withColumn("label", label))
    options = inputs.learner_options(settings.min_leaf_rows)
    return RandomForestRegressor(seed=settings.seed, **params, **options).fit(
        inputs.rows
    )
