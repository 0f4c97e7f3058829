"""Test that results are unchanged when shuffle outputs and cached data are recomputed after executor loss."""

import pytest

from shelfcast.operators.joins import MAX_BROADCAST_BYTES_KEY
from shelfcast.queries import features, forecasts, profiles


def simulate_executor_loss(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        features.model_inputs,
        forecasts.forecast_beyond_sales,
        profiles.sales_with_products,
        profiles.category_share,
    ],
)
def test_partition_dependent_steps_recompute_deterministically(
    spark, configure, awkward_shop, query
):
    configure(MAX_BROADCAST_BYTES_KEY, 0)
    result_df = query(spark, awkward_shop)
    before = result_df.collect()
    simulate_executor_loss(spark)
    assert sorted(result_df.collect(), key=repr) == sorted(before, key=repr)
