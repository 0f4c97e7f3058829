"""Test that an incremental refresh shuffles only the stored rows near a change."""

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit

from shelfcast.operators import changes
from shelfcast.operators.features import Splits, build_feature_rows
from shelfcast.sources.scratch import materialize
from tests.builders import make_calendar, nth_day, make_sales_df
from tests.expectations import assert_tables_equal

BUILT_AT = datetime(2024, 1, 1, tzinfo=UTC)


def test_incremental_refresh_does_not_join_unaffected_history(spark, monkeypatch):
    calendar = make_calendar(spark)
    join_inputs = []
    original_join = changes.even_lookup_join
    monkeypatch.setattr(
        changes,
        "even_lookup_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )

    def build_features(sales_df):
        return materialize(
            build_feature_rows(
                sales_df, calendar, Splits.of_sales(sales_df, calendar, nth_day(100))
            )
        )

    initial_sales_df = make_sales_df(spark, A=range(130), B=[2] * 130, Gone=[3] * 130)
    initial_sales_df = initial_sales_df.withColumn(
        "received_at", lit(BUILT_AT - timedelta(1))
    )
    late_sales_df = make_sales_df(spark, A=[None] * 125 + [5] * 9).withColumn(
        "received_at", lit(BUILT_AT)
    )
    stored_df = build_features(initial_sales_df)
    sales_df = initial_sales_df.filter("sku_id != 'Gone'").union(late_sales_df)
    changes_df = materialize(
        changes.feature_changes(stored_df, sales_df, calendar, nth_day(100), BUILT_AT)
    )

    assert_tables_equal(
        changes.apply_changes(stored_df, changes_df), build_features(sales_df)
    )
    assert [df.filter("sku_id != 'Gone'").count() for df in join_inputs] == [5, 2 * 10]
