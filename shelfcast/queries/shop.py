"""Input tables for a single shop, and the intermediate results shared by multiple queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.calendars import Calendar
from shelfcast.operators.comparison import compare_daily, get_latest_runs
from shelfcast.operators.encoding import model_inputs
from shelfcast.operators.features import Splits, build_label_rows, train_and_test_rows
from shelfcast.operators.panel import materialize_sales_by_sku
from shelfcast.plans.features import read_calendar, write_splits
from shelfcast.sources import tables
from shelfcast.sources.readers import Inputs
from shelfcast.sources.store import Store


class ShopDataset:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = Inputs(spark, data_dir)

    @cached_property
    def sales(self) -> DataFrame:
        return self.inputs.read(tables.SALES)

    @cached_property
    def products(self) -> DataFrame:
        return self.inputs.read(tables.PRODUCTS)

    @cached_property
    def events(self) -> DataFrame:
        return self.inputs.read(tables.CALENDAR_EVENTS)

    @cached_property
    def periods(self) -> DataFrame:
        return self.inputs.read(tables.FASTING_PERIODS)

    @cached_property
    def calendar(self) -> Calendar:
        return read_calendar(self.inputs)

    @cached_property
    def forecasts(self) -> DataFrame:
        """Forecasts from the latest issued run of each model."""
        return get_latest_runs(self.inputs.read(tables.ISSUED_FORECASTS))

    @cached_property
    def gathered_sales(self) -> DataFrame:
        return materialize_sales_by_sku(self.sales)

    @cached_property
    def splits(self) -> Splits:
        return Splits.of_sales(self.gathered_sales, self.calendar)

    @cached_property
    def test_labels(self) -> DataFrame:
        return build_label_rows(self.gathered_sales, self.splits.test)

    def model_inputs(self, splits: Splits) -> DataFrame:
        return model_inputs(self.gathered_sales, self.calendar, splits)

    def train_and_test_rows(self, splits: Splits) -> tuple[DataFrame, DataFrame]:
        return train_and_test_rows(self.gathered_sales, self.calendar, splits)

    def pairs(self) -> DataFrame:
        """Join the latest forecasts to the test labels."""
        return compare_daily(self.forecasts, self.test_labels)

    def store_with(self, splits: Splits) -> Store:
        """Create a temporary store containing the train table, the test table or both, as input for a job."""
        store = Store.temporary(self.inputs.spark)
        with store.transaction() as txn:
            write_splits(txn, *self.train_and_test_rows(splits))
        return store
