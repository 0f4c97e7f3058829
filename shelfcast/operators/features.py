"""Feature engineering: build train and test rows from sales, with twelve features and next-day demand as the label."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    inline,
    isnotnull,
    struct,
    when,
)

from shelfcast.defaults import CALENDAR_FEATURES, LABEL, SPLIT_DATE, WARM_UP_DAYS
from shelfcast.functions.history import (
    lag_features,
    next_day_target,
    rolling_mean_features,
)
from shelfcast.operators.calendars import Calendar
from shelfcast.operators.panel import Panel, get_sales_span
from shelfcast.operators.spans import Span, date_literal
from shelfcast.session import run_concurrently
from shelfcast.sources.readers import SchemaError, create_local_dataframe
from shelfcast.sources.tables import TEST, TRAIN


@dataclass(frozen=True)
class Splits:
    """Date range of the feature rows, split into train (before ``split_date``) and test (on or after it)."""

    days: Span
    split_date: date = SPLIT_DATE

    @classmethod
    def complete_within(
        cls, panel_span: Span, holiday_span: Span, split_date: date = SPLIT_DATE
    ) -> "Splits":
        """Return splits covering the dates on which all features and the label are available.

        All SKUs share the panel's dates, so this range replaces a null check on every column. Incomplete
        rows are therefore never generated, even if an outlier date extends the panel over a century.
        """
        return cls(
            panel_span.widened(before=-WARM_UP_DAYS, after=-1).overlap(holiday_span),
            split_date,
        )

    @classmethod
    def of_sales(
        cls, sales: DataFrame, calendar: Calendar, split_date: date = SPLIT_DATE
    ) -> "Splits":
        spans = run_concurrently(
            sales.sparkSession, [lambda: get_sales_span(sales), calendar.holiday_span]
        )
        return cls.complete_within(*spans, split_date)

    @property
    def train(self) -> "Splits":
        return Splits(self.days.before(self.split_date), self.split_date)

    @property
    def test(self) -> "Splits":
        return Splits(self.days.since(self.split_date), self.split_date)

    def name_of(self, date_col: Column) -> Column:
        return when(date_col < date_literal(self.split_date), TRAIN.name).otherwise(
            TEST.name
        )

    def first_day_of_split(self, date_col: Column) -> Column:
        return when(
            date_col < date_literal(self.split_date), date_literal(self.days.first)
        ).otherwise(date_literal(self.test.days.first))


def build_panel_for_splits(sales: DataFrame, splits: Splits) -> Panel:
    """Build the panel for only the dates needed to compute the features and labels of ``splits``."""
    return Panel.of_sales(sales, splits.days.widened(before=WARM_UP_DAYS, after=1))


@dataclass(frozen=True)
class StoredFeatures:
    """Stored feature rows reduced to their source data: sparse quantities and one calendar row per date.

    Regenerating the rows from these is far cheaper than shuffling and sorting them.
    """

    rows: DataFrame
    splits: Splits
    dates: DataFrame

    @classmethod
    def of(cls, feature_rows: DataFrame) -> "StoredFeatures":
        """Build from feature rows, validating that all SKUs cover the same contiguous date range.

        Only one row per date is collected to the driver.
        """
        calendar_aggregates = [F.min(name).alias(name) for name in CALENDAR_FEATURES]
        date_summary = (
            feature_rows.groupBy("sale_date", "split_name")
            .agg(count("*").alias("n_rows"), *calendar_aggregates)
            .toArrow()
        )
        days = date_summary["sale_date"].to_pylist()
        split_names = date_summary["split_name"].to_pylist()
        span = Span.between(min(days, default=None), max(days, default=None))
        if len(days) != len(span) or len(date_summary["n_rows"].unique()) > 1:
            raise SchemaError(
                "A feature table must hold every SKU on every one of its days"
            )
        test_days = (
            day
            for day, name in zip(days, split_names, strict=True)
            if name == TEST.name
        )
        splits = Splits(span, min(test_days, default=span.last + timedelta(1)))
        return cls(
            feature_rows,
            splits,
            feature_rows.sparkSession.createDataFrame(
                date_summary.select(["sale_date", *CALENDAR_FEATURES])
            ),
        )

    @property
    def panel(self) -> Panel:
        """The panel, rebuilt in one scan from the labels and, for dates before the first label, the earliest rows."""
        day_no = datediff("sale_date", date_literal(self.splits.days.first))

        def quantity_at_offset(
            offset: int, quantity_col: str, condition: Column
        ) -> Column:
            shifted_date = date_add("sale_date", offset).alias("sale_date")
            return when(
                condition, struct(shifted_date, col(quantity_col).alias("daily_qty"))
            )

        has_nonzero_label = col(LABEL) != 0
        is_early_row = day_no < WARM_UP_DAYS
        warm_up_qty = quantity_at_offset(
            -WARM_UP_DAYS, f"qty_lag_{WARM_UP_DAYS}", is_early_row
        )
        quantities = array(
            warm_up_qty,
            quantity_at_offset(0, "daily_qty", day_no == 0),
            quantity_at_offset(1, LABEL, has_nonzero_label),
        )
        daily = self.rows.filter(has_nonzero_label | is_early_row).select(
            "sku_id", "category", inline(quantities)
        )
        return Panel(
            daily.filter(isnotnull("sale_date")),
            self.splits.days.widened(before=WARM_UP_DAYS, after=1),
        )

    @property
    def has_whole_history(self) -> bool:
        """Whether there are enough days to recover every warm-up quantity from the longest lag feature."""
        return len(self.splits.days) >= WARM_UP_DAYS

    def attach(self, df: DataFrame, span: Span) -> DataFrame:
        """Join the stored calendar features on ``sale_date``."""
        return df.join(span.broadcast_if_short(self.dates), "sale_date")


def with_base_features(
    daily_rows: DataFrame, calendar: Calendar | StoredFeatures, splits: Splits
) -> DataFrame:
    """Add the twelve features, the label and the split name to a panel's daily rows."""
    columns = {
        **lag_features(),
        **rolling_mean_features(),
        LABEL: next_day_target(),
        "split_name": splits.name_of(col("sale_date")),
    }
    return calendar.attach(daily_rows, splits.days).withColumns(columns)


def build_feature_rows(
    sales: DataFrame, calendar: Calendar, splits: Splits | None = None
) -> DataFrame:
    """Build the train and test rows, identified by ``split_name``. Pass e.g. ``splits.test`` to build one split."""
    splits = splits or Splits.of_sales(sales, calendar)
    if not splits.days:
        return create_local_dataframe(sales.sparkSession, [], TRAIN.schema)
    panel = build_panel_for_splits(sales, splits)
    return with_base_features(
        panel.unfold(panel.skus(), splits.days), calendar, splits
    ).select(*TRAIN.columns)


def train_and_test_rows(
    sales: DataFrame, calendar: Calendar, splits: Splits
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`build_feature_rows` as two DataFrames. Both read ``sales``, so it should be materialized first.

    Each SKU's rows are generated contiguously and in date order, so no sort is needed before writing.
    """
    return build_feature_rows(sales, calendar, splits.train), build_feature_rows(
        sales, calendar, splits.test
    )


def build_label_rows(sales: DataFrame, splits: Splits) -> DataFrame:
    """Build only the keys, category and label of :func:`build_feature_rows`, enough to evaluate a forecast."""
    panel = Panel.of_sales(sales, splits.days.widened(after=1))
    daily_rows = panel.unfold(panel.skus(), splits.days)
    return daily_rows.select(
        "sku_id", "sale_date", "category", next_day_target().alias(LABEL)
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into train and test DataFrames by ``split_name``."""
    return df.filter(col("split_name") == TRAIN.name), df.filter(
        col("split_name") == TEST.name
    )
