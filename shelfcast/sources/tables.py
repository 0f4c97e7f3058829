"""Declared schemas of the tables that jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()


@dataclass(frozen=True)
class Table:
    """A table's name and schema. ``headers`` maps column names to their aliases in raw files."""

    name: str
    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw inputs.

_SALE_FIELDS = {
    "sale_date": DATE,
    "sku_id": STRING,
    "category": STRING,
    "quantity": DOUBLE,
}
_PRODUCT_FIELDS = {"sku_id": STRING, "product_category": STRING, "price": DOUBLE}
_RAW_LINE_FIELDS = {"file_name": STRING, "line_no": LONG, "line_text": STRING}

SALES = Table("sku_sales", _build_schema(**_SALE_FIELDS), {"sale_date": "date"})
RECEIVED_SALES = Table(
    "sku_sales", _build_schema(**_SALE_FIELDS, received_at=TIMESTAMP), SALES.headers
)
PRODUCTS = Table(
    "products",
    _build_schema(**_PRODUCT_FIELDS),
    {
        "sku_id": "SKU ID",
        "product_category": "product category",
        "price": "price in birr",
    },
)
CALENDAR_EVENTS = Table(
    "calendar_events",
    _build_schema(event_date=DATE, event_name=STRING, is_holiday=INT),
    {"event_date": "date"},
)
FASTING_PERIODS = Table(
    "fasting_periods",
    _build_schema(fasting_name=STRING, start_date=DATE, end_date=DATE),
)
SALES_EXPORT = Table("sales_export", _build_schema(**_RAW_LINE_FIELDS))
PRODUCT_EXPORT = Table("product_export", _build_schema(**_RAW_LINE_FIELDS))
ISSUED_FORECASTS = Table(
    "issued_forecasts",
    _build_schema(
        sku_id=STRING,
        forecast_date=DATE,
        predicted_qty=LONG,
        model_type=STRING,
        issued_at=TIMESTAMP,
    ),
)

# Saved models.

_TREE_NODE_SCHEMA = _build_schema(
    feature=STRING, threshold=DOUBLE, left_pos=INT, right_pos=INT, leaf_value=DOUBLE
)

WEIGHTS = Table(
    "stored_weights", _build_schema(term=STRING, weight=DOUBLE, fill_value=DOUBLE)
)
TREE_NODES = Table(
    "stored_trees", _build_schema(tree_id=LONG, nodes=ArrayType(_TREE_NODE_SCHEMA))
)
TREE_FILL_VALUES = Table(
    "tree_fill_values", _build_schema(term=STRING, fill_value=DOUBLE)
)

# Feature tables.

_FEATURE_SCHEMA = _build_schema(
    sku_id=STRING,
    sale_date=DATE,
    split_name=STRING,
    category=STRING,
    daily_qty=DOUBLE,
    day_of_week=INT,
    is_weekend=INT,
    day_of_year=INT,
    qty_lag_1=DOUBLE,
    qty_lag_7=DOUBLE,
    qty_lag_14=DOUBLE,
    qty_roll_7=DOUBLE,
    qty_roll_14=DOUBLE,
    is_holiday=INT,
    days_to_holiday=INT,
    days_since_holiday=INT,
    is_fasting=INT,
    target_qty=DOUBLE,
)

TRAIN = Table("train", _FEATURE_SCHEMA, SALES.headers)
TEST = Table("test", _FEATURE_SCHEMA, SALES.headers)

# Training job outputs.

_HOLDOUT_FIELDS = {"sku_id": STRING, "sale_date": DATE, "target_qty": DOUBLE}

LINEAR_FIT = Table(
    "linear_fit",
    _build_schema(
        term=STRING,
        weight=DOUBLE,
        fill_value=DOUBLE,
        train_rows=LONG,
        train_rmse=DOUBLE,
    ),
)
BOOSTED_HOLDOUT = Table(
    "boosted_holdout",
    _build_schema(**_HOLDOUT_FIELDS, predicted_qty=DOUBLE, holdout_mae=DOUBLE),
)
TWO_STAGE_HOLDOUT = Table(
    "two_stage_holdout",
    _build_schema(
        **_HOLDOUT_FIELDS,
        sale_probability=DOUBLE,
        size_if_sold=DOUBLE,
        predicted_qty=DOUBLE,
    ),
)
DEPTH_TUNING = Table(
    "depth_tuning",
    _build_schema(
        max_depth=INT,
        fit_rows=LONG,
        validation_rows=LONG,
        baseline_mae=DOUBLE,
        validation_mae=DOUBLE,
        is_best=BOOLEAN,
    ),
)

# Forecasts and their comparisons with actual demand.

_RUN_FIELDS = {"model_type": STRING, "horizon_days": INT}
_ERROR_FIELDS = {"abs_error": DOUBLE, "pct_error": DOUBLE}
_DAILY_FORECAST_FIELDS = {
    "sku_id": STRING,
    "forecast_date": DATE,
    "predicted_qty": LONG,
    "year_month": STRING,
}
_MONTHLY_FORECAST_FIELDS = {
    "sku_id": STRING,
    "year_month": STRING,
    "predicted_qty": LONG,
    "n_days": LONG,
}
_DAILY_COMPARISON_FIELDS = {
    "sku_id": STRING,
    "forecast_date": DATE,
    "year_month": STRING,
    "predicted_qty": LONG,
    "target_qty": DOUBLE,
    **_ERROR_FIELDS,
}
_MONTHLY_COMPARISON_FIELDS = {
    "sku_id": STRING,
    "year_month": STRING,
    "predicted_monthly_qty": DOUBLE,
    "actual_monthly_qty": DOUBLE,
    **_ERROR_FIELDS,
}

FORECAST_FILE = Table(
    "forecast",
    _build_schema(sku_id=STRING, forecast_date=DATE, predicted_qty=LONG),
    {"forecast_date": "date"},
)
DAILY_FORECAST = Table(
    "daily_forecast", _build_schema(**_RUN_FIELDS, **_DAILY_FORECAST_FIELDS)
)
MONTHLY_FORECAST = Table(
    "monthly_forecast", _build_schema(**_RUN_FIELDS, **_MONTHLY_FORECAST_FIELDS)
)
PUBLISHED_DAILY = Table(
    "published_daily",
    _build_schema(model_type=STRING, **_DAILY_FORECAST_FIELDS, issued_at=TIMESTAMP),
)
PUBLISHED_MONTHLY = Table(
    "published_monthly",
    _build_schema(model_type=STRING, **_MONTHLY_FORECAST_FIELDS, issued_at=TIMESTAMP),
)
BACKTEST_MONTHLY = Table(
    "backtest_monthly", _build_schema(**_MONTHLY_COMPARISON_FIELDS)
)
DAILY_COMPARISON = Table(
    "daily_comparison", _build_schema(**_RUN_FIELDS, **_DAILY_COMPARISON_FIELDS)
)
MONTHLY_COMPARISON = Table(
    "monthly_comparison", _build_schema(**_RUN_FIELDS, **_MONTHLY_COMPARISON_FIELDS)
)

# Incrementally maintained tables.

_DAILY_SALES_FIELDS = {
    "sale_date": DATE,
    "sku_id": STRING,
    "category": STRING,
    "daily_qty": DOUBLE,
    "n_rows": LONG,
}

# ``origin_path`` is the path a file was first loaded from. It is the file's stable ID, even if copies appear elsewhere.
_LINEAGE_FIELDS = {"origin_path": STRING}
_FILE_VERSION_SCHEMA = _build_schema(
    load_no=LONG,
    change_type=STRING,
    file_name=STRING,
    file_path=STRING,
    **_LINEAGE_FIELDS,
    last_line_no=LONG,
    content_hash=LONG,
    n_records=LONG,
)
_LINE_COUNT_FIELDS = {"file_name": STRING, "n_accepted": LONG, "n_rejected": LONG}

SALES_FILES = Table("sales_files", _FILE_VERSION_SCHEMA)
PRODUCT_FILES = Table("product_files", _FILE_VERSION_SCHEMA)
LOADED_SALES = Table(
    "loaded_sales", _build_schema(file_name=STRING, **_SALE_FIELDS, **_LINEAGE_FIELDS)
)
SALES_QUARANTINE = Table(
    "sales_quarantine",
    _build_schema(**_RAW_LINE_FIELDS, reason=STRING, **_LINEAGE_FIELDS),
)
SALES_LEDGER = Table(
    "sales_ledger",
    _build_schema(
        **_LINE_COUNT_FIELDS,
        total_qty=DOUBLE,
        first_date=DATE,
        last_date=DATE,
        **_LINEAGE_FIELDS,
    ),
)
LOADED_PRODUCTS = Table(
    "loaded_products",
    _build_schema(file_name=STRING, line_no=LONG, **_PRODUCT_FIELDS, **_LINEAGE_FIELDS),
)
PRODUCT_QUARANTINE = Table(
    "product_quarantine",
    _build_schema(**_RAW_LINE_FIELDS, reason=STRING, **_LINEAGE_FIELDS),
)
PRODUCT_LEDGER = Table(
    "product_ledger", _build_schema(**_LINE_COUNT_FIELDS, **_LINEAGE_FIELDS)
)
MERGED_SALES = Table(
    "merged_daily_sales",
    _build_schema(**_DAILY_SALES_FIELDS, n_deliveries=LONG, last_received_at=TIMESTAMP),
)
STREAMED_SALES = Table(
    "streamed_daily_sales", _build_schema(**_DAILY_SALES_FIELDS, late_qty=DOUBLE)
)
LATEST_FEATURES = Table(
    "latest_sku_features",
    _build_schema(
        sku_id=STRING,
        feature_date=DATE,
        qty_lag_1=DOUBLE,
        qty_lag_7=DOUBLE,
        qty_lag_14=DOUBLE,
        qty_roll_7=DOUBLE,
        qty_roll_14=DOUBLE,
        sku_avg_28d=DOUBLE,
        sku_std_28d=DOUBLE,
        recent_qty=ArrayType(DOUBLE),
    ),
)
TRACKED_FORECASTS = Table(
    "tracked_forecasts",
    _build_schema(
        model_type=STRING,
        sku_id=STRING,
        year_month=STRING,
        predicted_monthly_qty=LONG,
        forecast_dates=ArrayType(DATE),
    ),
)
FORECAST_TRACKING = Table(
    "forecast_tracking",
    _build_schema(
        model_type=STRING,
        sku_id=STRING,
        year_month=STRING,
        n_rows=LONG,
        sold_qty=DOUBLE,
        predicted_monthly_qty=LONG,
        is_exceeded=BOOLEAN,
    ),
)

# Nightly forecast log, demand quantiles, per-SKU smoothing models and feature contributions.

_FORECAST_LOG_FIELDS = {"run_date": DATE, "sku_id": STRING, "predicted_qty": DOUBLE}
_SMOOTHING_FIT_FIELDS = {"alpha": DOUBLE, "gamma": DOUBLE, "fit_rmse": DOUBLE}

FORECAST_LOG = Table("forecast_log", _build_schema(**_FORECAST_LOG_FIELDS))
SETTLED_FORECASTS = Table(
    "settled_forecasts", _build_schema(**_FORECAST_LOG_FIELDS, actual_qty=DOUBLE)
)
QUANTILE_LEAVES = Table(
    "quantile_leaves",
    _build_schema(horizon_days=INT, leaf=DOUBLE, ratios=ArrayType(DOUBLE)),
)
QUANTILE_HOLDOUT = Table(
    "quantile_holdout",
    _build_schema(
        sku_id=STRING,
        sale_date=DATE,
        horizon_days=INT,
        actual_qty=DOUBLE,
        p10_qty=DOUBLE,
        p50_qty=DOUBLE,
        p90_qty=DOUBLE,
    ),
)
SMOOTHING_MODELS = Table(
    "smoothing_models",
    _build_schema(
        sku_id=STRING,
        last_date=DATE,
        **_SMOOTHING_FIT_FIELDS,
        level=DOUBLE,
        weekday_effects=ArrayType(DOUBLE),
    ),
)
SMOOTHING_FORECAST = Table(
    "smoothing_forecast",
    _build_schema(
        sku_id=STRING,
        demand_date=DATE,
        **_SMOOTHING_FIT_FIELDS,
        predicted_qty=DOUBLE,
        actual_qty=DOUBLE,
    ),
)
BACKTEST_EXPLANATION = Table(
    "backtest_explanation",
    _build_schema(
        sku_id=STRING,
        year_month=STRING,
        term=STRING,
        n_days=LONG,
        contribution_qty=DOUBLE,
        mean_abs_contribution=DOUBLE,
    ),
)

# Planning: cleaned demand history, cold-start forecasts for new products and hierarchically reconciled forecasts.

CLEANED_DEMAND = Table(
    "cleaned_demand",
    _build_schema(
        sku_id=STRING,
        sale_date=DATE,
        daily_qty=DOUBLE,
        day_status=STRING,
        cleaned_qty=DOUBLE,
    ),
)
NEW_PRODUCT_PEERS = Table(
    "new_product_peers",
    _build_schema(sku_id=STRING, peer_no=INT, peer_id=STRING, price_gap=DOUBLE),
)
NEW_PRODUCT_FORECAST = Table(
    "new_product_forecast",
    _build_schema(
        sku_id=STRING,
        forecast_date=DATE,
        n_peers=INT,
        nearest_sku_id=STRING,
        predicted_qty=DOUBLE,
    ),
)
RECONCILED_FORECAST = Table(
    "reconciled_forecast",
    _build_schema(
        model_type=STRING,
        forecast_date=DATE,
        series_level=STRING,
        series_id=STRING,
        base_qty=DOUBLE,
        reconciled_qty=DOUBLE,
    ),
)
