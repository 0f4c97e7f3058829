"""Feature definitions and business settings shared by all jobs."""

from datetime import date

LABEL = "target_qty"

# Model features in the order that saved models expect. The first twelve are stored in the train
# and test tables; the last three depend on the split and are added when a model needs them.
BASE_FEATURES = (
    "day_of_week",
    "is_weekend",
    "day_of_year",
    "qty_lag_1",
    "qty_lag_7",
    "qty_lag_14",
    "qty_roll_7",
    "qty_roll_14",
    "is_holiday",
    "days_to_holiday",
    "days_since_holiday",
    "is_fasting",
)
FEATURES = (*BASE_FEATURES, "sku_avg_28d", "sku_std_28d", "category_te")

# Features derived from the date alone.
CALENDAR_FEATURES = (
    "day_of_week",
    "day_of_year",
    "is_weekend",
    "is_holiday",
    "days_to_holiday",
    "days_since_holiday",
    "is_fasting",
)

# Lag offsets and window sizes for the history features, in days.
LAGS = (1, 7, 14)
ROLLING_DAYS = (7, 14)
STATS_DAYS = 28
WARM_UP_DAYS = max(*LAGS, *ROLLING_DAYS)

# Weekend definitions, with Monday as day 0.
SUNDAY_ONLY = (6,)
SATURDAY_AND_SUNDAY = (5, 6)

# The first day of the test period.
SPLIT_DATE = date(2023, 9, 12)

# Minimum training rows per SKU for backtesting, and minimum complete training rows for forecasting.
MIN_BACKTEST_ROWS = 90
MIN_FORECAST_ROWS = 30

HORIZON_DAYS = 30

# Model type identifiers, used to store models and their forecasts.
TREE_MODEL_TYPE = "hist_gbr"
LINEAR_MODEL_TYPE = "linear"
MODEL_TYPES = (TREE_MODEL_TYPE, LINEAR_MODEL_TYPE)

# Tolerance for floating-point comparisons.
TOLERANCE = 1e-9
