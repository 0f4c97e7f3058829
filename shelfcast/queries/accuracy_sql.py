"""DuckDB SQL equivalents of the forecast accuracy queries, over views named after the input tables."""

from shelfcast.queries.features_sql import CALENDAR_DAYS, FEATURE_SPLITS
from shelfcast.queries.profiles_sql import build_histogram_sql
from shelfcast.queries.series_sql import DEMAND_CLASSES

LATEST_RUNS = """
SELECT *, strftime(forecast_date, '%Y-%m') AS year_month FROM issued_forecasts
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY model_type)
"""

_TEST_ROWS = f"SELECT *, sale_date AS forecast_date FROM ({FEATURE_SPLITS}) WHERE split_name = 'test'"
_SKU_CATEGORIES = f"SELECT DISTINCT sku_id, category FROM ({FEATURE_SPLITS})"

DAILY_COMPARISON = f"""
SELECT model_type, sku_id, forecast_date, year_month, predicted_qty, target_qty,
       abs(target_qty - predicted_qty) AS abs_error, 100 * abs_error / greatest(target_qty, 1) AS pct_error
FROM ({LATEST_RUNS}) JOIN ({_TEST_ROWS}) USING (sku_id, forecast_date)
"""

MONTHLY_ACTUALS = f"""
SELECT sku_id, strftime(sale_date, '%Y-%m') AS year_month, sum(target_qty) AS actual_monthly_qty
FROM ({_TEST_ROWS}) GROUP BY ALL
"""

MONTHLY_ERRORS = """
abs(actual_monthly_qty - predicted_monthly_qty) AS abs_error,
100 * abs(actual_monthly_qty - predicted_monthly_qty) / greatest(actual_monthly_qty, 1) AS pct_error
"""

MONTHLY_COMPARISON = f"""
SELECT model_type, sku_id, year_month, predicted_monthly_qty, actual_monthly_qty, {MONTHLY_ERRORS}
FROM (SELECT model_type, sku_id, year_month, sum(predicted_qty)::DOUBLE AS predicted_monthly_qty
      FROM ({LATEST_RUNS}) GROUP BY ALL)
JOIN ({MONTHLY_ACTUALS}) USING (sku_id, year_month)
"""

MATCHED_DAYS_COMPARISON = f"""
SELECT *, {MONTHLY_ERRORS}
FROM (SELECT model_type, sku_id, year_month, count(*) AS n_days,
             sum(predicted_qty)::DOUBLE AS predicted_monthly_qty, sum(target_qty) AS actual_monthly_qty
      FROM ({DAILY_COMPARISON}) GROUP BY ALL)
"""

_DAILY_AND_MONTHLY_COMPARISON = f"""
SELECT model_type, 'daily' AS grain, target_qty AS actual, predicted_qty::DOUBLE AS predicted, abs_error, pct_error
FROM ({DAILY_COMPARISON})
UNION ALL
SELECT model_type, 'monthly', actual_monthly_qty, predicted_monthly_qty, abs_error, pct_error
FROM ({MONTHLY_COMPARISON})
"""

FORECAST_METRICS = f"""
SELECT model_type, grain, count(*) AS n_pairs, avg(abs_error) AS mae, avg(pct_error) AS mape,
       100 * sum(abs_error) / nullif(sum(actual), 0) AS wape
FROM ({_DAILY_AND_MONTHLY_COMPARISON}) GROUP BY ALL
"""

ACTUAL_VS_PREDICTED = f"""
SELECT *, max(greatest(actual_qty, predicted_qty)) OVER (PARTITION BY model_type, grain) AS axis_max
FROM (SELECT model_type, grain, round(actual, 6) AS actual_qty, predicted AS predicted_qty, count(*) AS n_pairs
      FROM ({_DAILY_AND_MONTHLY_COMPARISON}) GROUP BY ALL)
"""

ERROR_HISTOGRAM = f"""
SELECT chart AS model_type, bin_no, bin_low, bin_high, n AS n_pairs
FROM ({build_histogram_sql(f"SELECT model_type AS chart, abs_error AS x FROM ({DAILY_COMPARISON})", 50)})
"""

ERROR_BY_HORIZON = f"""
SELECT model_type, (forecast_date - first_date + 1)::INT AS step_no, count(*) AS n_pairs, avg(abs_error) AS mae,
       avg(predicted_qty - target_qty) AS bias, 100 * sum(abs_error) / nullif(sum(target_qty), 0) AS wape,
       100 * sum(sum(abs_error)) OVER so_far / nullif(sum(sum(target_qty)) OVER so_far, 0) AS cumulative_wape
FROM ({DAILY_COMPARISON})
JOIN (SELECT model_type, sku_id, min(forecast_date) AS first_date FROM ({LATEST_RUNS}) GROUP BY ALL)
     USING (model_type, sku_id)
GROUP BY model_type, step_no
WINDOW so_far AS (PARTITION BY model_type ORDER BY step_no)
"""

ERROR_BY_SEGMENT = f"""
SELECT model_type, demand_class,
       CASE WHEN is_holiday = 1 THEN 'holiday' WHEN is_fasting = 1 THEN 'fasting' ELSE 'ordinary' END AS day_type,
       count(*) AS n_pairs, count(DISTINCT sku_id) AS n_skus, avg(abs_error) AS mae,
       100 * sum(abs_error) / nullif(sum(target_qty), 0) AS wape
FROM ({DAILY_COMPARISON}) JOIN ({DEMAND_CLASSES}) USING (sku_id)
JOIN ({CALENDAR_DAYS}) ON calendar_date = forecast_date + 1
GROUP BY ALL
"""

BEST_MODEL_PER_SKU = f"""
WITH common_days AS (
    SELECT *, count(DISTINCT model_type) OVER (PARTITION BY sku_id) AS n_models FROM ({DAILY_COMPARISON})
    QUALIFY count(*) OVER (PARTITION BY sku_id, forecast_date) = n_models),
scores AS (SELECT sku_id, n_models, model_type, count(*) AS n_days, avg(abs_error) AS mae FROM common_days GROUP BY ALL)
SELECT sku_id, n_models::INT AS n_models, n_days, model_type AS best_model, mae AS best_mae,
       lead(mae) OVER ranking AS runner_up_mae
FROM scores WINDOW ranking AS (PARTITION BY sku_id ORDER BY mae, model_type)
QUALIFY row_number() OVER ranking = 1
"""

SKILL_VS_NAIVE = f"""
SELECT model_type, category, count(*) AS n_pairs, avg(abs_error) AS model_mae,
       avg(abs(naive_qty - target_qty)) AS naive_mae, model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM (SELECT *, isodow(forecast_date) AS day_no FROM ({DAILY_COMPARISON}))
JOIN (SELECT sku_id, category, isodow(sale_date) AS day_no, greatest(arg_max(target_qty, sale_date), 0) AS naive_qty
      FROM ({FEATURE_SPLITS}) WHERE split_name = 'train' GROUP BY ALL) USING (sku_id, day_no)
GROUP BY model_type, category
"""


def build_error_report_sql(monthly_sql: str) -> str:
    """Build the SQL for the five error report sections from a monthly comparison query with a ``model_type`` column."""
    return f"""
    WITH months AS MATERIALIZED (
        SELECT model_type, sku_id, year_month, actual_monthly_qty AS a, predicted_monthly_qty AS p, pct_error AS e
        FROM ({monthly_sql})),
    skus AS (
        SELECT model_type, sku_id, sum(a) AS demand, avg(a) AS a, avg(p) AS p, avg(e) AS e FROM months GROUP BY 1, 2)
    SELECT model_type, 'overall' AS section, 'all' AS label, avg(a) AS actual_qty, avg(p) AS predicted_qty,
           avg(e) AS pct_error
    FROM months GROUP BY model_type
    UNION ALL SELECT model_type, 'month', year_month, sum(a), sum(p), avg(e) FROM months GROUP BY ALL
    UNION ALL (SELECT model_type, 'sample_sku', year_month, a, p, e FROM months
               QUALIFY sku_id = min(sku_id) OVER (PARTITION BY model_type))
    UNION ALL (SELECT model_type, 'top_sku', sku_id, a, p, e FROM skus
               QUALIFY row_number() OVER (PARTITION BY model_type ORDER BY demand DESC, sku_id) <= 5)
    UNION ALL SELECT model_type, 'category', category, avg(a), avg(p), avg(e)
              FROM skus JOIN ({_SKU_CATEGORIES}) USING (sku_id) GROUP BY ALL
    """


FORECAST_ERROR_REPORT = build_error_report_sql(MONTHLY_COMPARISON)
