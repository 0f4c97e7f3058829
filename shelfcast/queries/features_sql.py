"""The feature queries in DuckDB SQL, over views named after the input tables."""

_KEYS_NOT_NULL = "sale_date IS NOT NULL AND sku_id IS NOT NULL AND category IS NOT NULL"

SKU_CATEGORY_MAP = f"""
SELECT sku_id, category, count(*) AS n_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) OVER (PARTITION BY sku_id) > 1 AS is_conflict
FROM sku_sales WHERE {_KEYS_NOT_NULL} GROUP BY sku_id, category
"""

DAILY_SKU_SALES = f"""
SELECT sale_date, sku_id, category, coalesce(sum(quantity), 0) AS daily_qty, count(*) AS n_rows
FROM sku_sales WHERE {_KEYS_NOT_NULL} GROUP BY ALL
"""


def _build_dense_panel_sql(sales_relation: str) -> str:
    return f"""
    WITH keyed AS (SELECT * FROM {sales_relation} WHERE {_KEYS_NOT_NULL}),
    daily AS (SELECT sku_id, sale_date, sum(quantity) AS qty FROM keyed GROUP BY ALL),
    skus AS (SELECT sku_id, min(category) AS category FROM keyed GROUP BY 1 HAVING count(DISTINCT category) = 1),
    grid AS (
        SELECT sku_id, category,
               unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM keyed))::DATE
                   AS sale_date
        FROM skus)
    SELECT sku_id, sale_date, category, coalesce(qty, 0) AS daily_qty
    FROM grid LEFT JOIN daily USING (sku_id, sale_date)
    """


def build_calendar_sql(dates_sql: str) -> str:
    """Build SQL for the calendar features of each date returned by the single-column query ``dates_sql``."""
    return f"""
    SELECT calendar_date,
           (isodow(calendar_date) - 1)::INT AS day_of_week,
           dayofyear(calendar_date)::INT AS day_of_year,
           (isodow(calendar_date) = 7)::INT AS is_weekend,
           EXISTS (FROM calendar_events e WHERE e.is_holiday = 1 AND event_date = calendar_date)::INT AS is_holiday,
           (SELECT min(event_date - calendar_date) FROM calendar_events e
            WHERE e.is_holiday = 1 AND event_date >= calendar_date)::INT AS days_to_holiday,
           (SELECT min(calendar_date - event_date) FROM calendar_events e
            WHERE e.is_holiday = 1 AND event_date <= calendar_date)::INT AS days_since_holiday,
           EXISTS (FROM fasting_periods WHERE calendar_date BETWEEN start_date AND end_date)::INT AS is_fasting
    FROM ({dates_sql}) AS days(calendar_date)
    """


CALENDAR_DAYS = build_calendar_sql(
    "SELECT unnest(generate_series(min(sale_date), max(sale_date) + 150, INTERVAL 1 DAY))::DATE FROM sku_sales"
)


def _build_feature_splits_sql(sales_relation: str) -> str:
    return f"""
    WITH labelled AS (
        SELECT *,
               lag(daily_qty, 1) OVER sku AS qty_lag_1,
               lag(daily_qty, 7) OVER sku AS qty_lag_7,
               lag(daily_qty, 14) OVER sku AS qty_lag_14,
               avg(daily_qty) OVER (sku ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS qty_roll_7,
               avg(daily_qty) OVER (sku ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS qty_roll_14,
               lead(daily_qty) OVER sku AS target_qty
        FROM ({_build_dense_panel_sql(sales_relation)})
        WINDOW sku AS (PARTITION BY sku_id ORDER BY sale_date))
    SELECT sku_id, sale_date, if(sale_date < DATE '2023-09-12', 'train', 'test') AS split_name, category,
           daily_qty, day_of_week, is_weekend, day_of_year, qty_lag_1, qty_lag_7, qty_lag_14, qty_roll_7,
           qty_roll_14, is_holiday, days_to_holiday, days_since_holiday, is_fasting, target_qty
    FROM labelled JOIN ({CALENDAR_DAYS}) ON calendar_date = sale_date
    WHERE qty_lag_14 IS NOT NULL AND target_qty IS NOT NULL
      AND days_to_holiday IS NOT NULL AND days_since_holiday IS NOT NULL
    """


DENSE_PANEL = _build_dense_panel_sql("sku_sales")
FEATURE_SPLITS = _build_feature_splits_sql("sku_sales")

_SALES_BEFORE_LAST_BUILD = (
    "(FROM sku_sales WHERE received_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"
)
_QUANTITY_COLUMNS = (
    "daily_qty",
    "qty_lag_1",
    "qty_lag_7",
    "qty_lag_14",
    "qty_roll_7",
    "qty_roll_14",
    "target_qty",
)

FEATURE_CHANGES = f"""
SELECT sku_id, sale_date,
       CASE WHEN o.split_name IS NULL THEN 'insert' WHEN n.split_name IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       coalesce(n.split_name, o.split_name) AS split_name,
       coalesce(n.daily_qty, o.daily_qty) AS daily_qty,
       coalesce(n.qty_lag_1, o.qty_lag_1) AS qty_lag_1,
       coalesce(n.qty_roll_14, o.qty_roll_14) AS qty_roll_14,
       coalesce(n.target_qty, o.target_qty) AS target_qty
FROM ({_build_feature_splits_sql(_SALES_BEFORE_LAST_BUILD)}) o FULL JOIN ({FEATURE_SPLITS}) n USING (sku_id, sale_date)
WHERE o.split_name IS NULL OR n.split_name IS NULL
   OR {" OR ".join(f"abs(n.{name} - o.{name}) > 1e-9" for name in _QUANTITY_COLUMNS)}
"""

MODEL_INPUTS = f"""
SELECT * EXCLUDE (daily_qty, target_qty),
       if(count(*) OVER recent = 28, avg(daily_qty) OVER recent, NULL) AS sku_avg_28d,
       if(count(*) OVER recent = 28, stddev_samp(daily_qty) OVER recent, NULL) AS sku_std_28d,
       coalesce(avg(target_qty) OVER earlier, avg(target_qty) OVER (PARTITION BY split_name)) AS category_te,
       target_qty,
       count(*) OVER recent = 28 AS is_complete
FROM ({FEATURE_SPLITS})
WINDOW recent AS (PARTITION BY split_name, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY split_name, category ORDER BY sale_date, sku_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

LEAK_FREE_MODEL_INPUTS = f"""
SELECT sku_id, sale_date, split_name, category,
       if(count(*) OVER recent = 28, avg(daily_qty) OVER recent, NULL) AS sku_avg_28d,
       if(count(*) OVER recent = 28, stddev_samp(daily_qty) OVER recent, NULL) AS sku_std_28d,
       coalesce(avg(target_qty) OVER earlier, avg(if(split_name = 'train', target_qty, NULL)) OVER ())
           AS category_te,
       target_qty
FROM ({FEATURE_SPLITS})
WINDOW recent AS (PARTITION BY sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY category ORDER BY sale_date
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
