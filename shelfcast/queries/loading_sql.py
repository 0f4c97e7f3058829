"""Expected results of the ingestion and streaming jobs, as batch DuckDB SQL queries over the full input."""

from shelfcast.queries.accuracy_sql import LATEST_RUNS

_FIELDS = """
list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))
"""
_NUMBER_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_DATE_PATTERN = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'"
)
_PRODUCT_HEADERS = "['SKU ID', 'product category', 'price in birr']"


def _build_field_sql(position: str) -> str:
    return f"if(fields[{position}] IN ('', 'NA', 'NaN'), NULL, fields[{position}])"


VALIDATED_SALES_LINES = f"""
SELECT file_name, line_no, line_text, {_build_field_sql("1")} AS date_text, {_build_field_sql("2")} AS sku_id,
       {_build_field_sql("3")} AS category, {_build_field_sql("4")} AS quantity_text,
       try_cast(date_text[:10] AS DATE) AS sale_date, try_cast(quantity_text AS DOUBLE) AS quantity,
       CASE WHEN len(fields) <> 4 THEN 'bad_fields'
            WHEN date_text IS NOT NULL
                 AND NOT (regexp_full_match(date_text, {_DATE_PATTERN}) AND coalesce(year(sale_date), 0) > 0) THEN 'bad_date'
            WHEN NOT regexp_full_match(quantity_text, {_NUMBER_PATTERN}) THEN 'bad_quantity' END AS reason
FROM (SELECT *, {_FIELDS} AS fields FROM sales_export WHERE line_text NOT IN ('', 'date,sku_id,category,quantity'))
"""

SALES_QUARANTINE = f"""
SELECT file_name, line_no, line_text, reason FROM ({VALIDATED_SALES_LINES}) WHERE reason IS NOT NULL
"""

PRODUCT_LINES = f"""
WITH lines AS (SELECT *, {_FIELDS} AS fields FROM product_export),
headers AS (SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS header FROM lines GROUP BY 1),
judged AS (
    SELECT *, {_build_field_sql("list_position(header, 'price in birr')")} AS price_text,
           CASE WHEN list_sort(list_filter(header, lambda name: name IN {_PRODUCT_HEADERS}))
                     <> list_sort({_PRODUCT_HEADERS}) THEN 'bad_header'
                WHEN len(fields) <> len(header) THEN 'bad_fields'
                WHEN NOT regexp_full_match(price_text, {_NUMBER_PATTERN}) THEN 'bad_price' ELSE 'ok' END AS load_status
    FROM lines JOIN headers USING (file_name) WHERE line_no > header_no AND line_text <> '')
SELECT file_name, line_no, load_status,
       if(load_status = 'ok', {_build_field_sql("list_position(header, 'SKU ID')")}, NULL) AS sku_id,
       if(load_status = 'ok', {_build_field_sql("list_position(header, 'product category')")}, NULL) AS product_category,
       if(load_status = 'ok', try_cast(price_text AS DOUBLE), NULL) AS price
FROM judged
"""

_NON_NULL_KEY_SALES = """
SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM sku_sales
WHERE sale_date IS NOT NULL AND sku_id IS NOT NULL AND category IS NOT NULL
"""

MERGED_DAILY_SALES = f"""
SELECT sale_date, sku_id, category, coalesce(sum(quantity), 0) AS daily_qty, count(*) AS n_rows,
       count(DISTINCT strftime(greatest(received_on, DATE '2023-12-31'), '%Y-%m')) AS n_deliveries,
       max(received_at) AS last_received_at
FROM ({_NON_NULL_KEY_SALES}) GROUP BY ALL
"""

PUBLISHED_MONTHLY_FORECASTS = f"""
SELECT model_type, sku_id, year_month, sum(predicted_qty)::BIGINT AS predicted_qty, count(*) AS n_days, issued_at
FROM ({LATEST_RUNS}) GROUP BY ALL
"""

DAILY_SALES_WITH_LATE = f"""
SELECT sale_date, sku_id, category, coalesce(sum(quantity), 0) AS daily_qty, count(*) AS n_rows,
       coalesce(sum(quantity) FILTER (received_on > sale_date), 0) AS late_qty
FROM ({_NON_NULL_KEY_SALES}) GROUP BY ALL
"""

LATEST_SKU_FEATURES = """
WITH daily AS (
    SELECT sku_id, sale_date, sum(quantity) AS qty FROM sku_sales
    WHERE sale_date IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL),
ages AS (
    SELECT sku_id, max(sale_date) + 1 AS feature_date, unnest(range(1, 29))::INT AS age FROM daily GROUP BY sku_id),
recent AS (
    SELECT ages.*, coalesce(qty, 0) AS qty
    FROM ages LEFT JOIN daily ON daily.sku_id = ages.sku_id AND sale_date = feature_date - age)
SELECT sku_id, feature_date, sum(qty) FILTER (age = 1) AS qty_lag_1, sum(qty) FILTER (age = 7) AS qty_lag_7,
       sum(qty) FILTER (age = 14) AS qty_lag_14, avg(qty) FILTER (age <= 7) AS qty_roll_7,
       avg(qty) FILTER (age <= 14) AS qty_roll_14, avg(qty) AS sku_avg_28d, stddev_samp(qty) AS sku_std_28d
FROM recent GROUP BY ALL
"""

FORECAST_TRACKING = f"""
SELECT model_type, f.sku_id, year_month, count(*) AS n_rows, coalesce(sum(quantity), 0) AS sold_qty,
       predicted_monthly_qty, sold_qty > predicted_monthly_qty AS is_exceeded
FROM (SELECT *, (sum(predicted_qty) OVER (PARTITION BY model_type, sku_id, year_month))::BIGINT AS predicted_monthly_qty
      FROM ({LATEST_RUNS})) f
JOIN sku_sales s ON s.sku_id = f.sku_id AND sale_date = forecast_date + 1
GROUP BY model_type, f.sku_id, year_month, predicted_monthly_qty
"""
