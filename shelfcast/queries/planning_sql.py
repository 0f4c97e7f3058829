"""DuckDB versions of the planning queries that can be expressed in SQL."""

from shelfcast.queries.features_sql import DENSE_PANEL

CLEANED_DEMAND = f"""
WITH lives AS (
    FROM ({DENSE_PANEL}) WINDOW sku AS (PARTITION BY sku_id)
    QUALIFY sale_date BETWEEN min(sale_date) FILTER (daily_qty > 0) OVER sku
                          AND max(sale_date) FILTER (daily_qty > 0) OVER sku),
skus AS (
    SELECT sku_id, avg((daily_qty = 0)::INT) AS zero_share,
           quantile_cont(daily_qty, [0.25, 0.75]) FILTER (daily_qty > 0) AS quartiles
    FROM lives GROUP BY sku_id),
runs AS (
    SELECT *, quartiles[2] + 3 * (quartiles[2] - quartiles[1]) AS fence,
           count(*) FILTER (daily_qty <> 0) OVER (PARTITION BY sku_id ORDER BY sale_date) AS run_no,
           EXISTS (FROM calendar_events WHERE is_holiday = 1 AND abs(event_date - sale_date) <= 3) AS is_festive
    FROM lives JOIN skus USING (sku_id)),
judged AS (
    SELECT *, count(*) FILTER (daily_qty = 0) OVER (PARTITION BY sku_id, run_no) AS n_zeros,
           CASE WHEN daily_qty = 0 AND pow(zero_share, n_zeros) < 0.0005 THEN 'stock_out'
                WHEN daily_qty > fence AND NOT is_festive THEN 'spike' ELSE 'normal' END AS day_status
    FROM runs),
surrounded AS (
    SELECT *,
           list(daily_qty) FILTER (day_status = 'normal') OVER (weekday ORDER BY sale_date) AS earlier,
           list(daily_qty) FILTER (day_status = 'normal') OVER (weekday ORDER BY sale_date DESC) AS later
    FROM judged WINDOW weekday AS (PARTITION BY sku_id, isodow(sale_date)))
SELECT sku_id, sale_date, daily_qty, day_status,
       CASE day_status WHEN 'normal' THEN daily_qty WHEN 'spike' THEN fence
            ELSE greatest(list_avg(list_concat(earlier[-4:], later[-4:])), 0) END AS cleaned_qty
FROM surrounded
"""
