"""The holiday and fasting queries in DuckDB SQL, over views named after the input tables."""

from shelfcast.queries.series_sql import (
    DAILY_TOTAL_SALES,
    build_observed_series_sql,
    build_resampled_series_sql,
)

_IS_HOLIDAY = (
    "EXISTS (FROM calendar_events e WHERE e.is_holiday = 1 AND event_date = sale_date)"
)
_NUMBERED_PERIODS = "SELECT *, row_number() OVER () AS period_no FROM fasting_periods"
_SERIES_PERIOD_KEYS = "series_level, series_id, fasting_name, start_date, end_date"

EVENTS_BY_MONTH = """
SELECT month_no::INT AS month_no, monthname(make_date(2024, month_no, 1)) AS month_name,
       count(event_date) AS n_events
FROM range(1, 13) months(month_no) LEFT JOIN calendar_events ON month(event_date) = month_no GROUP BY ALL
"""

EVENT_HOLIDAY_SHARE = """
SELECT is_holiday, if(is_holiday = 1, 'Holiday', 'Non-Holiday') AS label, count(*) AS n_events,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM calendar_events WHERE is_holiday IS NOT NULL GROUP BY is_holiday
"""

EVENT_TIMELINE = """
SELECT row_number() OVER (ORDER BY event_date, event_name NULLS LAST, is_holiday NULLS LAST)::INT AS timeline_pos,
       event_date, is_holiday, substring(event_name, 1, 15) AS short_name
FROM calendar_events WHERE event_date IS NOT NULL QUALIFY timeline_pos <= 20
"""

PERIOD_DURATIONS = """
SELECT fasting_name, start_date, end_date, (end_date - start_date + 1)::INT AS duration_days FROM fasting_periods
"""

HOLIDAY_DATES = "SELECT DISTINCT event_date FROM calendar_events WHERE is_holiday = 1 AND event_date IS NOT NULL"

HOLIDAY_SALES = (
    f"SELECT sale_date, total_qty FROM ({DAILY_TOTAL_SALES}) WHERE {_IS_HOLIDAY}"
)

HOLIDAY_MEAN_SALES = f"""
WITH days AS (SELECT *, {_IS_HOLIDAY}::INT AS is_holiday FROM ({build_observed_series_sql("total", "sku")}))
SELECT series_level, series_id, is_holiday, count(qty) AS n_days, avg(qty) AS mean_daily_qty
FROM (SELECT series_level, series_id, unnest([0, 1]) AS is_holiday FROM days GROUP BY 1, 2)
LEFT JOIN days USING (series_level, series_id, is_holiday) GROUP BY ALL
"""

_WEEKDAY_HOLIDAY_COLUMNS = (
    f"isodow(sale_date) - 1 AS day_of_week, {_IS_HOLIDAY}::INT AS is_holiday"
)

WEEKDAY_HOLIDAY_MEANS = f"""
SELECT day_of_week::INT AS day_of_week, is_holiday, mean_row_qty, coalesce(per_day, 0) AS mean_daily_qty
FROM (SELECT day_of_week, unnest([0, 1]) AS is_holiday FROM range(7) weekdays(day_of_week))
LEFT JOIN (SELECT {_WEEKDAY_HOLIDAY_COLUMNS}, avg(quantity) AS mean_row_qty FROM sku_sales GROUP BY 1, 2) USING (day_of_week, is_holiday)
LEFT JOIN (SELECT {_WEEKDAY_HOLIDAY_COLUMNS}, avg(qty) AS per_day FROM ({build_resampled_series_sql("total")}) GROUP BY 1, 2)
     USING (day_of_week, is_holiday)
"""

HOLIDAY_EVENT_STUDY = f"""
WITH days AS ({build_resampled_series_sql("total", "category")}),
around AS (SELECT *, unnest(range(-3, 4))::INT AS day_offset FROM days WHERE qty <> 0 AND {_IS_HOLIDAY})
SELECT h.series_level, h.series_id, day_offset, count(d.qty) AS n_holidays, avg(d.qty / h.qty) AS mean_ratio
FROM around h LEFT JOIN days d
  ON d.series_level = h.series_level AND d.series_id = h.series_id AND d.sale_date = h.sale_date + day_offset
GROUP BY ALL
"""

PERIOD_MEAN_SALES = f"""
SELECT {_SERIES_PERIOD_KEYS}, count(*) AS n_days, avg(qty) AS mean_daily_qty
FROM ({build_observed_series_sql("total", "category")}) JOIN ({_NUMBERED_PERIODS}) ON sale_date BETWEEN start_date AND end_date
GROUP BY {_SERIES_PERIOD_KEYS}, period_no
"""

PERIOD_UPLIFT = f"""
SELECT {_SERIES_PERIOD_KEYS}, avg(qty) FILTER (sale_date < start_date) AS before_mean,
       avg(qty) FILTER (sale_date >= start_date) AS during_mean,
       100 * (during_mean - before_mean) / before_mean AS uplift_pct
FROM ({build_resampled_series_sql("total", "category")}) JOIN ({_NUMBERED_PERIODS})
  ON sale_date BETWEEN start_date - (end_date - start_date)::INT AND end_date
GROUP BY {_SERIES_PERIOD_KEYS}, period_no HAVING before_mean > 0 AND during_mean IS NOT NULL
"""
