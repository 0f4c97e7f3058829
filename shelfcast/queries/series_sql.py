"""DuckDB SQL versions of the time series queries, run against views named after the input tables."""

from shelfcast.queries.profiles_sql import TOP_SKUS_BY_ROWS, build_histogram_sql

_SERIES_KEYS = "series_level, series_id"
_SERIES_DATE_WINDOW = f"PARTITION BY {_SERIES_KEYS} ORDER BY sale_date"
_SERIES_ID_BY_LEVEL = {"total": "'all'", "category": "category", "sku": "sku_id"}


def build_observed_series_sql(*levels: str) -> str:
    """Build SQL for the daily totals of each series at the given levels, covering only dates with sales rows."""
    return " UNION ALL ".join(f"""
        SELECT '{level}' AS series_level, {_SERIES_ID_BY_LEVEL[level]} AS series_id, sale_date,
               coalesce(sum(quantity), 0) AS qty
        FROM sku_sales WHERE sale_date IS NOT NULL AND {_SERIES_ID_BY_LEVEL[level]} IS NOT NULL GROUP BY ALL
        """ for level in levels)


def build_resampled_series_sql(*levels: str) -> str:
    """Build SQL for the daily totals of each series, zero-filling missing dates within its date range."""
    return f"""
    WITH sums AS ({build_observed_series_sql(*levels)})
    SELECT {_SERIES_KEYS}, sale_date, coalesce(sums.qty, 0) AS qty, sums.qty IS NULL AS is_filled
    FROM (SELECT {_SERIES_KEYS}, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
          FROM sums GROUP BY {_SERIES_KEYS})
    LEFT JOIN sums USING ({_SERIES_KEYS}, sale_date)
    """


def _build_rolling_stat_sql(
    agg_func: str, window_size: int, window: str = _SERIES_DATE_WINDOW
) -> str:
    frame = f"({window} ROWS {window_size - 1} PRECEDING)"
    return (
        f"if(count(*) OVER {frame} = {window_size}, {agg_func}(qty) OVER {frame}, NULL)"
    )


def _build_pearson_sql(x: str, y: str) -> str:
    both_have_variance = (
        f"count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1 AND count(DISTINCT {y}) > 1"
    )
    return f"if({both_have_variance}, corr({x}, {y}), NULL)"


_OBSERVED_SERIES = build_observed_series_sql("total", "sku")
_DENSE_SERIES = build_resampled_series_sql("total", "sku")

DAILY_TOTAL_SALES = """
SELECT sale_date, coalesce(sum(quantity), 0) AS total_qty, count(*) AS n_rows
FROM sku_sales WHERE sale_date IS NOT NULL GROUP BY 1
"""

RESAMPLED_SERIES = build_resampled_series_sql("total", "category", "sku")

MISSING_DATES = f"""
SELECT {_SERIES_KEYS}, sale_date AS missing_date, count(*) OVER (PARTITION BY {_SERIES_KEYS}) AS missing_days
FROM ({_DENSE_SERIES}) WHERE is_filled
"""

MOVING_AVERAGES = f"""
SELECT {_SERIES_KEYS}, sale_date, qty, {_build_rolling_stat_sql("avg", 7)} AS mean_7, {_build_rolling_stat_sql("avg", 30)} AS mean_30,
       avg(qty) OVER ({_SERIES_DATE_WINDOW}) AS expanding_mean
FROM ({_DENSE_SERIES})
"""

ROLLING_VOLATILITY = f"""
SELECT *, {_build_rolling_stat_sql("stddev_samp", 7)} AS std_7, {_build_rolling_stat_sql("avg", 30)} AS mean_30,
       {_build_rolling_stat_sql("stddev_samp", 30)} AS std_30
FROM ({_OBSERVED_SERIES})
"""

FIRST_DIFFERENCE = f"""
SELECT {_SERIES_KEYS}, sale_date, qty, qty - lag(qty) OVER ({_SERIES_DATE_WINDOW}) AS qty_change
FROM ({_DENSE_SERIES}) QUALIFY qty_change IS NOT NULL
"""

DAILY_PCT_CHANGE = f"""
SELECT *, 100 * (qty / nullif(previous_qty, 0) - 1) AS pct_change
FROM (SELECT *, lag(qty) OVER ({_SERIES_DATE_WINDOW}) AS previous_qty FROM ({_OBSERVED_SERIES}))
WHERE previous_qty IS NOT NULL AND NOT (qty = 0 AND previous_qty = 0)
"""

YEAR_OVER_YEAR = f"""
SELECT {_SERIES_KEYS}, year(sale_date)::INT AS year_no, dayofyear(sale_date)::INT AS day_of_year, qty,
       {_build_rolling_stat_sql("avg", 7, f"PARTITION BY {_SERIES_KEYS}, year(sale_date) ORDER BY sale_date")} AS mean_7
FROM ({build_resampled_series_sql("total", "category")})
QUALIFY dense_rank() OVER (PARTITION BY {_SERIES_KEYS} ORDER BY year(sale_date) DESC) <= 3
"""

TOP_SKU_TRENDS = f"""
SELECT sku_id, sale_date, sku_rank, qty, {_build_rolling_stat_sql("avg", 7)} AS mean_7
FROM ({build_resampled_series_sql("sku")}) JOIN ({TOP_SKUS_BY_ROWS}) ON sku_id = series_id
QUALIFY count(*) OVER (PARTITION BY sku_id) > 30
"""

WEEKDAY_PROFILE = f"""
WITH days AS (SELECT *, isodow(sale_date) - 1 AS day_of_week FROM ({_DENSE_SERIES}))
SELECT {_SERIES_KEYS}, day_of_week::INT AS day_of_week, dayname(DATE '2024-01-01' + day_of_week::INT) AS day_name,
       sum(qty) FILTER (NOT is_filled) AS total_qty, avg(qty) AS mean_daily_qty
FROM (SELECT {_SERIES_KEYS}, unnest(range(7)) AS day_of_week FROM days GROUP BY {_SERIES_KEYS})
LEFT JOIN days USING ({_SERIES_KEYS}, day_of_week) GROUP BY ALL
"""

MONTH_PROFILE = f"""
WITH days AS (SELECT *, month(sale_date) AS month_no FROM ({_DENSE_SERIES}))
SELECT {_SERIES_KEYS}, month_no::INT AS month_no, monthname(make_date(2024, month_no, 1)) AS month_name,
       coalesce(sum(qty), 0) AS total_qty, coalesce(avg(qty), 0) AS mean_daily_qty
FROM (SELECT {_SERIES_KEYS}, unnest(range(1, 13)) AS month_no FROM days GROUP BY {_SERIES_KEYS})
LEFT JOIN days USING ({_SERIES_KEYS}, month_no) GROUP BY ALL
"""

CATEGORY_WEEKDAY_PROFILE = f"""
WITH largest AS (
    SELECT category, count(*) AS n_rows FROM sku_sales WHERE category IS NOT NULL
    GROUP BY 1 ORDER BY n_rows DESC, category LIMIT 5)
SELECT category, day_of_week::INT AS day_of_week, n_rows, avg(qty) AS mean_daily_qty
FROM (SELECT *, unnest(range(7)) AS day_of_week FROM largest)
LEFT JOIN ({build_resampled_series_sql("category")}) ON series_id = category AND isodow(sale_date) - 1 = day_of_week
GROUP BY ALL
"""

CALENDAR_HEATMAP = f"""
WITH days AS (
    SELECT (isodow(sale_date) - 1)::INT AS day_of_week, week(sale_date)::INT AS iso_week, qty
    FROM ({build_resampled_series_sql("total")}))
SELECT day_of_week, iso_week, coalesce(sum(qty), 0) AS total_qty
FROM (SELECT day_of_week, unnest((SELECT list(DISTINCT iso_week) FROM days)) AS iso_week
      FROM (SELECT DISTINCT day_of_week FROM days))
LEFT JOIN days USING (day_of_week, iso_week) GROUP BY ALL
"""

MONTHLY_SALES_BY_YEAR = f"""
WITH days AS (SELECT year(sale_date)::INT AS year_no, month(sale_date) AS month_no, qty FROM ({build_resampled_series_sql("total")}))
SELECT year_no, month_no::INT AS month_no, sum(qty) AS total_qty
FROM (SELECT year_no, unnest(range(1, 13)) AS month_no FROM days GROUP BY year_no)
LEFT JOIN days USING (year_no, month_no) GROUP BY ALL
"""

DAILY_SALES_HISTOGRAM = f"""
WITH totals AS ({DAILY_TOTAL_SALES})
SELECT bin_no, bin_low, bin_high, n AS n_days,
       (SELECT avg(total_qty) FROM totals) AS mean_qty, (SELECT median(total_qty) FROM totals) AS median_qty
FROM ({build_histogram_sql("SELECT 1 AS chart, total_qty AS x FROM totals", 50)})
"""

SEASONAL_DECOMPOSITION = f"""
WITH trended AS (
    SELECT *, isodow(sale_date) AS day_no, if(count(*) OVER centred = 7, avg(qty) OVER centred, NULL) AS trend
    FROM ({_DENSE_SERIES}) WINDOW centred AS ({_SERIES_DATE_WINDOW} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY {_SERIES_KEYS}) >= 14),
effects AS (
    SELECT {_SERIES_KEYS}, day_no, avg(qty - trend) - avg(avg(qty - trend)) OVER (PARTITION BY {_SERIES_KEYS}) AS seasonal
    FROM trended GROUP BY {_SERIES_KEYS}, day_no)
SELECT {_SERIES_KEYS}, sale_date, qty, trend, seasonal, qty - trend - seasonal AS residual
FROM trended JOIN effects USING ({_SERIES_KEYS}, day_no)
"""

AUTOCORRELATION = f"""
WITH forms AS (
    SELECT {_SERIES_KEYS}, 'level' AS series_form, sale_date, qty AS x FROM ({_DENSE_SERIES})
    UNION ALL SELECT {_SERIES_KEYS}, 'difference', sale_date, qty_change FROM ({FIRST_DIFFERENCE})),
centred AS (
    SELECT *, x - avg(x) OVER form AS c, count(*) OVER form AS n, min(x) OVER form < max(x) OVER form AS varies
    FROM forms WINDOW form AS (PARTITION BY {_SERIES_KEYS}, series_form)),
lagged AS (SELECT {_SERIES_KEYS}, series_form, c AS earlier, lag_k, sale_date + lag_k AS sale_date
           FROM (SELECT *, unnest(range(41))::INT AS lag_k FROM centred)),
products AS (
    SELECT {_SERIES_KEYS}, series_form, lag_k, n, sum(c * earlier) FILTER (varies) AS total
    FROM centred JOIN lagged USING ({_SERIES_KEYS}, series_form, sale_date) GROUP BY ALL),
ratios AS (
    SELECT *, total / first(total) OVER (PARTITION BY {_SERIES_KEYS}, series_form ORDER BY lag_k) AS acf FROM products)
SELECT {_SERIES_KEYS}, series_form, lag_k, acf,
       if(lag_k = 0, 0 * acf, 1.96 * sqrt((2 * sum(acf * acf) OVER below - 1) / n)) AS band
FROM ratios
WINDOW below AS (PARTITION BY {_SERIES_KEYS}, series_form ORDER BY lag_k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

LAG_CORRELATION = f"""
WITH numbered AS (SELECT *, row_number() OVER ({_SERIES_DATE_WINDOW}) AS pos FROM ({_OBSERVED_SERIES})),
lagged AS (SELECT {_SERIES_KEYS}, qty AS earlier, lag_k, pos + lag_k AS pos
           FROM (SELECT *, unnest(range(1, 91))::INT AS lag_k FROM numbered))
SELECT {_SERIES_KEYS}, lag_k, count(*) AS n_pairs, {_build_pearson_sql("qty", "earlier")} AS correlation
FROM numbered JOIN lagged USING ({_SERIES_KEYS}, pos) GROUP BY ALL
"""

_SERIES_STATS = f"""
SELECT {_SERIES_KEYS}, count(*) AS n_days, avg(qty) AS mean_qty, stddev_samp(qty) AS std_qty,
       100 * std_qty / nullif(mean_qty, 0) AS cv_pct,
       if(n_days > 2 AND min(qty) < max(qty),
          avg(c * c * c) / pow(avg(c * c), 1.5) * sqrt(n_days * (n_days - 1)) / (n_days - 2), NULL) AS skew,
       max(sale_date) - min(sale_date) + 1 - n_days AS missing_days,
       count(*) FILTER (qty = 0) AS zero_days, 100 * zero_days / n_days AS zero_pct,
       {_build_pearson_sql("qty", "lag_1")} AS corr_lag_1, {_build_pearson_sql("qty", "lag_7")} AS corr_lag_7,
       {_build_pearson_sql("qty", "lag_30")} AS corr_lag_30
FROM (SELECT *, qty - avg(qty) OVER (PARTITION BY {_SERIES_KEYS}) AS c, lag(qty, 1) OVER days AS lag_1,
             lag(qty, 7) OVER days AS lag_7, lag(qty, 30) OVER days AS lag_30
      FROM ({_OBSERVED_SERIES}) WINDOW days AS ({_SERIES_DATE_WINDOW}))
GROUP BY {_SERIES_KEYS}
"""

FORECASTABILITY_STATS = f"SELECT * EXCLUDE (corr_lag_30) FROM ({_SERIES_STATS})"

FORECASTABILITY_FLAGS = f"""
SELECT {_SERIES_KEYS},
       coalesce(corr_lag_7 > 0.5 + 1e-9, false) AS is_weekly,
       coalesce(corr_lag_30 > 0.3 + 1e-9, false) AS is_monthly,
       10 * zero_days > n_days AS has_many_zeros,
       coalesce(cv_pct / 100 > 1 + 1e-9, false) AS is_volatile,
       coalesce(skew > 0.5 + 1e-9, false) AS is_right_skewed,
       n_days < 365 AS is_short
FROM ({_SERIES_STATS})
"""

INTERMITTENT_DEMAND = f"""
SELECT series_id AS sku_id, count(*) AS n_days, 100 * avg((qty = 0)::INT) AS zero_pct,
       if(avg(qty) > 0, var_samp(qty) / avg(qty) ^ 2, 0) AS cv_squared,
       series_id IN (SELECT sku_id FROM ({TOP_SKUS_BY_ROWS})) AS is_top_five
FROM ({build_observed_series_sql("sku")}) GROUP BY series_id
"""

DEMAND_CLASSES = f"""
SELECT series_id AS sku_id, count(*) AS n_days, count(*) FILTER (qty = 0) AS zero_days,
       if(avg(qty) > 0 AND n_days > 1, var_samp(qty) / avg(qty) ^ 2, 0) AS cv_squared,
       CASE WHEN 2 * zero_days > n_days THEN 'intermittent' WHEN cv_squared > 0.49 + 1e-9 THEN 'erratic'
            ELSE 'smooth' END AS demand_class
FROM ({build_resampled_series_sql("sku")}) GROUP BY series_id
"""
