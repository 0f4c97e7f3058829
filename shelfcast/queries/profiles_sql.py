"""The input and catalogue profiles in DuckDB SQL, over views named after the input tables."""


def build_histogram_sql(values_sql: str, n_bins: int) -> str:
    """Build SQL for an equal-width histogram of ``x`` per ``chart`` in ``values_sql``, with bin counts in ``n``."""
    return f"""
    WITH points AS (SELECT * FROM ({values_sql}) WHERE x IS NOT NULL),
    ranges AS (SELECT chart, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
               FROM points GROUP BY chart),
    binned AS (SELECT chart, x, least(floor({n_bins} * (x - lo) / (hi - lo)) + 1, {n_bins})::INT AS bin_no
               FROM points JOIN ranges USING (chart))
    SELECT chart, bin_no, lo + (hi - lo) * (bin_no - 1) / {n_bins} AS bin_low,
           lo + (hi - lo) * bin_no / {n_bins} AS bin_high, count(x) AS n
    FROM (SELECT *, unnest(generate_series(1, {n_bins}))::INT AS bin_no FROM ranges)
    LEFT JOIN binned USING (chart, bin_no) GROUP BY ALL
    """


_COLUMNS_BY_TABLE = {
    "sku_sales": ("sale_date", "sku_id", "category", "quantity", "received_at"),
    "products": ("sku_id", "product_category", "price"),
    "calendar_events": ("event_date", "event_name", "is_holiday"),
    "fasting_periods": ("fasting_name", "start_date", "end_date"),
}

DATASET_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_pos,
           {len(columns)} AS n_columns, count(*) AS n_rows, count(*) - count({column}) AS n_null
    FROM {table}
    """
    for table, columns in _COLUMNS_BY_TABLE.items()
    for position, column in enumerate(columns, start=1)
)

_ROW_CHECKS = (
    (
        "sku_sales",
        "null_key",
        "sale_date IS NULL OR sku_id IS NULL OR category IS NULL",
    ),
    ("sku_sales", "null_quantity", "quantity IS NULL"),
    ("sku_sales", "negative_quantity", "quantity < 0"),
    (
        "sku_sales",
        "unknown_sku",
        "sku_id IS NOT NULL AND NOT EXISTS (FROM products p WHERE p.sku_id = t.sku_id)",
    ),
    ("sku_sales", "late", "make_timestamp(epoch_us(received_at))::DATE > sale_date"),
    ("products", "null_key", "sku_id IS NULL"),
    (
        "products",
        "repeated_key",
        "(SELECT count(*) FROM products p WHERE p.sku_id = t.sku_id) > 1",
    ),
    ("products", "bad_price", "price IS NULL OR price <= 0"),
    ("calendar_events", "null_key", "event_date IS NULL"),
    (
        "calendar_events",
        "repeated_key",
        "(SELECT count(*) FROM calendar_events WHERE event_date = t.event_date) > 1",
    ),
    ("calendar_events", "bad_flag", "is_holiday IS NULL OR is_holiday NOT IN (0, 1)"),
    (
        "fasting_periods",
        "bad_bounds",
        "start_date IS NULL OR end_date IS NULL OR start_date > end_date",
    ),
)

_VIOLATION_COUNTS = [
    (table, check, f"SELECT count(*) FROM {table} t WHERE {predicate}")
    for table, check, predicate in _ROW_CHECKS
]
_DUPLICATE_COUNTS = [
    (table, "extra_copy", f"SELECT count(*) - count(DISTINCT t) FROM {table} t")
    for table in _COLUMNS_BY_TABLE
]

INPUT_CHECKS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check}' AS check_name, ({count_sql}) AS n_bad, count(*) AS n_rows FROM {table}"
    for table, check, count_sql in _VIOLATION_COUNTS + _DUPLICATE_COUNTS
)

HEADLINE_FIGURES = """
SELECT coalesce(sum(quantity), 0) AS total_qty,
       coalesce(sum(quantity) FILTER (sale_date IS NOT NULL), 0) / nullif(count(DISTINCT sale_date), 0)
           AS mean_daily_qty,
       count(DISTINCT sku_id) AS skus_sold,
       (max(sale_date) - min(sale_date))::INT AS sales_period_days,
       (SELECT count(*) FROM calendar_events) AS n_events,
       (SELECT coalesce(sum(is_holiday), 0)::BIGINT FROM calendar_events) AS n_holidays,
       (SELECT count(*) FROM fasting_periods) AS n_fasting_periods,
       (SELECT count(DISTINCT product_category) FROM products) AS n_product_categories
FROM sku_sales
"""

CATEGORY_SHARE = """
SELECT *, 100 * total_qty / nullif(sum(total_qty) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY total_qty DESC, category)::INT AS category_rank
FROM (SELECT category, coalesce(sum(quantity), 0) AS total_qty FROM sku_sales WHERE category IS NOT NULL GROUP BY 1)
"""

TOP_SKUS_BY_QUANTITY = """
SELECT *, row_number() OVER (ORDER BY total_qty DESC, sku_id)::INT AS sku_rank
FROM (SELECT sku_id, coalesce(sum(quantity), 0) AS total_qty FROM sku_sales WHERE sku_id IS NOT NULL GROUP BY 1)
QUALIFY sku_rank <= 10
"""

TOP_SKUS_BY_ROWS = """
SELECT sku_id, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, sku_id)::INT AS sku_rank
FROM sku_sales WHERE sku_id IS NOT NULL GROUP BY 1 QUALIFY sku_rank <= 5
"""

TOP_CATEGORIES_BY_ROWS = """
SELECT category, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank
FROM sku_sales WHERE category IS NOT NULL GROUP BY 1 QUALIFY category_rank <= 5
"""

SALES_WITH_PRODUCTS = """
SELECT sale_date, s.sku_id, category, quantity, product_category, price, p.sku_id IS NOT NULL AS is_listed
FROM sku_sales s LEFT JOIN products p ON s.sku_id = p.sku_id
"""

PRODUCTS_PER_CATEGORY = """
SELECT product_category, count(*) AS n_products,
       row_number() OVER (ORDER BY count(*) DESC, product_category)::INT AS category_rank
FROM products WHERE product_category IS NOT NULL GROUP BY 1
"""

PRICE_HISTOGRAM = f"""
SELECT bin_no, bin_low, bin_high, n AS n_products
FROM ({build_histogram_sql("SELECT 1 AS chart, price AS x FROM products", 30)})
"""

PRICE_BOX_STATS = """
WITH quartiles AS (
    SELECT product_category, count(*) AS n_prices, quantile_cont(price, 0.25) AS q1,
           quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM products WHERE price IS NOT NULL GROUP BY 1)
SELECT product_category, n_prices, q1, median_price, q3,
       least(min(price) FILTER (price >= low_fence), q1) AS whisker_low,
       greatest(max(price) FILTER (price <= high_fence), q3) AS whisker_high,
       count(*) FILTER (price < low_fence OR price > high_fence) AS n_outliers
FROM products JOIN quartiles USING (product_category) GROUP BY 1, 2, 3, 4, 5
"""

PRICE_BAND_DEMAND = """
SELECT band_no, price_band, count(quantity) AS n_rows, avg(quantity) AS mean_qty
FROM (VALUES (1, '<50', 0, 50), (2, '50-100', 50, 100), (3, '100-200', 100, 200), (4, '200-500', 200, 500),
             (5, '500-1000', 500, 1000), (6, '>1000', 1000, 'infinity'::DOUBLE)) bands(band_no, price_band, lo, hi)
LEFT JOIN (sku_sales JOIN products USING (sku_id)) ON price > lo AND price <= hi
GROUP BY ALL
"""
