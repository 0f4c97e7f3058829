"""The scoring and forecast queries in DuckDB SQL, over views named after the input tables."""

from collections.abc import Mapping

from shelfcast.defaults import FEATURES
from shelfcast.queries.accuracy_sql import (
    MONTHLY_ACTUALS,
    MONTHLY_ERRORS,
    build_error_report_sql,
)
from shelfcast.queries.features_sql import (
    CALENDAR_DAYS,
    DENSE_PANEL,
    FEATURE_SPLITS,
    MODEL_INPUTS,
)


def _build_linear_prediction_sql(feature_exprs: Mapping[str, str]) -> str:
    def build_lookup_sql(column: str, term: str) -> str:
        return f"(SELECT {column} FROM stored_weights WHERE term = '{term}')"

    terms = [
        f"{build_lookup_sql('weight', name)} * coalesce({feature_exprs.get(name, name)}, {build_lookup_sql('fill_value', name)})"
        for name in FEATURES
    ]
    return " + ".join([build_lookup_sql("weight", "intercept"), *terms])


LINEAR_HOLDOUT_SCORES = f"""
SELECT sku_id, sale_date, target_qty,
       ({" + ".join(f"({name} IS NULL)::INT" for name in FEATURES)})::INT AS n_filled,
       greatest({_build_linear_prediction_sql({})}, 0) AS predicted_qty
FROM ({MODEL_INPUTS}) WHERE split_name = 'test'
"""

_NODE_FEATURE_VALUE = (
    "CASE node.feature "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
    + " END"
)

WALK_FORWARD_DAILY = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({MODEL_INPUTS}),
eligible AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM inputs
    WHERE split_name = 'test' AND is_complete
      AND sku_id IN (SELECT sku_id FROM inputs WHERE split_name = 'train' GROUP BY 1 HAVING count(*) >= 90)),
tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS pos, unnest(nodes) AS node FROM stored_trees),
walk(row_no, tree_id, pos) AS (
    SELECT row_no, unnest((SELECT list(tree_id) FROM stored_trees)), 0 FROM eligible
    UNION ALL
    SELECT row_no, tree_id, if({_NODE_FEATURE_VALUE} <= node.threshold, node.left_pos, node.right_pos)
    FROM walk JOIN tree_nodes USING (tree_id, pos) JOIN eligible USING (row_no)
    WHERE node.feature IS NOT NULL),
leaves AS (SELECT row_no, sum(node.leaf_value) AS total FROM walk JOIN tree_nodes USING (tree_id, pos) GROUP BY 1)
SELECT sku_id, sale_date, target_qty, greatest(total, 0) AS predicted_qty,
       abs(target_qty - predicted_qty) AS abs_error
FROM eligible LEFT JOIN leaves USING (row_no)
"""

WALK_FORWARD_MONTHLY = f"""
SELECT sku_id, strftime(sale_date, '%Y-%m') AS year_month,
       sum(predicted_qty) AS predicted_monthly_qty, sum(target_qty) AS actual_monthly_qty,
       abs(sum(predicted_qty) - sum(target_qty)) AS abs_error,
       if(sum(target_qty) > 0, 100 * abs(sum(predicted_qty) - sum(target_qty)) / sum(target_qty), 0) AS pct_error
FROM ({WALK_FORWARD_DAILY}) GROUP BY 1, 2
"""

WALK_FORWARD_METRICS = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, count(*) AS n_pairs, avg(abs_error) AS mae,
           coalesce(avg(100 * abs_error / {actual_col}) FILTER ({actual_col} > 0), 0) AS mape,
           coalesce(100 * sum(abs_error) / nullif(sum(abs({actual_col})), 0), 0) AS wape
    FROM ({scores_sql})
    """
    for grain, actual_col, scores_sql in (
        ("daily", "target_qty", WALK_FORWARD_DAILY),
        ("monthly", "actual_monthly_qty", WALK_FORWARD_MONTHLY),
    )
)

_BACKTEST_WITH_MODEL_TYPE = (
    f"SELECT 'backtest' AS model_type, * FROM ({WALK_FORWARD_MONTHLY})"
)
BACKTEST_ERROR_REPORT = f"SELECT * EXCLUDE (model_type) FROM ({build_error_report_sql(_BACKTEST_WITH_MODEL_TYPE)})"


def _build_linear_recursion_sql(
    seeds_sql: str, n_steps: int, skipped: int, is_weekend: str, flat_std: float
) -> str:
    """Build recursive forecast SQL from ``seeds_sql`` rows of (sku_id, last date, newest-first history, category_te)."""

    def build_rolling_sql(window_size: int, agg_func: str) -> str:
        end_index = skipped + window_size
        return f"if(len(history) >= {end_index}, {agg_func}(history[{skipped + 1}:{end_index}]), NULL)"

    feature_exprs = {
        **{f"qty_lag_{k}": f"history[{skipped + k}]" for k in (1, 7, 14)},
        "qty_roll_7": build_rolling_sql(7, "list_avg"),
        "qty_roll_14": build_rolling_sql(14, "list_avg"),
        "sku_avg_28d": build_rolling_sql(28, "list_avg"),
        "sku_std_28d": f"if({build_rolling_sql(28, 'list_unique')} = 1, {flat_std}, {build_rolling_sql(28, 'list_stddev_samp')})",
        "is_weekend": is_weekend,
    }
    return f"""
    WITH RECURSIVE calendar AS MATERIALIZED ({CALENDAR_DAYS}),
    steps(sku_id, feature_date, history, category_te, step_no) AS (
        SELECT *, 0 FROM ({seeds_sql})
        UNION ALL
        SELECT sku_id, calendar_date,
               list_prepend(greatest(round_even({_build_linear_prediction_sql(feature_exprs)}, 0), 0), history[1:28]),
               category_te, step_no + 1
        FROM steps JOIN calendar ON calendar_date = feature_date + 1
        WHERE step_no < {n_steps})
    SELECT sku_id, feature_date, step_no, history[1]::BIGINT AS predicted_qty FROM steps WHERE step_no > 0
    """


def _build_forecast_from_origins_sql(origins_sql: str, n_steps: int) -> str:
    seeds_sql = f"""
    WITH encoded AS (
        SELECT *, avg(target_qty) OVER (PARTITION BY origin, category ORDER BY sale_date, sku_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS category_te
        FROM ({FEATURE_SPLITS}) JOIN (SELECT unnest({origins_sql})::DATE AS origin) ON sale_date < origin)
    SELECT sku_id, max(sale_date), list(target_qty ORDER BY sale_date DESC), arg_max(category_te, sale_date)
    FROM encoded GROUP BY origin, sku_id HAVING count(*) - 28 >= 30
    """
    return _build_linear_recursion_sql(
        seeds_sql,
        n_steps,
        skipped=0,
        is_weekend="(day_of_week >= 5)::INT",
        flat_std=1e-6,
    )


LINEAR_FORECAST = f"""
SELECT sku_id, feature_date AS forecast_date, predicted_qty, strftime(feature_date, '%Y-%m') AS year_month
FROM ({_build_forecast_from_origins_sql("[DATE '2023-09-12']", 90)})
"""

MONTHLY_LINEAR_FORECAST = f"""
SELECT sku_id, year_month, sum(predicted_qty)::BIGINT AS predicted_qty, count(*) AS n_days
FROM ({LINEAR_FORECAST}) GROUP BY ALL
"""

MONTHLY_LINEAR_COMPARISON = f"""
SELECT sku_id, year_month, predicted_qty::DOUBLE AS predicted_monthly_qty, actual_monthly_qty, {MONTHLY_ERRORS}
FROM ({MONTHLY_LINEAR_FORECAST}) JOIN ({MONTHLY_ACTUALS}) USING (sku_id, year_month)
"""

FORECAST_SEEDS = f"""
SELECT sku_id, max(sale_date) OVER sku AS last_date, arg_max(category_te, sale_date) OVER sku AS category_te,
       (27 - (last_date - sale_date))::INT AS position, target_qty
FROM ({MODEL_INPUTS}) WHERE split_name = 'train' AND is_complete WINDOW sku AS (PARTITION BY sku_id)
QUALIFY position >= 0 AND count(*) OVER sku >= 30
"""

ERROR_BY_ORIGIN = f"""
SELECT feature_date - step_no + 1 AS origin_date, step_no, count(*) AS n_pairs,
       sum(f.predicted_qty)::BIGINT AS predicted_qty, sum(target_qty) AS actual_qty,
       avg(abs(f.predicted_qty - target_qty)) AS mae,
       100 * sum(abs(f.predicted_qty - target_qty)) / nullif(sum(target_qty), 0) AS wape
FROM ({_build_forecast_from_origins_sql("generate_series(DATE '2023-03-01', DATE '2024-02-01', INTERVAL 1 MONTH)", 30)}) f
JOIN ({FEATURE_SPLITS}) s ON s.sku_id = f.sku_id AND sale_date = feature_date
GROUP BY 1, 2
"""

_SEEDS_AT_LATEST_SALE = f"""
SELECT sku_id, max(sale_date) - 1, list(daily_qty ORDER BY sale_date DESC), min(category_mean)
FROM (SELECT *, avg(daily_qty) OVER (PARTITION BY category) AS category_mean FROM ({DENSE_PANEL}))
GROUP BY sku_id
"""

FORECAST_BEYOND_SALES = f"""
SELECT sku_id, feature_date + 1 AS demand_date, step_no, predicted_qty
FROM ({_build_linear_recursion_sql(_SEEDS_AT_LATEST_SALE, 30, skipped=1, is_weekend="is_weekend", flat_std=0.0)})
"""
