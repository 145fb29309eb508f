"""DuckDB reference SQL for the queries in :mod:`demandcycles.queries.curves`."""

from demandcycles.queries.shared_sql import (
    CURVE,
    CURVE_TO_HORIZON,
    DECOMPOSED,
    DEMAND,
    FEATURE,
    GAP_FILLED_SERIES,
    GRID_WEIGHTS,
    HOLT_WINTERS,
)

_SHOP_SALES = f"{DEMAND}, sums AS (SELECT shop_id AS k, week, sum(sales) AS y FROM finished GROUP BY ALL), {GAP_FILLED_SERIES}"
_CLUSTERED = "finished WHERE week >= DATE '2016-01-01' AND cluster_name IS NOT NULL"
_LOG_RATE = """CASE WHEN sum(sales) = 0 THEN 0
    WHEN sum(stock) <> 0 AND sum(sales) / sum(stock) > -1 THEN ln(1 + sum(sales) / sum(stock)) END"""

TOTAL_CURVE_BY_TARGET = f"""
WITH {DEMAND},
totals AS (SELECT week, sum(sales) AS sales, sum(stock)::DOUBLE AS num_instock_items FROM finished GROUP BY ALL),
series AS (
    FROM (SELECT *, sales / nullif(num_instock_items, 0) AS sales_norm,
        if(sales > -1, ln(1 + sales), NULL) AS log_sales,
        if(sales_norm > -1, ln(1 + sales_norm), NULL) AS log_sales_norm FROM totals)
    UNPIVOT INCLUDE NULLS (y FOR k IN (sales, num_instock_items, sales_norm, log_sales, log_sales_norm))),
{CURVE}
SELECT k AS target, week AS begin_of_week, smooth_seasonality FROM curve"""

SHOP_SEASONAL_CURVES = f"""
WITH {DEMAND},
series AS (SELECT shop_id AS k, week, sum(sales) / nullif(sum(stock), 0) AS y FROM finished GROUP BY ALL), {CURVE}
SELECT k AS shop_id, week AS begin_of_week, smooth_seasonality FROM curve"""

DESEASONALIZED_SHOP_DEMAND = f"""
WITH {DEMAND},
series AS (SELECT 'ALL' AS k, week, sum(sales) / nullif(sum(stock), 0) AS y FROM finished GROUP BY ALL), {CURVE}
SELECT shop_id, week AS begin_of_week, sum(sales) AS sales, sum(sales) / nullif(sum(stock), 0) AS sales_norm,
    smooth_seasonality, sales_norm - smooth_seasonality AS adjusted
FROM finished LEFT JOIN curve USING (week) GROUP BY shop_id, week, smooth_seasonality"""

CATEGORY_SEASONAL_CURVES = f"""
WITH {DEMAND},
sums AS (SELECT category_level AS k, week, coalesce(sum(sales) / nullif(sum(stock), 0), 0) AS y
    FROM finished GROUP BY ALL),
{GAP_FILLED_SERIES}, horizon AS (SELECT 156), {CURVE_TO_HORIZON}
SELECT k AS category_level, week AS begin_of_week, smooth_seasonality, is_future FROM curve"""

CATEGORY_PEAK_WEEKS = f"""
SELECT category_level, kind, begin_of_week, smooth_seasonality, row_number() OVER (
    PARTITION BY category_level, kind ORDER BY direction * round(smooth_seasonality, 9), begin_of_week)::INT AS place
FROM ({CATEGORY_SEASONAL_CURVES}), (VALUES ('peak', -1), ('trough', 1)) kinds(kind, direction)
WHERE begin_of_week BETWEEN DATE '2021-03-15' AND DATE '2022-03-07'
QUALIFY place <= 3 AND count(*) OVER (PARTITION BY category_level, kind) = 52"""

CLUSTER_CURVES_GRID = f"""
WITH RECURSIVE {DEMAND},
sums AS (SELECT cluster_name AS k, week, {_LOG_RATE} AS y FROM {_CLUSTERED} GROUP BY ALL),
{GAP_FILLED_SERIES}, {GRID_WEIGHTS}, {HOLT_WINTERS}
SELECT k AS cluster_name, week AS begin_of_week, exp(predicted) - 1 AS seasonality, false AS is_future FROM fitted
UNION ALL SELECT k, week, exp(predicted) - 1, true FROM forecasts"""

RECONCILED_SHOP_FORECASTS = f"""
WITH RECURSIVE {DEMAND}, chain AS ({CLUSTER_CURVES_GRID}),
sums AS (
    SELECT struct_pack(shop_id, cluster_name) AS k, week, {_LOG_RATE} AS y, sum(stock)::BIGINT AS n_items
    FROM {_CLUSTERED} GROUP BY ALL),
{GAP_FILLED_SERIES}, {GRID_WEIGHTS}, {HOLT_WINTERS},
bases AS (
    SELECT sums.k.shop_id, cluster_name, begin_of_week, n_items AS stock, predicted IS NOT NULL AS has_own_curve,
        greatest(coalesce(exp(predicted) - 1, seasonality), 0) AS base_forecast,
        greatest(seasonality, 0) AS chain_forecast
    FROM (SELECT *, min(begin_of_week) OVER (PARTITION BY cluster_name) - 7 AS last_week FROM chain WHERE is_future)
    JOIN sums ON sums.k.cluster_name = cluster_name AND sums.week = last_week AND n_items > 0
    LEFT JOIN forecasts ON forecasts.k = sums.k AND forecasts.week = begin_of_week)
SELECT * EXCLUDE (mean), if(mean < 1e-6, chain_forecast, base_forecast * chain_forecast / mean) AS forecast
FROM (SELECT *, sum(base_forecast * stock) OVER shops / sum(stock) OVER shops AS mean
    FROM bases WINDOW shops AS (PARTITION BY cluster_name, begin_of_week))"""

SHAPE_OUTPUT = f"""
WITH RECURSIVE {DEMAND},
sums AS (SELECT cluster_name AS k, week, if(sum(sales) > -1, ln(1 + sum(sales)), NULL) AS y
    FROM {_CLUSTERED} GROUP BY ALL),
{GAP_FILLED_SERIES}, {GRID_WEIGHTS}, {HOLT_WINTERS}
SELECT week AS begin_of_week, exp(predicted) - 1 AS seasonality, k AS cluster, 'log_sales' AS target,
    DATE '2021-03-17' AS run_date
FROM forecasts WHERE horizon <= 52"""

DECOMPOSE = f"""
WITH {DEMAND},
sums AS (
    SELECT struct_pack(shop_id, cluster_name) AS k, week, {FEATURE} AS y
    FROM finished WHERE cluster_name IS NOT NULL GROUP BY ALL),
{GAP_FILLED_SERIES}, {DECOMPOSED}
SELECT k.shop_id, k.cluster_name, week AS begin_of_week, y AS log_sales_norm, trend, seasonal, resid FROM decomposed"""

MOVING_TREND = f"""
WITH {_SHOP_SALES}, {DECOMPOSED}
SELECT k AS shop_id, week AS begin_of_week, y AS sales, mean AS trend FROM centred"""

EXTRAPOLATE_TREND = f"""
WITH {_SHOP_SALES}, {DECOMPOSED}
SELECT k AS shop_id, week AS begin_of_week, trend, mean IS NULL AS is_extended FROM trended"""

CENTERED_MEAN = f"""
WITH {_SHOP_SALES}
SELECT k AS shop_id, week AS begin_of_week, y AS sales,
    if(count(*) OVER four = 4, avg(y) OVER four, NULL) AS month_mean,
    if(count(*) OVER thirteen = 13, avg(y) OVER thirteen, NULL) AS quarter_mean
FROM series
WINDOW four AS (PARTITION BY k ORDER BY week ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING),
    thirteen AS (PARTITION BY k ORDER BY week ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)"""

PROTECT_PEAK = f"""
WITH {_SHOP_SALES}
SELECT k AS shop_id, week AS begin_of_week, y AS sales,
    if(month(week) = 12 OR dayofyear(week) <= 21 OR count(*) OVER five < 5, y, avg(y) OVER five) AS smooth_sales
FROM series WINDOW five AS (PARTITION BY k ORDER BY week ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"""

REPEAT_CYCLE = f"""
WITH {_SHOP_SALES},
ends AS (SELECT k, max(week) AS last_week, unnest(range(1, 157))::INT AS horizon
    FROM series GROUP BY k HAVING count(*) >= 52)
SELECT ends.k AS shop_id, last_week + 7 * horizon AS begin_of_week, horizon, y AS sales
FROM ends JOIN series ON series.k = ends.k AND week = last_week + 7 * ((horizon - 1) % 52 - 51)"""
