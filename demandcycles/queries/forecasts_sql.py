"""DuckDB reference SQL for the queries in :mod:`demandcycles.queries.forecasts` that do not need an optimizer."""

from demandcycles.queries.curves_sql import CLUSTER_CURVES_GRID
from demandcycles.queries.shared_sql import (
    DEFAULT_WEIGHTS,
    GRID_WEIGHTS,
    HOLT_WINTERS,
    SKU_ROWS,
    SKU_SERIES,
    SKUS,
)
from demandcycles.queries.weekly_job_sql import TOTAL_SEASONAL_CURVE

FUTURE_WEEKS = f"""
WITH {SKU_ROWS}
SELECT sku_id, h::INT AS horizon, last_week + 7 * horizon AS begin_of_week
FROM (SELECT sku_id, max(week) AS last_week FROM sku_rows GROUP BY ALL), range(1, 105) steps(h)"""

SEASONAL_NAIVE_FORECAST = f"""
WITH {SKU_SERIES},
ends AS (SELECT k, max(week) AS last_week, unnest(range(1, 105))::INT AS h FROM series GROUP BY k HAVING count(*) >= 52)
SELECT k AS sku_id, week AS begin_of_week, 0 AS horizon, y AS qty FROM series SEMI JOIN ends USING (k)
UNION ALL
SELECT ends.k, last_week + 7 * h, h, y
FROM ends JOIN series ON series.k = ends.k AND week = last_week + 7 * ((h - 1) % 52 - 51)"""

HOLT_WINTERS_FITTED = f"""
WITH RECURSIVE {SKU_SERIES}, {DEFAULT_WEIGHTS}, {HOLT_WINTERS}
SELECT k AS sku_id, week AS begin_of_week, y AS qty, predicted AS fitted FROM fitted"""

HOLT_WINTERS_FORECAST = f"""
WITH RECURSIVE {SKU_SERIES}, {DEFAULT_WEIGHTS}, {HOLT_WINTERS}
SELECT k AS sku_id, horizon, week AS begin_of_week, predicted AS forecast FROM forecasts"""

HOLT_WINTERS_GRID_FIT = f"""
WITH RECURSIVE {SKU_SERIES}, {GRID_WEIGHTS}, {HOLT_WINTERS}
SELECT k AS sku_id, n AS n_weeks, alpha, beta, gamma, sse, level AS final_level, trend AS final_trend FROM models"""

APPEND_HORIZON = f"""
WITH RECURSIVE {SKU_SERIES}, {GRID_WEIGHTS}, {HOLT_WINTERS}
SELECT k AS sku_id, week AS begin_of_week, y AS qty, false AS is_future FROM series
UNION ALL SELECT k, week, predicted, true FROM forecasts WHERE horizon <= 52"""

FORECAST_BACKTEST = f"""
WITH RECURSIVE sales AS (WITH {SKU_SERIES} SELECT k AS sku_id, week, y FROM series),
origins AS (SELECT unnest(['2020-03-16', '2020-06-15', '2020-09-14', '2020-12-14']::DATE[]) AS origin),
series AS (SELECT struct_pack(sku_id, origin) AS k, week, y FROM sales JOIN origins ON week < origin),
{DEFAULT_WEIGHTS}, {HOLT_WINTERS}
SELECT k.sku_id, k.origin, sum(actual.y) AS actual_qty, avg(abs(predicted - actual.y)) AS mae_holt_winters,
    avg(abs(naive.y - actual.y)) AS mae_naive, avg(predicted - actual.y) AS bias_holt_winters
FROM forecasts JOIN sales actual ON actual.sku_id = k.sku_id AND actual.week = forecasts.week
JOIN sales naive ON naive.sku_id = k.sku_id AND naive.week = forecasts.week - 364
WHERE horizon <= 13 GROUP BY ALL HAVING count(*) = 13"""

SKU_CURVE_FEED = f"""
WITH {SKUS}
SELECT sku_id, begin_of_week, cluster_name, smooth_seasonality, seasonality
FROM (SELECT sku_id, cluster_name, DATE '2021-03-15' + 7 * unnest(range(104))::INT AS begin_of_week FROM skus)
LEFT JOIN ({TOTAL_SEASONAL_CURVE}) USING (begin_of_week)
LEFT JOIN ({CLUSTER_CURVES_GRID}) USING (cluster_name, begin_of_week)"""

SKU_FORECAST_FROM_CLUSTER = f"""
WITH {SKUS}, {SKU_ROWS}, curves AS ({CLUSTER_CURVES_GRID}),
stocked AS (
    SELECT sku_id, begin_of_week, sum(units) AS units
    FROM sku_rows WHERE week >= DATE '2020-03-16' GROUP BY ALL HAVING bool_or(in_stock)),
factors AS (
    SELECT sku_id, cluster_name, sum(units) / sum(seasonality) AS factor
    FROM stocked JOIN skus USING (sku_id) JOIN curves USING (cluster_name, begin_of_week)
    GROUP BY ALL HAVING sum(seasonality) >= 0.001)
SELECT sku_id, begin_of_week, cluster_name, factor, factor * seasonality AS forecast
FROM factors JOIN curves USING (cluster_name) WHERE begin_of_week BETWEEN DATE '2021-03-15' AND DATE '2022-03-07'"""

STOCKOUT_LOST_SALES = f"""
WITH {SKUS}, {SKU_ROWS},
weeks AS (
    SELECT sku_id, begin_of_week AS week, units, stocked, seasonality AS weight
    FROM (SELECT sku_id, begin_of_week, sum(units) AS units, bool_or(in_stock) AS stocked FROM sku_rows GROUP BY ALL)
    LEFT JOIN skus USING (sku_id) LEFT JOIN ({CLUSTER_CURVES_GRID}) USING (cluster_name, begin_of_week)),
runs AS (
    SELECT sku_id, min(week) AS first_week, count(*) AS n_weeks, sum(units) AS sold_qty,
        if(count(weight) = count(*), sum(weight), NULL) AS run_weight
    FROM (SELECT *, week - 7 * (rank() OVER (PARTITION BY sku_id ORDER BY week))::INT AS run
        FROM weeks WHERE NOT stocked)
    GROUP BY sku_id, run),
bases AS (
    SELECT sku_id, first_week, count(*) AS n, sum(units) AS units, if(count(weight) = n, sum(weight), NULL) AS weight
    FROM (FROM runs JOIN weeks USING (sku_id) WHERE stocked AND week < first_week
        QUALIFY rank() OVER (PARTITION BY sku_id, first_week ORDER BY week DESC) <= 13)
    GROUP BY sku_id, first_week)
SELECT sku_id, first_week, n_weeks, sold_qty,
    coalesce(run_weight IS NOT NULL AND weight >= 0.001, false) AS is_seasonal,
    units * if(is_seasonal, run_weight / weight, n_weeks / n) AS expected_qty,
    if(n IS NULL, NULL, greatest(expected_qty - sold_qty, 0)) AS lost_qty
FROM runs LEFT JOIN bases USING (sku_id, first_week)"""
