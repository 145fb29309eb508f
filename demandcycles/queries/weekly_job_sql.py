"""DuckDB reference SQL for the queries in :mod:`demandcycles.queries.weekly_job` that can be expressed in SQL."""

from demandcycles.queries.curves_sql import CLUSTER_CURVES_GRID
from demandcycles.queries.inputs_sql import MERGE_RESTATEMENTS
from demandcycles.queries.shared_sql import CURVE, DEMAND, IS_COMPLETE_WEEK

TOTAL_SEASONAL_CURVE = f"""
WITH {DEMAND},
series AS (SELECT 'ALL' AS k, week, sum(sales) / nullif(sum(stock), 0) AS y FROM finished GROUP BY ALL), {CURVE}
SELECT week AS begin_of_week, smooth_seasonality FROM curve"""

RESTATED_TOTAL_CURVE = f"""
WITH series AS (
    SELECT 'ALL' AS k, begin_of_week AS week, sum(qty_capped) / nullif(sum(num_instock_items), 0) AS y
    FROM ({MERGE_RESTATEMENTS}) WHERE {IS_COMPLETE_WEEK} GROUP BY ALL),
{CURVE}
SELECT week AS begin_of_week, curve.smooth_seasonality, curve.smooth_seasonality - reported.smooth_seasonality AS change
FROM curve LEFT JOIN ({TOTAL_SEASONAL_CURVE}) reported ON reported.begin_of_week = curve.week"""

REFRESH_JOB = f"""
SELECT 'total' AS curve, 'ALL' AS cluster_name, begin_of_week, smooth_seasonality AS seasonality
FROM ({TOTAL_SEASONAL_CURVE})
UNION ALL SELECT 'cluster', cluster_name, begin_of_week, seasonality FROM ({CLUSTER_CURVES_GRID})"""

REFRESH_RESTART_AFTER_STOP = f"""
SELECT curve, cluster_name, min(begin_of_week) AS first_week, max(begin_of_week) AS last_week,
    count(*) AS n_rows, count(seasonality) AS n_values
FROM ({REFRESH_JOB}) GROUP BY ALL"""

BACKFILL_TOTAL_CURVES = f"""
WITH {DEMAND},
runs AS (SELECT DATE '2021-03-17' - 7 * back::INT AS k FROM range(13) weeks(back)),
series AS (
    SELECT k, week, sum(sales) / nullif(sum(stock), 0) AS y
    FROM finished JOIN runs ON loaded_at < k AND week < date_trunc('week', k) GROUP BY ALL),
{CURVE}
SELECT curve.k AS run_date, curve.week AS begin_of_week, curve.smooth_seasonality,
    curve.smooth_seasonality - earlier.smooth_seasonality AS revision
FROM curve LEFT JOIN curve earlier ON earlier.k = curve.k - 7 AND earlier.week = curve.week"""
