"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`demandcycles.queries.sku_series`."""

from demandcycles.queries.shared_sql import DECOMPOSED, SKU_SERIES, SKUS

CHECK_SERIES = """
WITH dated AS (
    SELECT *, if(isodow(begin_of_week) = 1, begin_of_week, NULL) AS monday
    FROM sku_weeks WHERE begin_of_week IS NULL OR begin_of_week < DATE '2021-03-15')
SELECT sku_id, min(monday) AS first_week, max(monday) AS last_week, count(DISTINCT monday) AS n_weeks,
    coalesce((last_week - first_week) // 7 + 1 - n_weeks, 0) AS n_missing_weeks, count(monday) - n_weeks AS n_repeats,
    count(*) - count(monday) AS n_bad_dates, count(*) FILTER (isfinite(qty) IS NOT TRUE) AS n_bad_values,
    CASE WHEN n_bad_dates > 0 THEN 'bad_date' WHEN n_repeats > 0 THEN 'repeated_week'
        WHEN n_missing_weeks > 0 THEN 'gap'
        WHEN n_bad_values > 0 THEN 'bad_value' WHEN n_weeks < 104 THEN 'too_short' ELSE 'ok' END AS status
FROM dated GROUP BY sku_id"""

FILL_WEEK_GAPS = f"""
WITH {SKU_SERIES}
SELECT k AS sku_id, week AS begin_of_week, (row_number() OVER (PARTITION BY k ORDER BY week) - 1)::INT AS week_no,
    y AS qty, is_filled
FROM series"""

LAST_CYCLE = f"""
WITH {SKU_SERIES}
SELECT k AS sku_id, week AS begin_of_week, y AS qty FROM sums QUALIFY week > max(week) OVER (PARTITION BY k) - 364"""

UNLOG_SALES = f"""
WITH {SKU_SERIES}
SELECT k AS sku_id, avg(y) AS mean_qty, exp(avg(if(y > -1, ln(1 + y), 0))) - 1 AS typical_qty FROM sums GROUP BY k"""

PEAK_PRESERVING_SMOOTH = f"""
WITH {SKU_SERIES},
means AS (
    SELECT *, if(count(*) OVER five = 5, avg(y) OVER five, NULL) AS centered_mean
    FROM series WINDOW five AS (PARTITION BY k ORDER BY week ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))
SELECT k AS sku_id, week AS begin_of_week, y AS qty, centered_mean,
    if(month(week) = 12, y, coalesce(centered_mean, y)) AS smooth_december,
    if(month(week) = 12 OR dayofyear(week) <= 21, y, coalesce(centered_mean, y)) AS smooth_holidays
FROM means"""

DECOMPOSE_SERIES = f"""
WITH {SKU_SERIES}, {DECOMPOSED}
SELECT k AS sku_id, week AS begin_of_week, y AS qty, trend, seasonal, resid FROM decomposed"""

SEASONAL_STRENGTH = f"""
SELECT sku_id, count(*) AS n_weeks, max(seasonal) - min(seasonal) AS amplitude,
    if(var_pop(seasonal + resid) < 1e-9, NULL, greatest(0, 1 - var_pop(resid) / var_pop(seasonal + resid)))
        AS seasonal_strength,
    if(var_pop(trend + resid) < 1e-9, NULL, greatest(0, 1 - var_pop(resid) / var_pop(trend + resid))) AS trend_strength
FROM ({DECOMPOSE_SERIES}) GROUP BY sku_id"""

RESIDUAL_ANOMALIES = f"""
SELECT sku_id, begin_of_week, qty, trend + seasonal AS expected,
    (resid - avg(resid) OVER sku) / stddev_pop(resid) OVER sku AS score, if(score > 0, 'spike', 'dip') AS direction
FROM ({DECOMPOSE_SERIES}) WINDOW sku AS (PARTITION BY sku_id)
QUALIFY stddev_pop(resid) OVER sku >= 1e-6 AND abs(score) > 3"""

TREND_GROWTH_LEADERS = f"""
WITH {SKU_SERIES}, {DECOMPOSED}, {SKUS}
SELECT category_level, sku_id, latest.trend AS trend_now, latest.trend - earlier.trend AS growth,
    row_number() OVER (PARTITION BY category_level ORDER BY round(growth, 6) DESC, sku_id)::INT AS place
FROM trended latest JOIN trended earlier USING (k) JOIN skus ON sku_id = k
WHERE latest.week = DATE '2021-03-08' AND earlier.week = DATE '2020-03-09' QUALIFY place <= 10"""
