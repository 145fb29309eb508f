"""DuckDB reference SQL for :mod:`demandcycles.queries.sums`."""

from demandcycles.queries.shared_sql import DEMAND, GAP_FILLED_SERIES, MEASURE_SUMS

_CLUSTERED = "finished WHERE week >= DATE '2016-01-01' AND cluster_name IS NOT NULL"
_LOGS = """if(sales > -1, ln(1 + sales), NULL) AS log_sales,
    if(sales_norm > -1, ln(1 + sales_norm), NULL) AS log_sales_norm"""
_SHOP_WEEKS = f"""{DEMAND},
shop_weeks AS (
    SELECT shop_id, begin_of_week, sum(sales) AS sales, sum(sales) / nullif(sum(stock), 0) AS sales_norm
    FROM finished GROUP BY ALL)"""

WEEKLY_TOTALS = f"WITH {DEMAND} SELECT begin_of_week, {MEASURE_SUMS}, count(*) AS n_rows FROM finished GROUP BY ALL"

CATEGORY_WEEKLY = f"WITH {DEMAND} SELECT category_level, begin_of_week, {MEASURE_SUMS} FROM finished GROUP BY ALL"

CLUSTER_WEEKLY = f"WITH {DEMAND} SELECT cluster_name, begin_of_week, {MEASURE_SUMS} FROM {_CLUSTERED} GROUP BY ALL"

CLUSTER_WEEKLY_SERIES = f"""
WITH {DEMAND},
sums AS (
    SELECT struct_pack(shop_id, cluster_name) AS k, week, sum(sales) AS y, sum(stock) AS stock
    FROM {_CLUSTERED} GROUP BY ALL),
{GAP_FILLED_SERIES}
SELECT k.shop_id, k.cluster_name, week AS begin_of_week, series.y AS sales,
    if(sales = 0, 0, sales / nullif(stock, 0)) AS sales_norm, {_LOGS}, is_filled
FROM series LEFT JOIN sums USING (k, week)"""

SALES_PER_ITEM = f"""
WITH {DEMAND}
SELECT shop_id, category_level, begin_of_week, sum(sales) / nullif(sum(stock), 0) AS sales_norm
FROM finished GROUP BY ALL"""

LOG_SALES = f"WITH {_SHOP_WEEKS} SELECT shop_id, begin_of_week, {_LOGS} FROM shop_weeks"

STANDARDIZE = f"""
WITH {_SHOP_WEEKS}
SELECT shop_id, begin_of_week, sales, if(min(sales) OVER shop < max(sales) OVER shop,
    (sales - avg(sales) OVER shop) / stddev_pop(sales) OVER shop, 0) AS z_score
FROM shop_weeks WINDOW shop AS (PARTITION BY shop_id)"""

CALENDAR_PARTS = f"""
WITH {DEMAND}
SELECT shop_id, year(week)::INT AS week_year, month(week)::INT AS week_month, min(day(week))::INT AS first_monday,
    count(DISTINCT week) AS n_weeks, sum(sales) AS sales
FROM finished GROUP BY ALL"""

SERIES_BOUNDS = f"""
WITH {DEMAND}
SELECT shop_id, category_level_1, category_level_2, min(week) AS first_week, max(week) AS last_week
FROM finished GROUP BY ALL"""

ORDER_SERIES = f"""
WITH {DEMAND},
sums AS (SELECT struct_pack(shop_id, category_level) AS k, week, sum(sales) AS y FROM finished GROUP BY ALL), {GAP_FILLED_SERIES}
SELECT k.shop_id, k.category_level, min(week) AS first_week, list(y ORDER BY week) AS sales FROM series GROUP BY ALL"""

ALIGN_YEAR_OVER_YEAR = f"""
WITH {DEMAND},
sums AS (SELECT shop_id, category_level, week, sum(sales) AS sales FROM finished GROUP BY ALL),
moved AS (SELECT shop_id, category_level, week + 364 AS week, sales AS sales_year_ago FROM sums)
SELECT shop_id, category_level, week AS begin_of_week, sales, sales_year_ago,
    if(sales_year_ago > 0, sales / sales_year_ago - 1, NULL) AS growth
FROM sums FULL JOIN moved USING (shop_id, category_level, week) WHERE week < DATE '2021-03-15'"""

SALES_PER_ITEM_BRIDGE = f"""
WITH {DEMAND},
cells AS (
    SELECT curve, if(curve = 'total', 'ALL', cluster_name) AS name, shop_id, category_level, week,
        sum(sales) AS sales, sum(stock) AS stock
    FROM finished, unnest(['total', 'cluster']) kinds(curve) GROUP BY ALL),
rates AS (SELECT curve, name, week, sum(sales) / sum(stock) AS rate FROM cells GROUP BY ALL HAVING sum(stock) > 0),
comparable AS (
    SELECT curve, name, a.week, count(*) AS n,
        sum((a.sales / a.stock - b.sales / b.stock) * b.stock) / sum(b.stock) AS own_change,
        sum(a.sales) / sum(a.stock) - sum(b.sales) / sum(b.stock) AS joint_change
    FROM cells a JOIN cells b USING (curve, name, shop_id, category_level)
    WHERE b.week = a.week - 364 AND a.stock > 0 AND b.stock > 0 GROUP BY ALL)
SELECT curve, name AS cluster_name, week AS begin_of_week, coalesce(n, 0) AS n_comparable, rate - old AS total_change,
    coalesce(own_change, 0) AS like_for_like, coalesce(joint_change - own_change, 0) AS mix_effect,
    total_change - like_for_like - mix_effect AS range_effect
FROM rates JOIN (SELECT curve, name, week + 364 AS week, rate AS old FROM rates) USING (curve, name, week)
LEFT JOIN comparable USING (curve, name, week)"""
