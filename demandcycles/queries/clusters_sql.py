"""DuckDB SQL equivalents of the queries in :mod:`demandcycles.queries.clusters` that do not need a dendrogram."""

from demandcycles.queries.shared_sql import CATEGORY_PANEL, CORRELATION, FEATURE

CATEGORY_CORRELATION = f"""
WITH {CATEGORY_PANEL}
SELECT a.category_level AS category_a, b.category_level AS category_b, {CORRELATION} AS correlation,
    sqrt(2 * (1 - correlation)) AS distance
FROM panel a JOIN panel b ON a.week = b.week AND a.category_level < b.category_level GROUP BY 1, 2"""

CORRELATION_DISTANCE = f"""
WITH pairs AS ({CATEGORY_CORRELATION})
SELECT category_a AS category_level, category_b AS nearest_category, distance
FROM (FROM pairs UNION ALL SELECT category_b, category_a, correlation, distance FROM pairs) WHERE distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category_a ORDER BY round(correlation, 9) DESC, category_b) = 1"""

SERIES_CORRELATION = f"""
WITH {CATEGORY_PANEL},
shop_panel AS (
    SELECT shop_id, category_level, week, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT shop_id, category_level FROM recent)
    JOIN (SELECT DISTINCT shop_id, week FROM recent) USING (shop_id)
    LEFT JOIN (SELECT shop_id, category_level, week, {FEATURE} AS y FROM recent GROUP BY ALL)
    USING (shop_id, category_level, week)),
pairs AS (
    SELECT shop_id, a.category_level, b.category_level AS partner, {CORRELATION} AS correlation
    FROM shop_panel a JOIN shop_panel b USING (shop_id, week) WHERE a.category_level <> b.category_level GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY shop_id, category_level ORDER BY round(correlation, 9) DESC,
    partner)::INT AS place
FROM pairs WHERE correlation IS NOT NULL QUALIFY place <= 3"""

UNMAPPED_CATEGORY_SUGGESTIONS = f"""
WITH {CATEGORY_PANEL},
cluster_panel AS (
    SELECT cluster_name, week, coalesce(y, 0) AS y
    FROM (FROM (SELECT DISTINCT cluster_name FROM cluster_map), (SELECT DISTINCT week FROM recent))
    LEFT JOIN (SELECT cluster_name, week, {FEATURE} AS y FROM recent GROUP BY ALL) USING (cluster_name, week)),
best AS (
    FROM (SELECT category_level, cluster_name, {CORRELATION} AS correlation
        FROM panel a JOIN cluster_panel b USING (week) GROUP BY ALL)
    WHERE correlation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_level ORDER BY round(correlation, 9) DESC, cluster_name) = 1)
SELECT *, sales / nullif((SELECT sum(sales) FROM recent), 0) AS sales_share
FROM (SELECT category_level, sum(sales) AS sales FROM recent WHERE cluster_name IS NULL GROUP BY ALL)
LEFT JOIN best USING (category_level)"""
