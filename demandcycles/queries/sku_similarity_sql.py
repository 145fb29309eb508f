"""Brute-force DuckDB reference SQL for the exact queries in :mod:`demandcycles.queries.sku_similarity`."""

from demandcycles.queries.shared_sql import (
    CORRELATION,
    DEMAND,
    FEATURE,
    SKU_SERIES,
    SKUS,
)

_CALENDAR = "calendar AS (SELECT DATE '2018-01-01' + 7 * n::INT AS week FROM range(167) weeks(n))"

_PAIRS = f"""{SKU_SERIES}, {SKUS}, {_CALENDAR},
panel AS (
    SELECT k, category_level, week, if(y > -1, ln(1 + y), 0) AS y
    FROM (SELECT sku_id AS k, category_level, week FROM skus, calendar) LEFT JOIN sums USING (k, week)),
pairs AS (
    SELECT category_level, a.k AS sku_id, b.k AS neighbor_id, {CORRELATION} AS correlation
    FROM panel a JOIN panel b USING (category_level, week) GROUP BY ALL HAVING correlation IS NOT NULL)"""

SKU_TOP_CORRELATED = f"""
WITH {_PAIRS}
SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY round(correlation, 9) DESC, neighbor_id)::INT AS place
FROM pairs WHERE sku_id <> neighbor_id QUALIFY place <= 5"""

SKU_COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS MATERIALIZED (SELECT sku_id, category_level, neighbor_id FROM pairs WHERE round(correlation, 9) >= 0.9),
reached AS (
    FROM links
    UNION
    SELECT reached.sku_id, reached.category_level, links.neighbor_id
    FROM reached JOIN links ON links.sku_id = reached.neighbor_id)
SELECT sku_id, category_level, min(neighbor_id) AS group_id, count(*) AS n_members FROM reached GROUP BY ALL"""

SKU_NEAREST_CLUSTER = f"""
WITH {SKU_SERIES}, {SKUS}, {DEMAND}, {_CALENDAR},
kept AS (SELECT k AS sku_id, week, if(y > -1, ln(1 + y), 0) AS y FROM series WHERE week >= DATE '2018-01-01'),
cluster_panel AS (
    SELECT cluster_name, week, coalesce(y, 0) AS y
    FROM (FROM (SELECT DISTINCT cluster_name FROM cluster_map), calendar)
    LEFT JOIN (SELECT cluster_name, week, {FEATURE} AS y FROM finished GROUP BY ALL) USING (cluster_name, week)),
best AS (
    FROM (SELECT sku_id, cluster_name AS nearest_cluster, {CORRELATION} AS correlation
        FROM kept a JOIN cluster_panel b USING (week) GROUP BY ALL)
    WHERE correlation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY round(correlation, 9) DESC, nearest_cluster) = 1)
SELECT sku_id, nearest_cluster, correlation, cluster_name AS listed_cluster
FROM (SELECT sku_id FROM kept GROUP BY ALL HAVING count(*) >= 52 AND min(y) < max(y))
LEFT JOIN best USING (sku_id) LEFT JOIN skus USING (sku_id)"""
