"""DuckDB SQL equivalents of the queries in :mod:`demandcycles.queries.categories`."""

from demandcycles.queries.shared_sql import (
    CATEGORY_PANEL,
    DEMAND,
    FIGURES,
    MEASURE_SUMS,
    SKU_ROWS,
    SKUS,
)

_IS_SPARSE = "contains(category_level, 'Advent')"

CATEGORY_KEY = f"""
WITH {DEMAND} SELECT category_level_1, category_level_2, plain_key, count(*) AS n_rows FROM demand GROUP BY ALL"""

NORMALIZE_CATEGORIES = f"WITH {DEMAND} SELECT {FIGURES}, category_level FROM demand"

RECODE_BY_RULES = f"WITH {SKUS} SELECT sku_id, plain_key, category_level FROM skus"

RECODE_RULE_AUDIT = f"""
WITH {DEMAND},
matches AS (
    SELECT rule_no, plain_key, sales, rule_no = max(rule_no) OVER (PARTITION BY plain_key) AS won
    FROM demand JOIN recode_rules ON contains(lower(plain_key), match_text))
SELECT rule_no, new_category, count(won) AS n_matched, count(*) FILTER (won) AS n_won,
    count(DISTINCT plain_key) FILTER (won) AS n_keys_won, coalesce(sum(sales) FILTER (won), 0) AS qty_won
FROM recode_rules LEFT JOIN matches USING (rule_no) GROUP BY ALL"""

STATIC_CATEGORY_CLUSTERS = f"""
WITH {DEMAND}
SELECT category_level, cluster_name, min(week) AS first_week, max(week) AS last_week, count(*) AS n_rows
FROM finished WHERE cluster_name IS NOT NULL GROUP BY ALL"""

STATIC_CLUSTERS = f"WITH {SKUS} SELECT sku_id, category_level, cluster_name FROM skus WHERE cluster_name IS NOT NULL"

ATTACH_CLUSTERS = f"""
WITH {DEMAND}
SELECT * EXCLUDE (category_level_1, category_level_2)
FROM (SELECT cluster_name, category_level, {FIGURES} FROM finished WHERE cluster_name IS NOT NULL)"""

DISTINCT_KEYS = (
    f"WITH {DEMAND} SELECT DISTINCT shop_id, category_level, cluster_name FROM finished"
)

KEYS_MATCHING = f"""
WITH {DEMAND}
SELECT shop_id, category_level, year(week)::INT AS week_year, min(week) AS first_week, max(week) AS last_week,
    count(DISTINCT week) AS n_weeks
FROM finished WHERE {_IS_SPARSE} GROUP BY ALL"""

WEEK_KEY_GRID = f"""
WITH {DEMAND}
FROM (SELECT DISTINCT shop_id, category_level FROM finished WHERE {_IS_SPARSE}),
    (SELECT DISTINCT begin_of_week FROM finished)"""

MERGE_PADDED = f"""
WITH {DEMAND}
SELECT shop_id, category_level, begin_of_week, coalesce(sum(sales), 0) AS qty_capped,
    coalesce(sum(stock), 0)::BIGINT AS num_instock_items, count(week) = 0 AS is_padding
FROM finished FULL JOIN ({WEEK_KEY_GRID}) USING (shop_id, category_level, begin_of_week) GROUP BY ALL"""

PAD_SPARSE_KEYS = f"""
WITH {SKU_ROWS}, {SKUS},
grid AS (
    FROM (SELECT DISTINCT sku_id FROM sku_rows JOIN skus USING (sku_id) WHERE {_IS_SPARSE}),
        (SELECT DISTINCT week FROM sku_rows))
SELECT sku_id, week AS begin_of_week, coalesce(sum(units), 0) AS qty, count(units) = 0 AS is_padding
FROM grid LEFT JOIN sku_rows USING (sku_id, week) GROUP BY sku_id, week"""

PAD_SPARSE_CATEGORIES = f"""
WITH {DEMAND},
grid AS (FROM (SELECT DISTINCT category_level FROM finished WHERE {_IS_SPARSE}), (SELECT DISTINCT week FROM finished))
SELECT category_level, begin_of_week, {MEASURE_SUMS}, false AS is_padding FROM finished GROUP BY ALL
UNION ALL SELECT category_level, week, 0, 0, 0, 0, true FROM grid ANTI JOIN finished USING (category_level, week)"""

CATEGORY_FEATURE_PANEL = f"""
WITH {CATEGORY_PANEL}
SELECT category_level, week AS begin_of_week, y AS log_sales_norm,
    if(min(y) OVER whole < max(y) OVER whole, (y - avg(y) OVER whole) / stddev_pop(y) OVER whole, 0) AS z_score
FROM panel WINDOW whole AS (PARTITION BY category_level)"""

CATEGORY_WEEK_MATRIX = f"""
WITH {CATEGORY_PANEL} SELECT week AS begin_of_week, list(y ORDER BY category_level) AS cells FROM panel GROUP BY ALL"""
