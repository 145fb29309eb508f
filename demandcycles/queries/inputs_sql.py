"""DuckDB reference SQL for the queries in :mod:`demandcycles.queries.inputs`."""

from demandcycles.queries.shared_sql import (
    DEMAND,
    FIGURES,
    MEASURE_SUMS,
    SKU_ROWS,
    SKUS,
)

SCAN_TABLE = f"SELECT {FIGURES} FROM weekly_demand"

READ_COMPLETE_WEEKS = f"""
SELECT {FIGURES}, date_trunc('week', begin_of_week)::DATE AS week_monday, year(begin_of_week)::INT AS week_year,
    month(begin_of_week)::INT AS week_month, day(begin_of_week)::INT AS week_day
FROM weekly_demand WHERE begin_of_week < DATE '2021-03-15'"""

COMPLETE_WEEKS = """
SELECT sku_id, begin_of_week, if(isnan(qty), NULL, qty) AS qty, in_stock
FROM sku_weeks WHERE begin_of_week < DATE '2021-03-15'"""

HISTORY_FROM = f"""
WITH {DEMAND}
SELECT shop_id, count(*) AS n_rows, count(DISTINCT week) AS n_curve_weeks,
    count(DISTINCT week) FILTER (year(week) >= 2018) AS n_clustering_weeks
FROM finished WHERE year(week) >= 2016 GROUP BY ALL"""

ZERO_FILL = """
SELECT sku_id, begin_of_week, if(isfinite(qty), qty, 0) AS qty, isfinite(qty) IS NOT TRUE AS is_filled FROM sku_weeks"""

WEEK_START = """
SELECT shop_id, date_trunc('week', loaded_at)::DATE AS arrival_week, count(*) AS n_rows,
    min(begin_of_week) AS oldest_week
FROM weekly_demand GROUP BY ALL"""

PARSE_WEEK = r"""
WITH dated AS (
    SELECT file_name, trim(split_part(raw_line, ',', 2), '"') AS field,
        if(regexp_full_match(field, '\d{4}-\d\d-\d\d( 00:00:00)?') AND field >= '0001',
            try_cast(field[:10] AS DATE), NULL) AS week
    FROM demand_extract WHERE raw_line <> '' AND NOT starts_with(raw_line, 'SHOP_ID,'))
SELECT file_name, min(week) AS first_week, max(week) AS last_week, count(*) AS n_lines,
    count(*) - count(week) AS n_undated
FROM dated GROUP BY ALL"""

DEMAND_QUALITY_REPORT = """
SELECT shop_id, count(*) AS n_rows,
    count(*) FILTER (begin_of_week IS NULL) AS n_null_week,
    count(*) FILTER (isodow(begin_of_week) <> 1) AS n_off_monday,
    count(*) FILTER (begin_of_week >= DATE '2021-03-15') AS n_unfinished,
    count(*) - count(DISTINCT struct_pack(
        begin_of_week, category_level_1, category_level_2, qty, qty_capped, num_sold_items,
            num_instock_items)) AS n_repeats,
    count(*) FILTER (isfinite(qty_capped) IS NOT TRUE OR num_instock_items IS NULL) AS n_missing,
    count(*) FILTER (isfinite(qty_capped) AND qty_capped < 0) AS n_negative,
    count(*) FILTER (isfinite(qty_capped) AND qty_capped > 0 AND num_instock_items = 0) AS n_sold_without_stock,
    count(*) FILTER (loaded_at::DATE - begin_of_week >= 14) AS n_late
FROM weekly_demand GROUP BY ALL"""

STORAGE_TYPES = """
SELECT shop_id::DECIMAL(18, 0) AS shop_id, begin_of_week, category_level_1, category_level_2,
    if(isfinite(qty), qty, NULL)::VARCHAR::DECIMAL(36, 15) AS qty,
    if(isfinite(qty_capped), qty_capped, NULL)::VARCHAR::DECIMAL(36, 15) AS qty_capped,
    num_sold_items::DECIMAL(18, 0) AS num_sold_items, num_instock_items::DECIMAL(18, 0) AS num_instock_items
FROM weekly_demand
WHERE list_bool_or(
    [length(text) > 600 FOR text IN [category_level_1, category_level_2]]
    || [isfinite(x) AND abs(x) >= 1e21 FOR x IN [qty, qty_capped]]
    || [abs(n::HUGEINT) > 999999999999999999 FOR n IN [shop_id, num_sold_items, num_instock_items]]) IS NOT TRUE"""

# `winners` holds the latest restatement per key, with null and non-finite measures replaced by 0.
WINNING_RESTATEMENTS = """
winners AS (
    SELECT shop_id, begin_of_week, category_level_1, category_level_2, if(isfinite(qty), qty, 0) AS qty,
        if(isfinite(qty_capped), qty_capped, 0) AS qty_capped, coalesce(num_sold_items, 0) AS num_sold_items,
        coalesce(num_instock_items, 0) AS num_instock_items, restatement_id, withdrawn,
        count(DISTINCT restatement_id) OVER figure AS n_versions
    FROM demand_restatements WINDOW figure AS (PARTITION BY shop_id, begin_of_week, category_level_1, category_level_2)
    QUALIFY row_number() OVER (figure ORDER BY issued_at DESC, restatement_id DESC) = 1)"""

MERGE_RESTATEMENTS = f"""
WITH {DEMAND}, {WINNING_RESTATEMENTS}
SELECT * EXCLUDE (withdrawn, n_versions) FROM winners WHERE NOT withdrawn
UNION ALL
SELECT shop_id, week, category_level_1, category_level_2, {MEASURE_SUMS}, NULL
FROM demand d ANTI JOIN winners w ON d.shop_id = w.shop_id AND d.week = w.begin_of_week
    AND d.category_level_1 IS NOT DISTINCT FROM w.category_level_1
    AND d.category_level_2 IS NOT DISTINCT FROM w.category_level_2
WHERE week IS NOT NULL GROUP BY ALL"""

WEEKLY_INPUT_FROM_SKUS = """
WITH per_sku AS (
    SELECT sku_id, date_trunc('week', begin_of_week)::DATE AS week, sum(if(isfinite(qty), qty, 0)) AS units,
        bool_or(in_stock) AS stocked
    FROM sku_weeks WHERE begin_of_week < DATE '2021-03-15' GROUP BY ALL)
SELECT week AS begin_of_week, category_level_1, category_level_2, sum(units) AS qty,
    sum(if(isfinite(qty_cap) AND qty_cap < units, qty_cap, units)) AS qty_capped,
    count(*) FILTER (units > 0) AS num_sold_items, count(*) FILTER (stocked) AS num_instock_items
FROM per_sku LEFT JOIN sku_catalog USING (sku_id) GROUP BY ALL"""

ALIGN_SERIES = f"""
WITH {DEMAND}, {SKU_ROWS}, {SKUS}
FROM (SELECT category_level, begin_of_week, sum(units) AS shop_qty FROM finished GROUP BY ALL)
FULL JOIN (SELECT category_level, begin_of_week, sum(units) AS sku_qty
    FROM sku_rows JOIN skus USING (sku_id) GROUP BY ALL)
USING (category_level, begin_of_week)"""
