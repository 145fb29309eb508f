"""Common table expressions shared by the DuckDB reference queries, for the default run date.

The CTEs represent time series as ``(k, week, y)``, where ``k`` is the series key.
"""

IS_COMPLETE_WEEK = "isodow(week) = 1 AND week < DATE '2021-03-15'"

_PLAIN_KEY = "coalesce(category_level_1, '') || '_' || coalesce(category_level_2, '')"
_RECODED_KEY = """coalesce(
    (SELECT arg_max(new_category, rule_no) FROM recode_rules WHERE contains(lower(plain_key), match_text)),
        plain_key)"""

# log1p of sales per in-stock item for a group of rows; 0 where undefined.
FEATURE = """CASE WHEN sum(stock) <> 0 AND sum(sales) / sum(stock) > -1
    THEN ln(1 + sum(sales) / sum(stock)) ELSE 0 END"""

# The eight demand columns, with NaN converted to null.
FIGURES = """shop_id, begin_of_week, category_level_1, category_level_2, if(isnan(qty), NULL, qty) AS qty,
    if(isnan(qty_capped), NULL, qty_capped) AS qty_capped, num_sold_items, num_instock_items"""

# `demand` adds zero-filled measures, category and cluster; `finished` keeps Monday-dated rows of complete weeks.
DEMAND = f"""
demand AS (
    SELECT *, begin_of_week AS week, if(isfinite(qty), qty, 0) AS units,
        if(isfinite(qty_capped), qty_capped, 0) AS sales,
        coalesce(num_sold_items, 0) AS sold, coalesce(num_instock_items, 0) AS stock
    FROM (SELECT *, {_RECODED_KEY} AS category_level FROM (SELECT *, {_PLAIN_KEY} AS plain_key FROM weekly_demand))
    LEFT JOIN cluster_map USING (category_level)),
finished AS (SELECT * FROM demand WHERE {IS_COMPLETE_WEEK})"""

MEASURE_SUMS = """sum(units) AS qty, sum(sales) AS qty_capped,
    sum(sold)::BIGINT AS num_sold_items, sum(stock)::BIGINT AS num_instock_items"""

# `skus` is the SKU catalog enriched with category and cluster.
SKUS = f"""
skus AS (
    SELECT * FROM (SELECT *, {_RECODED_KEY} AS category_level
        FROM (SELECT *, {_PLAIN_KEY} AS plain_key FROM sku_catalog))
    LEFT JOIN cluster_map USING (category_level))"""

# `sku_rows` filters the SKU feed to Monday-dated rows of complete weeks.
SKU_ROWS = f"""
sku_rows AS (SELECT *, begin_of_week AS week, if(isfinite(qty), qty, 0) AS units FROM sku_weeks WHERE {IS_COMPLETE_WEEK})"""

# Builds `series` from `sums`, filling missing weeks with 0.
GAP_FILLED_SERIES = """
series AS (
    SELECT calendar.k, calendar.week, if(sums.week IS NULL, 0, y) AS y, sums.week IS NULL AS is_filled
    FROM (SELECT k, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
        FROM sums GROUP BY k) calendar
    LEFT JOIN sums ON sums.k = calendar.k AND sums.week = calendar.week)"""

SKU_SERIES = f"{SKU_ROWS}, sums AS (SELECT sku_id AS k, week, sum(units) AS y FROM sku_rows GROUP BY ALL), {GAP_FILLED_SERIES}"

# `usable` filters `series` to those with no gaps or nulls and at least two cycles, adding index `t` and length `n`.
VALID_SERIES = """
usable AS (
    SELECT k, week, y, (week - min(week) OVER whole) // 7 AS t, count(*) OVER whole AS n
    FROM series WINDOW whole AS (PARTITION BY k)
    QUALIFY count(y) OVER whole >= greatest(104, (max(week) OVER whole - min(week) OVER whole) // 7 + 1))"""

# Builds `decomposed` (trend, seasonal and residual components) from `series`.
DECOMPOSED = f"""{VALID_SERIES},
centred AS (
    SELECT *, CASE WHEN t BETWEEN 26 AND n - 27 THEN (
        sum(y) OVER (PARTITION BY k ORDER BY t ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
        + sum(y) OVER (PARTITION BY k ORDER BY t ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)) / 104 END AS mean
    FROM usable),
end_lines AS (
    SELECT k,
        regr_slope(mean, t) FILTER (t < 78) AS head_slope, regr_intercept(mean, t) FILTER (t < 78) AS head_start,
        regr_slope(mean, t) FILTER (t >= n - 79) AS tail_slope,
            regr_intercept(mean, t) FILTER (t >= n - 79) AS tail_start
    FROM centred WHERE t BETWEEN 26 AND n - 28 GROUP BY k),
trended AS (
    SELECT centred.*, t % 52 AS phase,
        coalesce(mean, if(t < 26, head_start + head_slope * t, tail_start + tail_slope * t)) AS trend
    FROM centred JOIN end_lines USING (k)),
phases AS (
    SELECT k, phase, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY k) AS seasonal
    FROM trended GROUP BY k, phase),
decomposed AS (SELECT *, y - trend - seasonal AS resid FROM trended JOIN phases USING (k, phase))"""

# Builds `curve` from `series`, extended by the number of future weeks in `horizon`.
CURVE_TO_HORIZON = f"""{DECOMPOSED},
timeline AS (SELECT k, n, min(week) AS first_week, unnest(range(n + (FROM horizon))) AS t FROM usable GROUP BY k, n),
curve AS (
    SELECT timeline.k, first_week + 7 * t::INT AS week, t >= n AS is_future,
        if(month(week) = 12 OR count(*) OVER around < 5, seasonal, avg(seasonal) OVER around) AS smooth_seasonality
    FROM timeline JOIN phases ON phases.k = timeline.k AND phase = t % 52
    WINDOW around AS (PARTITION BY timeline.k ORDER BY t ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))"""

CURVE = f"horizon AS (SELECT 104), {CURVE_TO_HORIZON}"

DEFAULT_WEIGHTS = "weights AS (SELECT 0.3::DOUBLE AS alpha, 0.05::DOUBLE AS beta, 0.2::DOUBLE AS gamma)"
GRID_WEIGHTS = """
weights AS (
    FROM unnest([0.1, 0.3, 0.5]::DOUBLE[]) a(alpha), unnest([0, 0.05, 0.1]::DOUBLE[]) b(beta),
        unnest([0.1, 0.3, 0.5]::DOUBLE[]) g(gamma))"""

# Builds `states` (the state before each week `t`) and `models` (the best final states) from `series` and `weights`.
# The list of seasonal terms rotates each week, so its first element is always the next one needed.
HOLT_WINTERS = f"""{VALID_SERIES},
starts AS (
    SELECT k, n, max(week) AS last_week, avg(y) FILTER (t < 52) AS level,
        avg(y) FILTER (t BETWEEN 52 AND 103) AS second_level, list(y ORDER BY t) FILTER (t < 52) AS first_cycle
    FROM usable GROUP BY k, n),
states AS (
    SELECT k, n, last_week, alpha, beta, gamma, 0 AS t, level, (second_level - level) / 52 AS trend,
        [y - level FOR y IN first_cycle] AS season, 0::DOUBLE AS sse
    FROM starts, weights
    UNION ALL
    SELECT k, n, last_week, alpha, beta, gamma, t + 1, level + trend + alpha * e, trend + alpha * beta * e,
        list_append(season[2:], season[1] + gamma * e), sse + e * e
    FROM (SELECT states.*, y - (level + trend + season[1]) AS e FROM states JOIN usable USING (k, t))),
models AS (
    SELECT * FROM states WHERE t = n
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY round(sse, 6), alpha, beta, gamma) = 1),
fitted AS (
    SELECT k, week, y, states.level + states.trend + states.season[1] AS predicted
    FROM states JOIN usable USING (k, t) SEMI JOIN models USING (k, alpha, beta, gamma)),
forecasts AS (
    SELECT k, h::INT AS horizon, last_week + 7 * h::INT AS week,
        level + h * trend + season[(h - 1) % 52 + 1] AS predicted
    FROM models, range(1, 105) steps(h))"""

# `panel` holds the feature value for every combination of category and observed week since 2018.
CATEGORY_PANEL = f"""{DEMAND},
recent AS (SELECT * FROM finished WHERE week >= DATE '2018-01-01'),
panel AS (
    SELECT category_level, week, coalesce(y, 0) AS y
    FROM (SELECT DISTINCT category_level, unnest((SELECT list(DISTINCT week) FROM recent)) AS week
        FROM (SELECT DISTINCT category_level FROM recent))
    LEFT JOIN (SELECT category_level, week, {FEATURE} AS y FROM recent GROUP BY ALL) USING (category_level, week))"""

# The correlation of `a.y` and `b.y` over a group of rows; null if either is constant.
CORRELATION = "CASE WHEN min(a.y) < max(a.y) AND min(b.y) < max(b.y) THEN least(corr(a.y, b.y), 1) END"
