"""Aggregate SKU sales to category level and apply cluster curves to individual SKUs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, CATEGORY_LEVEL_COLUMNS, SKU, WEEK
from demandcycles.functions.measures import finite_or_null, finite_or_zero, log_scale
from demandcycles.functions.weeks import (
    WEEKS_PER_YEAR,
    monday_of,
    week_sequence,
    week_start,
)
from demandcycles.operators.categories import attach_clusters, normalize_categories
from demandcycles.operators.ranking import running_total
from demandcycles.operators.series import (
    complete_weeks,
    fill_week_gaps,
    filter_completed_weeks,
    collapse_history_before,
    filter_since,
    pack_series,
    aggregate_weekly,
)
from demandcycles.operators.similarity import is_non_constant
from demandcycles.runtime import (
    broadcast_if_small,
    repartition_by_row_count,
    get_parallelism,
)

# Minimum sum of a cluster curve over a SKU's weeks for the scale factor to be meaningful.
MIN_CURVE_SUM = 0.001

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
SKETCH_BITS = 14


def sku_sales(
    sku_weeks: DataFrame, run_date: date, since: date | None = None
) -> DataFrame:
    """Sum units sold as ``qty`` per SKU and completed week, without filling gaps."""
    return aggregate_weekly(
        repartition_by_row_count(
            filter_completed_weeks(sku_weeks, run_date, since), SKU
        ),
        [SKU],
        ["qty"],
    )


def get_recent_series(sku_weeks: DataFrame, run_date: date, since: date) -> DataFrame:
    """Return each SKU's gap-filled series starting at ``since`` (a Monday), even if that week falls in a gap."""
    sales = aggregate_weekly(
        collapse_history_before(
            repartition_by_row_count(filter_completed_weeks(sku_weeks, run_date), SKU),
            since,
        ),
        [SKU],
        ["qty"],
    )
    return filter_since(fill_week_gaps(sales, [SKU], ["qty"]), since)


def log_units() -> Column:
    """Compute ln(1 + qty), or 0 where product returns make it undefined."""
    return finite_or_zero(log_scale(F.col("qty")))


def build_sku_vectors(sku_weeks: DataFrame, run_date: date, since: date) -> DataFrame:
    """Build each SKU's :func:`log_units` vector over completed weeks from ``since``, dropping constant vectors."""
    sales = sku_sales(sku_weeks, run_date, since).withColumn("log_units", log_units())
    packed = pack_series(
        sales, [SKU], "log_units", week_sequence(since, monday_of(run_date, -1))
    )
    return packed.filter(is_non_constant()).select(SKU, "values")


def sku_categories(
    catalog: DataFrame, rules: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each catalog SKU with its recoded category and any ``extra_columns``."""
    return normalize_categories(catalog, rules).select(SKU, CATEGORY, *extra_columns)


def sku_clusters(catalog: DataFrame, rules: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each catalog SKU with its recoded category and cluster (null if unmapped)."""
    return attach_clusters(sku_categories(catalog, rules), mapping, keep_unmapped=True)


def weekly_input(sku_weeks: DataFrame, catalog: DataFrame, run_date: date) -> DataFrame:
    """Aggregate SKU sales into the weekly job's input: units, capped units, items sold and items in stock.

    Caps apply to a SKU's weekly total. SKUs missing from the catalog are uncapped and have null category levels.
    """
    weekly_rows = complete_weeks(sku_weeks, run_date).withColumn(WEEK, week_start(WEEK))
    return (
        aggregate_units_and_stock(weekly_rows)
        .join(catalog, SKU, "left")
        .groupBy(WEEK, *CATEGORY_LEVEL_COLUMNS)
        .agg(
            F.sum("units").alias("qty"),
            F.sum(F.least("units", finite_or_null(F.col("qty_cap")))).alias(
                "qty_capped"
            ),
            F.count_if(F.col("units") > 0).alias("num_sold_items"),
            F.count_if("in_stock").alias("num_instock_items"),
        )
    )


def build_curve_feed(
    skus: DataFrame,
    total_curve: DataFrame,
    cluster_curves: DataFrame,
    run_date: date,
    horizon: int,
) -> DataFrame:
    """Join the total and cluster curves to every SKU and forecast week; missing curve values are null."""
    first_week = monday_of(run_date)
    last_week = monday_of(run_date, horizon - 1)
    in_horizon = F.col(WEEK).between(first_week, last_week)
    # Repartition first, as each SKU explodes into ``horizon`` rows. The broadcast total has at most ``horizon`` rows.
    return (
        skus.repartition(get_parallelism(skus.sparkSession), SKU)
        .withColumn(WEEK, F.explode(week_sequence(first_week, last_week)))
        .join(F.broadcast(total_curve.filter(in_horizon)), WEEK, "left")
        .join(
            broadcast_if_small(cluster_curves.filter(in_horizon)),
            [CLUSTER, WEEK],
            "left",
        )
        .select(SKU, WEEK, CLUSTER, "smooth_seasonality", "seasonality")
    )


def forecast_from_cluster_curves(
    sku_weeks: DataFrame, skus: DataFrame, cluster_curves: DataFrame, run_date: date
) -> DataFrame:
    """Forecast one year for each mapped SKU by scaling its cluster curve by a per-SKU ``factor``.

    The factor is the ratio of the SKU's sales to the curve's sum over the past year's in-stock weeks. One
    such week is enough, so this also covers SKUs with too little history to fit their own model.
    """
    this_monday = monday_of(run_date)
    year_ago = monday_of(run_date, -WEEKS_PER_YEAR)
    curves = broadcast_if_small(
        cluster_curves.filter(
            F.col(WEEK).between(year_ago, monday_of(run_date, WEEKS_PER_YEAR - 1))
        )
    )
    factors = (
        aggregate_units_and_stock(filter_completed_weeks(sku_weeks, run_date, year_ago))
        .filter("in_stock")
        .join(skus.select(SKU, CLUSTER), SKU)
        .join(curves, [CLUSTER, WEEK])
        .groupBy(SKU, CLUSTER)
        .agg(F.sum("units").alias("units"), F.sum("seasonality").alias("expected"))
        .filter(F.col("expected") >= MIN_CURVE_SUM)
        .withColumn("factor", F.col("units") / F.col("expected"))
    )
    return factors.join(curves.filter(F.col(WEEK) >= this_monday), CLUSTER).select(
        SKU,
        WEEK,
        CLUSTER,
        "factor",
        (F.col("factor") * F.col("seasonality")).alias("forecast"),
    )


def build_item_sketches(
    sku_weeks: DataFrame, skus: DataFrame, run_date: date
) -> DataFrame:
    """Build HyperLogLog sketches of sold and in-stock SKUs per category and quarter.

    Unlike distinct counts, sketches are mergeable, so :func:`estimate_item_counts` can roll them up to any coarser grain.
    """
    per_sku = (
        filter_completed_weeks(sku_weeks, run_date)
        .groupBy(SKU, F.trunc(WEEK, "quarter").alias("quarter_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(finite_or_zero(F.col("qty")) > 0).alias("sold"),
            F.bool_or("in_stock").alias("instock"),
        )
    )
    sketches = [
        F.hll_sketch_agg(F.when(F.col(state), F.col(SKU)), SKETCH_BITS).alias(
            f"{state}_sketch"
        )
        for state in ("sold", "instock")
    ]
    return (
        per_sku.join(skus, SKU)
        .groupBy(CATEGORY, "quarter_start")
        .agg(F.sum("n_rows").alias("n_rows"), *sketches)
    )


def estimate_item_counts(
    sketches: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Estimate ``sold_items`` and ``instock_items`` per ``keys`` from the output of :func:`build_item_sketches`."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{state}_sketch")).alias(
            f"{state}_items"
        )
        for state in ("sold", "instock")
    ]
    return sketches.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), *estimates)


def build_cap_report(
    sku_weeks: DataFrame,
    skus: DataFrame,
    run_date: date,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Report percentiles of positive weekly sales and the count of rows above their SKU's ``qty_cap``, per category.

    Quantities have low cardinality, so they are pre-aggregated into a histogram before the join. The
    histogram gives exact percentiles, whereas a sketch would require joining every row.
    """
    qty, n_rows = F.col("qty"), F.col("n_rows")
    over_cap = F.when(qty > finite_or_null(F.col("qty_cap")), n_rows).otherwise(0)
    histogram = (
        filter_completed_weeks(sku_weeks, run_date)
        .filter(finite_or_zero(qty) > 0)
        .groupBy(SKU, qty)
        .agg(F.count("*").alias("n_rows"))
        .join(skus, SKU)
        .groupBy(CATEGORY, qty)
        .agg(F.sum(n_rows).alias("n_rows"), F.sum(over_cap).alias("n_over_cap"))
    )
    quantiles = [
        F.min(
            F.when(100 * F.col("n_up_to") >= percentile * F.col("group_total"), qty)
        ).alias(f"p{percentile}")
        for percentile in percentiles
    ]
    cumulative = running_total(histogram, [CATEGORY], [qty], "n_up_to", weight=n_rows)
    return cumulative.groupBy(CATEGORY).agg(
        F.sum(n_rows).alias("n_values"),
        F.sum("n_over_cap").alias("n_over_cap"),
        *quantiles,
    )


def aggregate_units_and_stock(sku_weeks: DataFrame) -> DataFrame:
    """Sum ``units`` per SKU and week. ``in_stock`` is true if any row is in stock, and null if all are null."""
    units = F.sum(finite_or_zero(F.col("qty")))
    grouped = repartition_by_row_count(sku_weeks, SKU).groupBy(SKU, WEEK)
    return grouped.agg(units.alias("units"), F.bool_or("in_stock").alias("in_stock"))
