"""Validation, gap filling, smoothing and decomposition of weekly SKU sales.

Each SKU's series spans its first to last observed week, with missing weeks filled with 0.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, SKU, WEEK
from demandcycles.functions.measures import inverse_log_scale
from demandcycles.functions.weeks import WEEKS_PER_YEAR, DECEMBER, HOLIDAYS, monday_of
from demandcycles.operators import decompose, series
from demandcycles.operators.ranking import top_n_per_group
from demandcycles.operators.smooth import centered_mean, preserve_peak_values
from demandcycles.plans.skus import (
    build_cap_report,
    estimate_item_counts,
    build_item_sketches,
    log_units,
    get_recent_series,
    sku_categories,
)
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE
from demandcycles.sources.warehouse import Warehouse


def check_series(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Check whether each SKU's raw rows are valid for decomposition, and report any data quality issues."""
    sku_weeks = Warehouse(spark, sf_dir).sku_weeks.filter(
        F.col(WEEK).isNull() | (F.col(WEEK) < monday_of(run_date))
    )
    return series.check_series(sku_weeks, [SKU], "qty")


def fill_week_gaps(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each SKU's gap-filled weekly series, with the filled weeks flagged."""
    return Snapshot(spark, sf_dir, run_date).sku_series()


def last_cycle(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the observed weeks in each SKU's last year of history, including discontinued SKUs."""
    return series.get_last_cycle(Snapshot(spark, sf_dir, run_date).sku_sales(), [SKU])


def unlog_sales(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each SKU's mean sales per observed week and its back-transformed log mean (robust to bulk orders)."""
    sales_by_sku = Snapshot(spark, sf_dir, run_date).sku_sales().groupBy(SKU)
    return sales_by_sku.agg(
        F.avg("qty").alias("mean_qty"),
        inverse_log_scale(F.avg(log_units())).alias("typical_qty"),
    )


def peak_preserving_smooth(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Smooth SKU sales over five weeks, preserving raw values in December or from December through 21 January."""
    sales = Snapshot(spark, sf_dir, run_date).sku_series()
    means = sales.select(
        SKU, WEEK, "qty", centered_mean([SKU], "qty").alias("centered_mean")
    )
    raw, mean = F.col("qty"), F.col("centered_mean")
    return means.withColumns(
        {
            "smooth_december": preserve_peak_values(raw, mean, DECEMBER),
            "smooth_holidays": preserve_peak_values(raw, mean, HOLIDAYS),
        }
    )


def decompose_series(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Decompose sales into trend, 52-week seasonality and residual for each SKU with at least two years of history."""
    components = decompose.decompose(
        Snapshot(spark, sf_dir, run_date).sku_series(), [SKU], "qty"
    )
    return components.select(SKU, WEEK, "qty", "trend", "seasonal", "resid")


def seasonal_strength(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute seasonal and trend strength per SKU to identify those that need a seasonal model."""
    return decompose.compute_component_strength(
        decompose_series(spark, sf_dir, run_date=run_date), [SKU]
    )


def residual_anomalies(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the weeks in which a SKU's residual is an outlier, such as promotions and stockouts."""
    outliers = decompose.find_residual_outliers(
        decompose_series(spark, sf_dir, run_date=run_date), [SKU]
    )
    return outliers.select(SKU, WEEK, "qty", "expected", "score", "direction")


def trend_growth_leaders(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top ten active SKUs per category by year-over-year increase in deseasonalized trend."""

    def get_trend_at(weeks_ago: int) -> Column:
        return F.max(
            F.when(F.col(WEEK) == monday_of(run_date, -weeks_ago), F.col("trend"))
        )

    snapshot = Snapshot(spark, sf_dir, run_date)
    # The trend for the last 53 weeks depends only on the last 105 weeks of sales.
    sales = get_recent_series(
        snapshot.sku_weeks, run_date, since=monday_of(run_date, -2 * WEEKS_PER_YEAR - 1)
    )
    growth = (
        decompose.extrapolate_trend(
            decompose.add_moving_average_trend(sales, [SKU], "qty"), [SKU]
        )
        .groupBy(SKU)
        .agg(
            get_trend_at(1).alias("trend_now"),
            (get_trend_at(1) - get_trend_at(1 + WEEKS_PER_YEAR)).alias("growth"),
        )
        .filter(F.col("trend_now").isNotNull())
        .join(snapshot.sku_categories(), SKU)
    )
    top_skus = top_n_per_group(
        growth, [CATEGORY], [F.round("growth", 6).desc(), SKU], 10
    )
    return top_skus.select(CATEGORY, "place", SKU, "trend_now", "growth")


def approx_item_counts(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return approximate distinct counts of sold and in-stock SKUs per category and quarter."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    sketches = build_item_sketches(
        snapshot.sku_weeks, snapshot.sku_categories(), run_date
    )
    return estimate_item_counts(sketches, [CATEGORY, "quarter_start"])


def approx_cap_quantiles(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the median and upper quantiles of weekly SKU sales per category, for reviewing bulk order caps."""
    warehouse = Warehouse(spark, sf_dir)
    skus = sku_categories(warehouse.sku_catalog, warehouse.recode_rules, "qty_cap")
    return build_cap_report(warehouse.sku_weeks, skus, run_date)
