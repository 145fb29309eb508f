"""Seasonal curves, demand curves and underlying trends for shops, categories and clusters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, SALES_AND_STOCK, SHOP, WEEK
from demandcycles.functions.measures import demand_feature
from demandcycles.functions.weeks import WEEKS_PER_YEAR, HOLIDAYS, monday_of
from demandcycles.operators import decompose as decomposition
from demandcycles.operators import series, smooth
from demandcycles.operators.ranking import top_n_per_group
from demandcycles.plans.curves import (
    compare_fits,
    build_curves_by_target,
    build_demand_curves,
    build_sparse_curves,
    build_total_curves,
)
from demandcycles.plans.demand import CURVES_SINCE
from demandcycles.plans.shops import deseasonalize, reconcile, store_curves
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE
from demandcycles.runtime import materialize
from demandcycles.sources.catalog_table import CatalogTable


def total_curve_by_target(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build total curves for sales, sales per item, their logarithms and stock, each on its own scale."""
    totals = series.aggregate_weekly(
        Snapshot(spark, sf_dir, run_date).finished_demand(), [], SALES_AND_STOCK
    )
    return build_curves_by_target(totals).rows.drop("is_future")


def shop_seasonal_curves(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Write a seasonal curve for each shop; shops with invalid series are reported without failing the job."""
    sums = materialize(Snapshot(spark, sf_dir, run_date).shop_sums())
    table = CatalogTable.fresh(spark, "shop_curves")
    store_curves(
        build_total_curves(sums, [SHOP]),
        table,
        CatalogTable.fresh(spark, "rejected_shops"),
    )
    return table.read()


def deseasonalized_shop_demand(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Remove chain-wide seasonality from each shop's weekly sales per item so that weeks are comparable."""
    return deseasonalize(Snapshot(spark, sf_dir, run_date).shop_sums())


def category_seasonal_curves(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a seasonal curve with a three-year horizon for each category, including those stocked only in season."""
    return build_sparse_curves(
        Snapshot(spark, sf_dir, run_date).category_sums(),
        [CATEGORY],
        smooth.CurveShape(years=3),
    )


def category_peak_weeks(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top and bottom three of the next 52 weeks for each category whose curve covers all 52."""
    curves = category_seasonal_curves(spark, sf_dir, run_date=run_date)
    next_year = (
        curves.filter(
            F.col(WEEK).between(
                monday_of(run_date), monday_of(run_date, WEEKS_PER_YEAR - 1)
            )
        )
        .withColumn("n_weeks", F.count("*").over(series.full_series_window([CATEGORY])))
        .filter(F.col("n_weeks") == WEEKS_PER_YEAR)
        .withColumn("kind", F.explode(F.lit(["peak", "trough"])))
    )
    rank_score = F.when(F.col("kind") == "peak", 1).otherwise(-1) * F.round(
        "smooth_seasonality", 9
    )
    ranked = top_n_per_group(
        next_year, [CATEGORY, "kind"], [rank_score.desc(), WEEK], 3
    )
    return ranked.select(CATEGORY, "kind", "place", WEEK, "smooth_seasonality")


def shop_cluster_demand_curves(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a separate Holt-Winters model per shop and static cluster, and write the resulting demand curves."""
    sums = materialize(
        Snapshot(spark, sf_dir, run_date).cluster_sums(SHOP, since=CURVES_SINCE)
    )
    table = CatalogTable.fresh(spark, "shop_cluster_curves")
    store_curves(
        build_demand_curves(sums, [SHOP, CLUSTER]),
        table,
        CatalogTable.fresh(spark, "rejected_shop_clusters"),
    )
    return table.read()


def cluster_curves_grid(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build deterministic demand curves for the static clusters, selecting smoothing parameters by grid search."""
    sums = Snapshot(spark, sf_dir, run_date).cluster_sums(since=CURVES_SINCE)
    return build_demand_curves(sums, [CLUSTER], fit="grid").rows


def reconciled_shop_forecasts(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast two years of sales per item for each shop and cluster, scaled to sum to the chain-wide forecast."""
    return reconcile(
        materialize(
            Snapshot(spark, sf_dir, run_date).cluster_sums(SHOP, since=CURVES_SINCE)
        )
    )


def cluster_curve_backtest(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each cluster's forecast error with the last year held out, to choose the weekly job's fitting method."""
    sums = materialize(
        Snapshot(spark, sf_dir, run_date).cluster_sums(since=CURVES_SINCE)
    )
    return compare_fits(sums, [CLUSTER], origin=monday_of(run_date, -WEEKS_PER_YEAR))


def shape_output(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Format next year's demand in units per cluster for export, adding target and run date columns."""
    sums = Snapshot(spark, sf_dir, run_date).cluster_sums(since=CURVES_SINCE)
    curves = build_demand_curves(
        sums, [CLUSTER], "log_sales", smooth.CurveShape(years=1), fit="grid"
    ).rows
    metadata_columns = [
        F.lit("log_sales").alias("target"),
        F.lit(run_date).alias("run_date"),
    ]
    return curves.filter("is_future").select(
        WEEK, "seasonality", F.col(CLUSTER).alias("cluster"), *metadata_columns
    )


def decompose(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Decompose log sales per item into trend, seasonal and residual components.

    Covers the full history of each shop and cluster with at least two years of data.
    """
    keys = [SHOP, CLUSTER]
    value_column = "log_sales_norm"
    sums = (
        Snapshot(spark, sf_dir, run_date)
        .cluster_sums(SHOP)
        .withColumn(value_column, demand_feature())
    )
    components = decomposition.decompose(
        series.fill_week_gaps(sums, keys, [value_column]), keys, value_column
    )
    return components.select(*keys, WEEK, value_column, "trend", "seasonal", "resid")


def moving_trend(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return weekly sales and their centered one-year moving average for each shop with enough history.

    The average is null for the first and last half year of each series.
    """
    with_trend = decomposition.add_moving_average_trend(
        _load_shop_sales(spark, sf_dir, run_date), [SHOP], "sales"
    )
    return with_trend.select(SHOP, WEEK, "sales", "trend")


def extrapolate_trend(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Linearly extrapolate the sales trend to the first and last week of each shop with enough history."""
    with_trend = decomposition.add_moving_average_trend(
        _load_shop_sales(spark, sf_dir, run_date), [SHOP], "sales"
    )
    flagged = with_trend.withColumn("is_extended", F.col("trend").isNull())
    return decomposition.extrapolate_trend(flagged, [SHOP]).select(
        SHOP, WEEK, "trend", "is_extended"
    )


def centered_mean(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each shop's weekly sales with centered monthly (4-week) and quarterly (13-week) moving averages."""
    window_sizes = {"month_mean": 4, "quarter_mean": 13}
    means = {
        name: smooth.centered_mean([SHOP], "sales", size)
        for name, size in window_sizes.items()
    }
    return _load_shop_sales(spark, sf_dir, run_date).withColumns(means)


def protect_peak(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Smooth each shop's weekly sales over five weeks, preserving the raw values from 1 December to 21 January."""
    smoothed = smooth.preserve_peak_values(
        F.col("sales"), smooth.centered_mean([SHOP], "sales"), HOLIDAYS
    )
    return _load_shop_sales(spark, sf_dir, run_date).withColumn(
        "smooth_sales", smoothed
    )


def repeat_cycle(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a three-year baseline budget by repeating each shop's last 52 weeks of sales (seasonal naive forecast).

    Shops with less than a year of history are excluded.
    """
    extended = series.repeat_cycle(
        _load_shop_sales(spark, sf_dir, run_date), [SHOP], "sales", 3 * WEEKS_PER_YEAR
    )
    return extended.filter(F.col("horizon") > 0)


def _load_shop_sales(spark: SparkSession, sf_dir: str, run_date: date) -> DataFrame:
    """Load each shop's weekly ``sales``, filling weeks when it was closed with 0."""
    sums = (
        Snapshot(spark, sf_dir, run_date)
        .shop_sums()
        .withColumnRenamed("qty_capped", "sales")
    )
    return series.fill_week_gaps(sums, [SHOP], ["sales"]).select(SHOP, WEEK, "sales")
