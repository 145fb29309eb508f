"""Weekly demand aggregates by chain, shop, category and cluster, and their derived measures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import (
    CATEGORY,
    CLUSTER,
    CATEGORY_LEVEL_COLUMNS,
    MEASURE_COLUMNS,
    SHOP,
    WEEK,
)
from demandcycles.functions import weeks
from demandcycles.functions.measures import target_value
from demandcycles.operators import series
from demandcycles.operators.categories import normalize_categories
from demandcycles.operators.panel import z_score
from demandcycles.plans.bridge import compute_rate_bridge
from demandcycles.plans.demand import CURVES_SINCE
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE


def weekly_totals(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return chain-wide totals of the four measures and the row count per week."""
    return series.aggregate_weekly(
        Snapshot(spark, sf_dir, run_date).finished_demand(),
        [],
        MEASURE_COLUMNS,
        count_as="n_rows",
    )


def category_weekly(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return chain-wide totals of the four measures per recoded category and week."""
    return Snapshot(spark, sf_dir, run_date).category_sums(measures=MEASURE_COLUMNS)


def cluster_weekly(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return chain-wide totals of the four measures per manually maintained cluster and week since ``CURVES_SINCE``."""
    return Snapshot(spark, sf_dir, run_date).cluster_sums(
        since=CURVES_SINCE, measures=MEASURE_COLUMNS
    )


def cluster_weekly_series(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return gap-filled weekly sales, sales per item and their logarithms per shop and manually maintained cluster."""
    weekly_df = Snapshot(spark, sf_dir, run_date).cluster_sums(SHOP, since=CURVES_SINCE)
    targets = ["sales", "sales_norm", "log_sales", "log_sales_norm"]
    targets_df = weekly_df.withColumns(
        {target: target_value(target, idle_as_zero=True) for target in targets}
    )
    return series.fill_week_gaps(targets_df, [SHOP, CLUSTER], targets).drop("week_no")


def sales_per_item(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return sales per in-stock item by shop, category and week, or null where there is no stock."""
    weekly_df = Snapshot(spark, sf_dir, run_date).category_sums(SHOP)
    return weekly_df.select(
        SHOP, CATEGORY, WEEK, target_value("sales_norm").alias("sales_norm")
    )


def log_sales(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Log-transform each shop's weekly sales and sales per item so that shops of different sizes are comparable."""
    log_columns = [
        target_value(target).alias(target) for target in ("log_sales", "log_sales_norm")
    ]
    return (
        Snapshot(spark, sf_dir, run_date).shop_sums().select(SHOP, WEEK, *log_columns)
    )


def standardize(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return weekly sales and their z-scores within each shop."""
    weekly_df = Snapshot(spark, sf_dir, run_date).shop_sums()
    return weekly_df.select(
        SHOP,
        WEEK,
        F.col("qty_capped").alias("sales"),
        z_score([SHOP], "qty_capped").alias("z_score"),
    )


def calendar_parts(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate sales by shop and calendar month, assigning each week to the month of its Monday."""
    weekly_df = (
        Snapshot(spark, sf_dir, run_date)
        .shop_sums()
        .withColumns(weeks.calendar_parts(WEEK))
    )
    return weekly_df.groupBy(SHOP, "week_year", "week_month").agg(
        F.min("week_day").alias("first_monday"),
        F.count("*").alias("n_weeks"),
        F.sum("qty_capped").alias("sales"),
    )


def series_bounds(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first and last reported week for each shop and pair of category levels."""
    return series.get_series_bounds(
        Snapshot(spark, sf_dir, run_date).finished_demand(),
        [SHOP, *CATEGORY_LEVEL_COLUMNS],
    )


def order_series(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Collect weekly sales into one time-ordered array per shop and category, as forecasting tools expect."""
    weekly_df = Snapshot(spark, sf_dir, run_date).category_sums(SHOP)
    return series.pack_series(
        weekly_df, [SHOP, CATEGORY], "qty_capped"
    ).withColumnRenamed("values", "sales")


def align_year_over_year(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare weekly sales per shop and category with sales 52 weeks earlier, keeping unmatched weeks on both sides."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    demand_df = normalize_categories(snapshot.finished_demand(), snapshot.recode_rules)
    aligned_df = series.complete_weeks(
        series.align_lagged(demand_df, [SHOP, CATEGORY], "qty_capped"), run_date
    )
    growth = F.when(F.col("lagged") > 0, F.col("current") / F.col("lagged") - 1)
    return aligned_df.withColumn("growth", growth).withColumnsRenamed(
        {"current": "sales", "lagged": "sales_year_ago"}
    )


def sales_per_item_bridge(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Split the YoY change in sales per item into like-for-like, mix and range effects, chain-wide and per cluster."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    return compute_rate_bridge(
        normalize_categories(snapshot.finished_demand(), snapshot.recode_rules),
        snapshot.cluster_map,
    )
