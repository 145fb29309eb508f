"""Queries that read, validate, stage and correct the input data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, SHOP, SKU, WEEK
from demandcycles.functions import weeks
from demandcycles.functions.measures import finite_or_null, finite_or_zero, nan_to_null
from demandcycles.operators import series
from demandcycles.plans import ingest, restatements
from demandcycles.plans.demand import CLUSTERING_SINCE, CURVES_SINCE
from demandcycles.plans.skus import weekly_input
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.extracts import LINE, filter_data_lines
from demandcycles.sources.folder_table import BY_YEAR, FolderTable
from demandcycles.sources.schemas import DEMAND_FIGURES
from demandcycles.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all demand rows as the jobs do, validating the schema and converting NaN to null."""
    return ingest.select_demand_figures(Warehouse(spark, sf_dir).weekly_demand)


def read_complete_weeks(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage demand for complete weeks, including rows not dated on a Monday, in a table partitioned by year."""
    staging_table = CatalogTable.fresh(
        spark, "complete_weeks", partition_by="week_year"
    )
    ingest.stage_complete_weeks(
        Warehouse(spark, sf_dir).weekly_demand, staging_table, run_date
    )
    return staging_table.read().select(
        *DEMAND_FIGURES.names, *weeks.calendar_parts(WEEK)
    )


def complete_weeks(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the SKU feed, excluding the current week, future weeks and rows with a null date."""
    sku_weeks = series.complete_weeks(Warehouse(spark, sf_dir).sku_weeks, run_date)
    return sku_weeks.select(SKU, WEEK, nan_to_null("qty").alias("qty"), "in_stock")


def history_from(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count, per shop, the weeks and rows used for the cluster curves and the weeks used for clustering."""
    demand = Snapshot(spark, sf_dir, run_date).finished_demand(since=CURVES_SINCE)
    shop_weeks = series.aggregate_weekly(demand, [SHOP], [], count_as="n_rows")
    return shop_weeks.groupBy(SHOP).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_curve_weeks"),
        F.count_if(F.col(WEEK) >= CLUSTERING_SINCE).alias("n_clustering_weeks"),
    )


def zero_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-fill and flag missing or infinite quantities in the SKU feed, for tools that require finite values."""
    qty = F.col("qty")
    sku_weeks = Warehouse(spark, sf_dir).sku_weeks
    return sku_weeks.select(
        SKU,
        WEEK,
        finite_or_zero(qty).alias("qty"),
        finite_or_null(qty).isNull().alias("is_filled"),
    )


def week_start(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and earliest demand week per shop and arrival week."""
    arrival_week = weeks.week_start(F.to_date("loaded_at")).alias("arrival_week")
    grouped_demand = Warehouse(spark, sf_dir).weekly_demand.groupBy(SHOP, arrival_week)
    return grouped_demand.agg(
        F.count("*").alias("n_rows"), F.min(WEEK).alias("oldest_week")
    )


def parse_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each extract file's week range, line count and number of lines whose second field is not a valid date."""
    week = weeks.parse_week(
        F.btrim(F.split_part(LINE, F.lit(","), F.lit(2)), F.lit('"'))
    )
    parsed_lines = filter_data_lines(
        Warehouse(spark, sf_dir).demand_extract
    ).withColumn(WEEK, week)
    return parsed_lines.groupBy("file_name").agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col(WEEK).isNull()).alias("n_undated"),
    )


def demand_quality_report(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count, per shop, the input rows that a refresh would drop or double-count, or that would distort its results."""
    return ingest.build_quality_report(Warehouse(spark, sf_dir).weekly_demand, run_date)


def storage_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all demand rows using the warehouse storage types, and quarantine rows that do not fit those types."""
    target_table = CatalogTable.fresh(spark, "typed_demand")
    quarantine_table = CatalogTable.fresh(spark, "unstorable_rows")
    ingest.write_with_quarantine(
        Warehouse(spark, sf_dir).weekly_demand.drop("loaded_at"),
        target_table,
        quarantine_table,
    )
    return target_table.read()


def merge_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write weekly totals of all dated rows, then merge the latest restatement per key (update, insert or delete)."""
    warehouse = Warehouse(spark, sf_dir)
    figures_table = FolderTable.fresh(spark, "figures", BY_YEAR)
    restatements.write_figures(warehouse.weekly_demand, figures_table)
    restatements.merge_restatements(figures_table, warehouse.demand_restatements)
    return restatements.read_current_figures(figures_table)


def weekly_input_from_skus(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build and write the weekly category input from SKU sales, truncating each date to the start of its week."""
    warehouse = Warehouse(spark, sf_dir)
    table = CatalogTable.fresh(spark, "weekly_input")
    table.replace(weekly_input(warehouse.sku_weeks, warehouse.sku_catalog, run_date))
    return table.read()


def align_series(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Full outer join weekly category units from the shop and SKU feeds, with null where a feed lacks the week."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    shop_feed_totals = snapshot.category_sums(measures=["qty"]).withColumnRenamed(
        "qty", "shop_qty"
    )
    sku_feed_totals = series.aggregate_weekly(
        snapshot.sku_sales().join(snapshot.sku_categories(), SKU), [CATEGORY], ["qty"]
    )
    return shop_feed_totals.join(
        sku_feed_totals.withColumnRenamed("qty", "sku_qty"), [CATEGORY, WEEK], "full"
    )
