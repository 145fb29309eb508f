"""The weekly refresh of the stored curves, its variants, and the backfill of earlier runs."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import CLUSTER, SALES_AND_STOCK, WEEK
from demandcycles.operators.series import filter_completed_weeks, aggregate_weekly
from demandcycles.plans.backfill import BY_RUN_DATE, backfill, with_revisions
from demandcycles.plans.curves import build_total_curves
from demandcycles.plans.refresh import (
    CLUSTERS,
    TOTAL,
    RefreshSettings,
    RefreshTargets,
    refresh,
)
from demandcycles.queries import RUN_DATE
from demandcycles.queries.inputs import merge_restatements
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.warehouse import Warehouse


def refresh_curves(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """The weekly job: replace the total curve and the demand curve of each hand-kept cluster."""
    return _run_refresh(
        Warehouse(spark, sf_dir), RefreshSettings(run_date)
    ).read_curves()


def refresh_curves_reclustered(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """The weekly job with eight clusters learned from the data in place of the hand-kept ones."""
    return _run_refresh(
        Warehouse(spark, sf_dir), RefreshSettings(run_date, recluster=True)
    ).read_curves()


def refresh_stored_mapping(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the stored category-to-cluster mappings: manual for last week's run, learned for this week's."""
    warehouse = Warehouse(spark, sf_dir)
    targets = _run_refresh(warehouse, RefreshSettings(run_date - timedelta(weeks=1)))
    return _run_refresh(
        warehouse, RefreshSettings(run_date, recluster=True), targets
    ).mappings.read()


def refresh_job(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """The weekly job with weights from a fixed grid, so that an auditor can recompute both tables in SQL."""
    return _run_refresh(
        Warehouse(spark, sf_dir), RefreshSettings(run_date, cluster_fit="grid")
    ).read_curves()


def total_seasonal_curve(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the chain's seasonal sales-per-item curve: history and a two-year forecast, smoothed outside December."""
    return _run_refresh(
        Warehouse(spark, sf_dir), RefreshSettings(run_date, curves=(TOTAL,))
    ).read_total()


def cluster_demand_curves(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the Holt-Winters fit and two-year forecast of sales per item for each manually maintained cluster."""
    return _run_refresh(
        Warehouse(spark, sf_dir), RefreshSettings(run_date, curves=(CLUSTERS,))
    ).read_clusters()


def restated_total_curve(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the total curve with all restatements merged in, and its ``change`` from the originally reported curve."""

    def build_curve(demand_df: DataFrame) -> DataFrame:
        return build_total_curves(
            aggregate_weekly(
                filter_completed_weeks(demand_df, run_date), [], SALES_AND_STOCK
            )
        ).rows

    reported_df = build_curve(Warehouse(spark, sf_dir).weekly_demand).withColumnRenamed(
        "smooth_seasonality", "reported"
    )
    restated_df = build_curve(merge_restatements(spark, sf_dir)).join(
        reported_df, WEEK, "left"
    )
    change = F.col("smooth_seasonality") - F.col("reported")
    return restated_df.select(WEEK, "smooth_seasonality", change.alias("change"))


def refresh_restart_after_stop(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Inject a failure between the weekly job's two writes, rerun the job and summarize the stored curves.

    Last week's run seeds the tables. After recovery, every curve should extend to the end of this
    week's forecast horizon with no null values.
    """

    def inject_failure(curve: str) -> None:
        raise _SimulatedFailure(f"stopped after writing the {curve} curve")

    warehouse = Warehouse(spark, sf_dir)
    targets = _run_refresh(warehouse, RefreshSettings(run_date - timedelta(weeks=1)))
    initial_row_count = targets.clusters.read().count()
    with suppress(_SimulatedFailure):
        _run_refresh(
            warehouse, RefreshSettings(run_date), targets, after_write=inject_failure
        )
    if targets.clusters.read().count() != initial_row_count:
        raise RuntimeError(f"the stop did not leave {targets.clusters} as it was")
    stored_df = _run_refresh(
        warehouse, RefreshSettings(run_date), targets
    ).read_curves()
    return stored_df.groupBy("curve", CLUSTER).agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.count("*").alias("n_rows"),
        F.count("seasonality").alias("n_values"),
    )


def backfill_total_curves(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the total curve as of each of the last thirteen weekly runs, with run-over-run revisions."""
    table = CatalogTable.fresh(spark, "total_curves_by_run", BY_RUN_DATE)
    backfill(
        Warehouse(spark, sf_dir).weekly_demand,
        table,
        [run_date - timedelta(weeks=weeks_ago) for weeks_ago in range(13)],
    )
    return with_revisions(table.read())


class _SimulatedFailure(Exception):
    """Failure injected to test recovery of the weekly job."""


def _run_refresh(
    warehouse: Warehouse,
    settings: RefreshSettings,
    targets: RefreshTargets | None = None,
    after_write: Callable[[str], None] | None = None,
) -> RefreshTargets:
    targets = targets or RefreshTargets.fresh(warehouse.spark)
    needs_clusters = CLUSTERS in settings.curves
    rules = warehouse.recode_rules if needs_clusters else None
    cluster_map = (
        warehouse.cluster_map if needs_clusters and not settings.recluster else None
    )
    refresh(warehouse.weekly_demand, targets, settings, rules, cluster_map, after_write)
    return targets
