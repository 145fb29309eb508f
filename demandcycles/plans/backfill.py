"""Point-in-time backfill of the total curve for past weekly runs, based on each row's load timestamp."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.columns import SALES_AND_STOCK, WEEK
from demandcycles.functions.weeks import week_start
from demandcycles.operators.series import filter_completed_weeks, aggregate_weekly
from demandcycles.operators.smooth import CurveShape
from demandcycles.plans.curves import build_total_curves
from demandcycles.runtime import materialize
from demandcycles.sources.catalog_table import CatalogTable

BY_RUN_DATE = "run_date"


def backfill(
    demand: DataFrame,
    table: CatalogTable,
    run_dates: Iterable[date],
    config: CurveShape = CurveShape(),
    redo: bool = False,
    runs_per_load: int = 13,
) -> None:
    """Write the total curve for each run date to ``table``, which is partitioned by :data:`BY_RUN_DATE`.

    Each run uses only rows loaded before its run date. Existing partitions are skipped, so an interrupted
    backfill resumes where it stopped. With ``redo``, the requested partitions are overwritten and all others
    are untouched. An interrupted ``redo`` may leave one partition empty and must be rerun with ``redo``. A
    date whose series is rejected gets an empty partition. The source is scanned once for all dates.
    """
    existing_partitions = set() if redo else table.partitions()
    pending_dates = sorted(
        run_date
        for run_date in set(run_dates)
        if str(run_date) not in existing_partitions
    )
    if not pending_dates:
        return
    loaded_on = F.greatest(
        F.to_date("loaded_at"), F.lit(pending_dates[0] - timedelta(days=1))
    )
    completed_weeks = filter_completed_weeks(demand, pending_dates[-1]).withColumn(
        "loaded_on", loaded_on
    )
    weekly_by_load_date = materialize(
        aggregate_weekly(completed_weeks, ["loaded_on"], SALES_AND_STOCK)
    )

    for batch_start in range(0, len(pending_dates), runs_per_load):
        batch_dates = pending_dates[batch_start : batch_start + runs_per_load]
        with_run_date = weekly_by_load_date.withColumn(
            "run_date", F.explode(F.lit(batch_dates))
        )
        snapshots = with_run_date.filter(
            (F.col("loaded_on") < F.col("run_date"))
            & (F.col(WEEK) < week_start("run_date"))
        )
        curves = build_total_curves(
            aggregate_weekly(snapshots, ["run_date"], SALES_AND_STOCK),
            ["run_date"],
            shape=config,
        )
        # A curve has at most one row per calendar week, so write a single file per run date.
        table.replace_partitions(curves.rows.drop("is_future").coalesce(1), batch_dates)


def with_revisions(curves: DataFrame) -> DataFrame:
    """Add ``revision``, the change from the run seven days earlier, or null if that run has no row for the week."""
    run_window = Window.partitionBy(WEEK).orderBy("run_date")
    has_prior_week_run = F.datediff("run_date", F.lag("run_date").over(run_window)) == 7
    change = F.col("smooth_seasonality") - F.lag("smooth_seasonality").over(run_window)
    return curves.withColumn("revision", F.when(has_prior_week_run, change))
