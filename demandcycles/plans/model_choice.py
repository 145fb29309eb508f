"""Select the best forecasting method for each SKU by backtesting on the last quarter."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import CLUSTER, SKU, WEEK
from demandcycles.functions.vectors import array_mean
from demandcycles.functions.weeks import (
    WEEKS_PER_YEAR,
    add_weeks,
    monday_of,
    weeks_between,
)
from demandcycles.operators.holt_winters import (
    DEFAULT_SMOOTHING_PARAMS,
    fit_on_grid,
    predicted,
)
from demandcycles.operators.ranking import top_n_per_group
from demandcycles.operators.series import complete_weeks, collect_week_points
from demandcycles.plans.curves import build_demand_curves
from demandcycles.plans.demand import CURVES_SINCE
from demandcycles.plans.skus import forecast_from_cluster_curves
from demandcycles.plans.snapshot import Snapshot
from demandcycles.runtime import materialize

# Ordered from simplest to most complex; ties go to the earlier method.
METHODS = ("mean", "naive", "cluster", "holt_winters")

QUARTER = WEEKS_PER_YEAR // 4
# Maximum number of weeks to extrapolate a SKU's own pattern past its last observation.
MAX_HORIZON = 2 * WEEKS_PER_YEAR


def select_best_forecasts(snapshot: Snapshot) -> DataFrame:
    """Return ``method``, ``trial_mae`` and ``forecast`` for each SKU with sales rows and each week of the coming year.

    A method is eligible if it can forecast both the full backtest quarter (from earlier weeks only) and the full
    coming year. SKUs with too little history to backtest fall back to their mean. Forecasts are clipped at zero.
    """
    backtest = replace(snapshot, run_date=monday_of(snapshot.run_date, -QUARTER))
    cluster_sums = materialize(snapshot.cluster_sums(since=CURVES_SINCE))
    sales = materialize(snapshot.packed_sku_series())

    actuals = sales.select(
        SKU, _slice_sales(backtest, F.lit(0), QUARTER).alias("actuals")
    )
    mae = array_mean(
        F.zip_with(
            "forecasts", "actuals", lambda forecast, actual: F.abs(forecast - actual)
        )
    )
    holdout = _build_candidate_forecasts(
        backtest, materialize(backtest.packed_sku_series()), cluster_sums, QUARTER
    ).join(actuals, SKU)
    scored = _build_candidate_forecasts(
        snapshot, sales, cluster_sums, WEEKS_PER_YEAR
    ).join(
        holdout.select(SKU, "method", mae.alias("trial_mae")), [SKU, "method"], "left"
    )
    order_by = [
        F.round("trial_mae", 6).asc_nulls_last(),
        F.array_position(F.lit(list(METHODS)), F.col("method")),
    ]
    best_forecasts = top_n_per_group(scored, [SKU], order_by, 1).select(
        "*", F.posexplode("forecasts").alias("step", "forecast")
    )
    week = add_weeks(F.lit(monday_of(snapshot.run_date)), F.col("step"))
    return best_forecasts.select(
        SKU, week.alias(WEEK), "method", "trial_mae", "forecast"
    )


def _build_candidate_forecasts(
    snapshot: Snapshot, sales: DataFrame, cluster_sums: DataFrame, horizon: int
) -> DataFrame:
    """Build a ``forecasts`` array for each SKU and ``method`` that covers all ``horizon`` weeks from the run date."""
    n_weeks = F.size("values")
    recent_sales = _slice_sales(
        snapshot, -F.least(_age_in_weeks(snapshot), F.lit(QUARTER)), 0
    )
    mean_forecasts = sales.select(
        SKU, F.lit("mean"), F.array_repeat(array_mean(recent_sales), horizon)
    )

    first_step = _age_in_weeks(snapshot) - n_weeks + 1
    eligible_series = sales.withColumn(
        "steps", F.sequence(first_step, first_step + horizon - 1)
    )
    eligible_series = eligible_series.filter(first_step + horizon - 1 <= MAX_HORIZON)
    seasonal_naive = F.transform(
        "steps",
        lambda step: F.get(
            "values", n_weeks - WEEKS_PER_YEAR + (step - 1) % WEEKS_PER_YEAR
        ),
    )
    naive_forecasts = eligible_series.filter(n_weeks >= WEEKS_PER_YEAR).select(
        SKU, F.lit("naive"), seasonal_naive
    )
    holt_winters_forecasts = fit_on_grid(
        eligible_series, [DEFAULT_SMOOTHING_PARAMS]
    ).select(SKU, F.lit("holt_winters"), F.transform("steps", predicted))

    curves = build_demand_curves(
        complete_weeks(cluster_sums, snapshot.run_date), [CLUSTER], fit="grid"
    ).rows
    cluster_forecasts = (
        forecast_from_cluster_curves(
            snapshot.sku_weeks, snapshot.sku_clusters(), curves, snapshot.run_date
        )
        .filter(F.col(WEEK) < monday_of(snapshot.run_date, horizon))
        .groupBy(SKU)
        .agg(
            F.lit("cluster"),
            F.sort_array(collect_week_points("forecast"))["value"].alias("forecasts"),
        )
        .filter(F.size("forecasts") == horizon)
    )
    candidates = (
        mean_forecasts.union(naive_forecasts)
        .union(holt_winters_forecasts)
        .union(cluster_forecasts)
        .toDF(SKU, "method", "forecasts")
    )
    return candidates.withColumn(
        "forecasts",
        F.transform("forecasts", lambda value: F.greatest(value, F.lit(0.0))),
    )


def _age_in_weeks(snapshot: Snapshot) -> Column:
    return weeks_between("first_week", F.lit(monday_of(snapshot.run_date)))


def _slice_sales(snapshot: Snapshot, start: Column, end: int) -> Column:
    """Slice a packed series to week offsets ``[start, end)`` from the run date, padding with 0 outside its history."""
    indices = F.sequence(
        _age_in_weeks(snapshot) + start, _age_in_weeks(snapshot) + end - 1
    )
    return F.transform(
        indices, lambda index: F.coalesce(F.get("values", index), F.lit(0.0))
    )
