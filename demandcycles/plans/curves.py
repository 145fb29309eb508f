"""Build seasonal curves and demand curves from weekly sums, for any number of series in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.functions.measures import (
    TARGETS,
    to_original_scale,
    sales_per_item,
    target_value,
)
from demandcycles.operators.holt_winters import (
    fit_least_squares,
    fit_on_grid,
    generate_predictions,
)
from demandcycles.operators.series import (
    filter_valid_series,
    align_lagged,
    complete_weeks,
    fill_week_gaps,
    filter_since,
    pack_series,
    rejected_series,
)
from demandcycles.operators.smooth import CurveShape, build_seasonal_curve

# Fitting methods for demand curves. Grid search is less precise, but reproducible in any SQL engine.
FIT_METHODS = {"least_squares": fit_least_squares, "grid": fit_on_grid}


class Curves(NamedTuple):
    """Curves for the valid series, plus the rejected series and their rejection reasons.

    Both DataFrames derive from the same sums, so materialise that input before using both.
    """

    rows: DataFrame
    rejected: DataFrame


def build_total_curves(
    sums: DataFrame,
    keys: Sequence[str] = (),
    target: str = "sales_norm",
    shape: CurveShape = CurveShape(),
    strict: bool = False,
) -> Curves:
    """How far above or below its trend each week lies: the smoothed season, as ``smooth_seasonality``.

    A series with a missing week, an undefined value or under two periods is rejected; with
    ``strict`` it fails the job.
    """
    curves = build_curves_by_target(sums, keys, [target], shape, strict)
    return Curves(curves.rows.drop("target"), curves.rejected.drop("target"))


def build_curves_by_target(
    sums: DataFrame,
    keys: Sequence[str] = (),
    targets: Sequence[str] = TARGETS,
    shape: CurveShape = CurveShape(),
    strict: bool = False,
) -> Curves:
    """Build curves as in :func:`build_total_curves` for several measures, identified by the ``target`` column.

    An undefined value rejects the series only for the affected target.
    """
    target_structs = [
        F.struct(F.lit(target).alias("target"), target_value(target).alias("y"))
        for target in targets
    ]
    series = sums.select(*keys, WEEK, F.inline(F.array(*target_structs)))
    series_keys = [*keys, "target"]
    valid_series = filter_valid_series(series, series_keys, "y", shape.period, strict)
    return Curves(
        build_seasonal_curve(valid_series, series_keys, "y", shape),
        rejected_series(series, series_keys, "y", shape.period),
    )


def build_sparse_curves(
    sums: DataFrame, keys: Sequence[str], shape: CurveShape = CurveShape()
) -> DataFrame:
    """Build seasonal curves for intermittently available products, treating weeks with no rows or no stock as 0."""
    series = sums.withColumn("y", F.coalesce(sales_per_item(), F.lit(0.0)))
    return build_seasonal_curve(fill_week_gaps(series, keys, ["y"]), keys, "y", shape)


def build_demand_curves(
    sums: DataFrame,
    keys: Sequence[str],
    target: str = "log_sales_norm",
    shape: CurveShape = CurveShape(),
    fit: str = "least_squares",
) -> Curves:
    """Return Holt-Winters fitted values and forecasts on the original scale, as ``seasonality``.

    The column holds the full prediction, including level and trend. Missing weeks and weeks with neither
    stock nor sales are treated as 0. A series is rejected if it has any other undefined value or fewer than
    two periods of history. Each series' forecast horizon starts after its own last week.
    """
    if fit not in FIT_METHODS:
        raise ValueError(f"unknown fit {fit!r}; choose one of {', '.join(FIT_METHODS)}")
    series = sums.select(
        *keys, WEEK, target_value(target, idle_as_zero=True).alias("y")
    )
    models = FIT_METHODS[fit](
        pack_series(series, keys, "y"), period=shape.period, keep_history=True
    )
    seasonality = to_original_scale(target, F.col("predicted")).alias("seasonality")
    return Curves(
        generate_predictions(models, keys, shape.horizon).select(
            *keys, WEEK, seasonality, "is_future"
        ),
        rejected_series(series, keys, "y", shape.period, allow_gaps=True),
    )


def compare_fits(sums: DataFrame, keys: Sequence[str], origin: date) -> DataFrame:
    """Backtest each fitting method over the year starting on the Monday ``origin``.

    Returns each series' mean absolute error in sales per item for every method in :data:`FIT_METHODS` and for a
    seasonal naive baseline, over the ``n_weeks`` covered by all of them. ``sums`` should be materialised.
    """
    sales = sums.select(
        *keys, WEEK, sales_per_item(idle_as_zero=True).alias("y")
    ).filter(F.col("y").isNotNull())
    holdout = (
        filter_since(align_lagged(sales, keys, "y"), origin)
        .withColumnRenamed("lagged", "last_year")
        .dropna()
    )
    for fit in FIT_METHODS:
        curves = build_demand_curves(
            complete_weeks(sums, origin), keys, shape=CurveShape(years=1), fit=fit
        ).rows
        holdout = holdout.join(
            curves.select(*keys, WEEK, F.col("seasonality").alias(fit)), [*keys, WEEK]
        )
    mae_aggs = [
        F.avg(F.abs(F.col(method) - F.col("current"))).alias(f"mae_{method}")
        for method in [*FIT_METHODS, "last_year"]
    ]
    return holdout.groupBy(*keys).agg(F.count("*").alias("n_weeks"), *mae_aggs)


def with_weekly_count(curve: DataFrame, sums: DataFrame, count_col: str) -> DataFrame:
    """Join ``count_col`` from the source sums onto a chain-wide curve, using 0 for future weeks."""
    joined = curve.join(sums.select(WEEK, count_col), WEEK, "left")
    return joined.select(
        WEEK, "smooth_seasonality", F.coalesce(count_col, F.lit(0)).alias(count_col)
    )
