"""Detect SKU stockouts and estimate the resulting lost sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import CLUSTER, SKU, WEEK
from demandcycles.functions.weeks import add_weeks
from demandcycles.operators.series import series_window, filter_completed_weeks
from demandcycles.plans.skus import MIN_CURVE_SUM, aggregate_units_and_stock
from demandcycles.runtime import broadcast_if_small

BASE_WEEKS = 13


def estimate_lost_sales(
    sku_weeks: DataFrame, skus: DataFrame, cluster_curves: DataFrame, run_date: date
) -> DataFrame:
    """Estimate lost sales per SKU and stockout (a run of consecutive out-of-stock weeks).

    A week with unknown stock status ends a stockout. ``expected_qty`` is extrapolated from a baseline of
    the most recent in-stock weeks before the stockout. Weeks are weighted by the SKU's cluster curve if it
    covers all baseline and stockout weeks (flagged by ``is_seasonal``), and equally otherwise.
    ``lost_qty`` is expected minus sold quantity, floored at 0. Both quantities are null if the SKU has no
    earlier in-stock week.
    """
    weights = broadcast_if_small(
        cluster_curves.select(CLUSTER, WEEK, F.col("seasonality").alias("weight"))
    )
    weeks = (
        aggregate_units_and_stock(filter_completed_weeks(sku_weeks, run_date))
        .dropna(subset="in_stock")
        .join(skus.select(SKU, CLUSTER), SKU, "left")
        .join(weights, [CLUSTER, WEEK], "left")
    )
    aggregates = {
        "n_weeks": F.count("*"),
        "n_weights": F.count("weight"),
        "units": F.sum("units"),
        "weight": F.sum("weight"),
    }
    stock_status_window = series_window([SKU, "in_stock"])
    baseline_window = stock_status_window.rowsBetween(1 - BASE_WEEKS, 0)
    stockouts = (
        weeks.withColumn(
            "lately",
            F.struct(
                *(
                    agg.over(baseline_window).alias(name)
                    for name, agg in aggregates.items()
                )
            ),
        )
        .withColumn("run", add_weeks(WEEK, -F.row_number().over(stock_status_window)))
        .withColumn(
            "base",
            F.last(F.when(F.col("in_stock"), F.col("lately")), ignorenulls=True).over(
                series_window([SKU])
            ),
        )
        .filter(~F.col("in_stock"))
        .groupBy(SKU, "run")
        .agg(
            F.min(WEEK).alias("first_week"),
            F.first("base").alias("base"),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
    )

    baseline = F.col("base")
    is_covered = (
        F.col("n_weights") + baseline["n_weights"]
        == F.col("n_weeks") + baseline["n_weeks"]
    )
    is_seasonal = F.coalesce(
        is_covered & (baseline["weight"] >= MIN_CURVE_SUM), F.lit(False)
    )
    scale_factor = F.when(
        is_seasonal, F.try_divide("weight", baseline["weight"])
    ).otherwise(F.col("n_weeks") / baseline["n_weeks"])
    expected = baseline["units"] * scale_factor
    return stockouts.select(
        SKU,
        "first_week",
        "n_weeks",
        F.col("units").alias("sold_qty"),
        is_seasonal.alias("is_seasonal"),
        expected.alias("expected_qty"),
        F.when(
            baseline.isNotNull(), F.greatest(expected - F.col("units"), F.lit(0.0))
        ).alias("lost_qty"),
    )
