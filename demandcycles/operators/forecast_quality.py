"""Forecast quality: out-of-sample errors and prediction intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.functions.vectors import array_mean, array_sum
from demandcycles.functions.weeks import WEEKS_PER_YEAR, weeks_between
from demandcycles.operators.holt_winters import (
    DEFAULT_SMOOTHING_PARAMS,
    SmoothingParams,
    fit_on_grid,
    predicted,
)
from demandcycles.operators.series import explode_future_weeks, full_series_window

# Weights of the previous, current and next week in a smoothed seasonal index.
_INDEX_SMOOTHING_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def backtest(
    packed: DataFrame,
    keys: Sequence[str],
    origins: Sequence[date],
    horizon: int,
    params: SmoothingParams = DEFAULT_SMOOTHING_PARAMS,
    period: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Compare Holt-Winters with a seasonal naive baseline over the ``horizon`` weeks from each origin.

    Returns one row per packed series and ``origin`` with at least two periods of history and a full
    test window. Each has the ``actual`` total, both mean absolute errors and the Holt-Winters bias.
    """
    if not 0 < horizon <= period:
        raise ValueError("the horizon of a backtest is between one week and one period")
    n_train_weeks = weeks_between("first_week", "origin")
    splits = (
        packed.withColumn("origin", F.explode(F.lit(list(origins))))
        .filter(n_train_weeks.between(2 * period, F.size("values") - horizon))
        .select(
            *keys,
            "origin",
            "first_week",
            F.slice("values", 1, n_train_weeks).alias("values"),
            F.slice("values", n_train_weeks + 1, horizon).alias("actuals"),
            F.slice("values", n_train_weeks + 1 - period, horizon).alias("naive"),
        )
    )
    errors = F.transform("actuals", lambda actual, step: predicted(step + 1) - actual)
    return fit_on_grid(splits, [params], period).select(
        *keys,
        "origin",
        array_sum("actuals").alias("actual"),
        array_mean(F.transform(errors, F.abs)).alias("mae_holt_winters"),
        array_mean(
            F.zip_with("naive", "actuals", lambda naive, actual: F.abs(naive - actual))
        ).alias("mae_naive"),
        array_mean(errors).alias("bias_holt_winters"),
    )


def forecast_with_intervals(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int,
    coverage: float = 0.8,
    period: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Return ``forecast``, ``range_low`` and ``range_high`` for gap-free unit sales of at least two periods.

    The variance of counts grows with their mean, so a square-root transform is used to stabilize it.
    Transformed values are modelled as a per-period level times a seasonal index shared by all periods.
    The forecast uses the latest level. The normal prediction interval accounts for noise, index
    estimation error and level drift. Its bounds are squared back to the original scale, so the
    interval is wider at seasonal peaks and never negative.
    """
    seasonal_index = sum(
        weight * F.get("indexes", F.pmod(F.col("horizon") - 1 + offset, F.lit(period)))
        for offset, weight in _INDEX_SMOOTHING_WEIGHTS.items()
    )
    index_error = (
        sum(weight**2 for weight in _INDEX_SMOOTHING_WEIGHTS.values())
        * period
        / F.col("n_weeks")
    )
    variance = (
        F.col("noise") * (1 + index_error) + (F.col("drift") * seasonal_index) ** 2 / 2
    )
    sqrt_forecast = F.col("level") * seasonal_index
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(variance)
    return explode_future_weeks(
        _fit_sqrt_models(series, keys, value, period), horizon
    ).select(
        *keys,
        WEEK,
        (sqrt_forecast**2).alias("forecast"),
        (F.greatest(sqrt_forecast - margin, F.lit(0.0)) ** 2).alias("range_low"),
        ((sqrt_forecast + margin) ** 2).alias("range_high"),
    )


def _fit_sqrt_models(
    series: DataFrame, keys: Sequence[str], value: str, period: int
) -> DataFrame:
    """Estimate each series' latest ``level``, per-period ``drift``, seasonal ``indexes`` and ``noise`` variance.

    Periods are counted back from the last week, and the first index applies to the week after it. If
    the oldest period is incomplete, its level is the mean of the series' first full cycle.
    """
    full_window = full_series_window(keys)
    age = F.col("age")
    sqrt_value = F.col("root")
    level = F.col("level")
    n_weeks = F.col("n_weeks")
    period_mean = F.avg(sqrt_value).over(
        Window.partitionBy(*keys, F.floor(age / period))
    )
    first_cycle_mean = F.avg(F.when(age >= n_weeks - period, sqrt_value)).over(
        full_window
    )
    with_levels = (
        series.select(
            *keys,
            WEEK,
            F.sqrt(F.greatest(value, F.lit(0.0))).alias("root"),
            weeks_between(WEEK, F.max(WEEK).over(full_window)).alias("age"),
            F.count("*").over(full_window).alias("n_weeks"),
        )
        .filter(n_weeks >= 2 * period)
        .withColumn(
            "level",
            F.when(age < n_weeks - n_weeks % period, period_mean).otherwise(
                first_cycle_mean
            ),
        )
    )
    index = F.coalesce(F.try_divide(F.sum(sqrt_value), F.sum(level)), F.lit(0.0))
    phase_stats = with_levels.groupBy(
        *keys, "n_weeks", F.pmod(-age - 1, F.lit(period)).alias("phase")
    ).agg(
        F.max(WEEK).alias(WEEK),
        F.min_by(level, age).alias("level"),
        (-period * F.regr_slope(level, age)).alias("drift"),
        index.alias("index"),
        (
            F.sum(sqrt_value * sqrt_value)
            - 2 * index * F.sum(sqrt_value * level)
            + index * index * F.sum(level * level)
        ).alias("squares"),
    )
    return phase_stats.groupBy(*keys, "n_weeks").agg(
        F.max(WEEK).alias("last_week"),
        F.max(level).alias("level"),
        F.avg("drift").alias("drift"),
        F.sort_array(F.collect_list(F.struct("phase", "index")))["index"].alias(
            "indexes"
        ),
        (F.greatest(F.sum("squares"), F.lit(0.0)) / (n_weeks - period)).alias("noise"),
    )
