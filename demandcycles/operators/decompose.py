"""Classical additive decomposition into trend, seasonal and residual components, using window functions.

Input series must be gap-free and span at least two periods. Every window is partitioned by the
series keys or a superset of them, so the whole decomposition needs only one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.functions.weeks import WEEKS_PER_YEAR, weeks_between
from demandcycles.operators.series import series_window, full_series_window

# Variances and standard deviations below these tolerances are floating-point noise around a constant.
MIN_VARIANCE = 1e-9
MIN_DEVIATION = 1e-6

# Values of at least this magnitude use separate running sums to avoid precision loss in all later weeks.
_EXTREME_VALUE_THRESHOLD = 1e7


def add_moving_average_trend(
    series: DataFrame, keys: Sequence[str], value: str, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Add ``trend``, the centred moving average over one period, along with ``week_no`` and ``n_weeks``.

    For an even period, the window spans one extra week and both endpoints get half weight. The trend
    is null where the window extends beyond the series. Series shorter than two periods are dropped.
    """
    if period < 2:
        raise ValueError("a seasonal period has at least two weeks")
    outer_radius = period // 2
    inner_radius = (period - 1) // 2
    moving_avg = (
        _centered_rolling_sum(keys, value, outer_radius)
        + _centered_rolling_sum(keys, value, inner_radius)
    ) / (2 * period)
    with_trend = series.withColumns(
        {
            "week_no": F.row_number().over(series_window(keys)) - 1,
            "n_weeks": F.count("*").over(full_series_window(keys)),
            "trend": moving_avg,
        }
    ).filter(F.col("n_weeks") >= 2 * period)
    has_full_window = F.col("week_no").between(
        outer_radius, F.col("n_weeks") - 1 - outer_radius
    )
    return with_trend.withColumn("trend", F.when(has_full_window, F.col("trend")))


def extrapolate_trend(
    series: DataFrame, keys: Sequence[str], period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Fill both ends of the trend from :func:`add_moving_average_trend` by linear extrapolation.

    Each end uses a least-squares fit to the nearest ``period`` moving averages. The last moving
    average is excluded from both fits, as is conventional for this decomposition.
    """
    week_no = F.col("week_no")
    trend = F.col("trend")
    full_window = full_series_window(keys)
    first_valid = F.lit(period // 2)
    last_valid = F.col("n_weeks") - 1 - period // 2

    def fit_line(start: Column, end: Column) -> Column:
        trend_in_range = F.when(week_no.between(start, end), trend)
        slope = F.coalesce(
            F.regr_slope(trend_in_range, week_no).over(full_window), F.lit(0.0)
        )
        return F.avg(trend_in_range).over(full_window) + slope * (
            week_no - (start + end) / 2
        )

    head = fit_line(first_valid, F.least(first_valid + period, last_valid) - 1)
    tail = fit_line(F.greatest(first_valid, last_valid - period), last_valid - 1)
    extrapolated = (
        F.when(week_no < first_valid, head)
        .when(week_no > last_valid, tail)
        .otherwise(trend)
    )
    return series.withColumn("trend", extrapolated)


def decompose(
    series: DataFrame, keys: Sequence[str], value: str, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``resid``, which sum to the value on every row.

    The seasonal component is the mean detrended value per position in the cycle, centred so that one
    period sums to 0. Positions count weeks from the start of the series; they are not ISO weeks.
    """
    detrended = F.col(value) - F.col("trend")
    phase = F.col("week_no") % period
    # Compute the centring offset while rows are still in time order, weighting each by 1 / rows_in_phase.
    rows_in_phase = F.ceil((F.col("n_weeks") - phase) / period)
    return (
        extrapolate_trend(
            add_moving_average_trend(series, keys, value, period), keys, period
        )
        .withColumn(
            "centre",
            F.sum(detrended / rows_in_phase).over(full_series_window(keys)) / period,
        )
        .withColumn(
            "seasonal",
            F.avg(detrended - F.col("centre")).over(Window.partitionBy(*keys, phase)),
        )
        .withColumn("resid", detrended - F.col("seasonal"))
        .drop("centre")
    )


def build_seasonal_profiles(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    origin: date,
    period: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Collect one period of each series into the array ``values``, standardized to zero mean and unit variance.

    A week's index is its offset from the Monday ``origin`` modulo the period, which aligns series with
    different start dates. Constant series and those without exactly one period of rows are dropped.
    """
    phase = F.pmod(weeks_between(F.lit(origin), WEEK), F.lit(period))
    profiles = series.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(phase, value)))[value].alias("values"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("deviation"),
    )
    mean, stddev = F.col("mean"), F.col("deviation")
    valid_profiles = profiles.filter(
        (F.size("values") == period) & (stddev >= MIN_DEVIATION)
    )
    return valid_profiles.select(
        *keys,
        F.transform("values", lambda value: (value - mean) / stddev).alias("values"),
    )


def compute_component_strength(decomposed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the seasonal and trend strength of each series on a scale from 0 to 1.

    The measures follow Wang, Smith and Hyndman (2006); they are null for a flat component.
    """

    def compute_strength(component: str) -> Column:
        variance = F.var_pop(F.col(component) + F.col("resid"))
        return F.when(
            variance >= MIN_VARIANCE,
            F.greatest(F.lit(0.0), 1 - F.var_pop("resid") / variance),
        )

    return decomposed.groupBy(*keys).agg(
        F.count("*").alias("n_weeks"),
        compute_strength("seasonal").alias("seasonal_strength"),
        compute_strength("trend").alias("trend_strength"),
        (F.max("seasonal") - F.min("seasonal")).alias("amplitude"),
    )


def find_residual_outliers(
    decomposed: DataFrame, keys: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return the weeks whose residual has an absolute z-score above ``threshold`` within its series.

    Adds ``expected`` (trend plus seasonal), ``score`` and ``direction`` (``spike`` or ``dip``).
    """
    full_window = full_series_window(keys)
    score = F.col("score")
    stddev = F.stddev_pop("resid").over(full_window)
    z_score = F.when(
        stddev >= MIN_DEVIATION,
        (F.col("resid") - F.avg("resid").over(full_window)) / stddev,
    )
    return (
        decomposed.withColumn("score", z_score)
        .filter(F.abs(score) > threshold)
        .withColumn("expected", F.col("trend") + F.col("seasonal"))
        .withColumn("direction", F.when(score > 0, "spike").otherwise("dip"))
    )


def _centered_rolling_sum(keys: Sequence[str], value: str, radius: int) -> Column:
    """Return the rolling sum from ``radius`` weeks before each row to ``radius`` weeks after it.

    Uses a difference of running sums because Spark would recompute a sliding frame for every row.
    """

    def running_sum(part: Column, offset: int) -> Column:
        return F.coalesce(
            F.sum(part).over(
                series_window(keys).rowsBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0.0),
        )

    is_extreme = F.abs(value) >= _EXTREME_VALUE_THRESHOLD
    parts = [F.when(is_extreme, F.col(value)), F.when(~is_extreme, F.col(value))]
    return sum(
        running_sum(part, radius) - running_sum(part, -radius - 1) for part in parts
    )
