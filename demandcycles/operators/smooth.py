"""Moving-average smoothing that preserves the holiday peak, and the seasonal curve built from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.functions.weeks import (
    WEEKS_PER_YEAR,
    DECEMBER,
    DayRange,
    in_day_range,
)
from demandcycles.operators.decompose import decompose
from demandcycles.operators.series import series_window, repeat_cycle


@dataclass(frozen=True)
class CurveShape:
    """Seasonal curve settings: period length, number of cycles to forecast, and smoothing parameters."""

    years: int = 2
    period: int = WEEKS_PER_YEAR
    window: int = 5
    peak: DayRange = DECEMBER

    def __post_init__(self) -> None:
        if self.years < 0 or self.period < 2 or self.window < 1:
            raise ValueError(
                f"a curve needs years >= 0, period >= 2 and window >= 1, not {self}"
            )

    @property
    def horizon(self) -> int:
        """The forecast horizon in weeks."""
        return self.years * self.period


def centered_mean(keys: Sequence[str], value: str, window_size: int = 5) -> Column:
    """Return the centered moving average of a gap-free series, or null where the window is incomplete.

    ``window_size`` is in weeks. An even window includes one more preceding week than following weeks.
    """
    window_spec = series_window(keys).rowsBetween(
        -(window_size // 2), (window_size - 1) // 2
    )
    return F.when(
        F.count(value).over(window_spec) == window_size,
        F.sum(value).over(window_spec) / window_size,
    )


def preserve_peak_values(
    raw: Column, smoothed: Column, peak: DayRange = DECEMBER
) -> Column:
    """Return the smoothed value, falling back to the raw value in peak weeks and where smoothing is undefined."""
    return F.when(in_day_range(WEEK, peak), raw).otherwise(F.coalesce(smoothed, raw))


def build_seasonal_curve(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    config: CurveShape = CurveShape(),
) -> DataFrame:
    """The season of gap-free series over history and horizon, as ``smooth_seasonality``.

    Smoothing runs across the seam between history and future, which ``is_future`` tells apart.
    """
    decomposed = decompose(series, keys, value, config.period)
    extended = repeat_cycle(decomposed, keys, "seasonal", config.horizon, config.period)
    smoothed = preserve_peak_values(
        F.col("seasonal"), centered_mean(keys, "seasonal", config.window), config.peak
    )
    return extended.select(
        *keys,
        WEEK,
        smoothed.alias("smooth_seasonality"),
        (F.col("horizon") > 0).alias("is_future"),
    )
