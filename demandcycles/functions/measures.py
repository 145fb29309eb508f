"""Column expressions for demand measures. Undefined results are null; no expression returns NaN or raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported target measures for curves.
TARGETS = ("sales", "sales_norm", "log_sales", "log_sales_norm", "num_instock_items")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.nanvl(value, F.lit(None))


def sales_per_item(idle_as_zero: bool = False) -> Column:
    """Return capped units per in-stock item. Apply after aggregation to get a ratio of sums, not a mean of ratios.

    The ratio is null when there is no stock. With ``idle_as_zero``, a week with no stock and no sales
    returns 0, and only weeks with sales but no stock remain null.
    """
    sales = F.col("qty_capped")
    ratio = finite_or_null(F.try_divide(sales, F.col("num_instock_items")))
    return F.when(sales == 0, 0.0).otherwise(ratio) if idle_as_zero else ratio


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), or null if the value is null or at most -1."""
    return F.log1p(value)


def inverse_log_scale(value: Column) -> Column:
    """Invert :func:`log_scale`, without clipping or bias correction."""
    return F.expm1(value)


def target_value(target: str, idle_as_zero: bool = False) -> Column:
    """Compute one of :data:`TARGETS` from the summed ``qty_capped`` and ``num_instock_items`` columns."""
    if target not in TARGETS:
        raise ValueError(
            f"unknown target {target!r}; choose one of {', '.join(TARGETS)}"
        )
    if target == "num_instock_items":
        return F.col(target).cast("double")
    value = (
        sales_per_item(idle_as_zero)
        if target.endswith("_norm")
        else finite_or_null(F.col("qty_capped"))
    )
    return log_scale(value) if target.startswith("log_") else value


def to_original_scale(target: str, value: Column) -> Column:
    """Invert the log transform if ``target`` is log-scaled; otherwise return the value unchanged."""
    return inverse_log_scale(value) if target.startswith("log_") else value


def demand_feature() -> Column:
    """Return the feature used to compare series: log sales per item, or 0 where undefined."""
    return F.coalesce(log_scale(sales_per_item()), F.lit(0.0))


def correlation_distance(correlation: Column) -> Column:
    """Return sqrt(2 (1 - r)): 0 for perfect correlation, 2 for perfect anticorrelation, null if ``r`` is null."""
    return F.when(correlation >= 1, 0.0).otherwise(F.sqrt(2 * (1 - correlation)))
