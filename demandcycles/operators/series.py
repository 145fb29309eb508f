"""Operators for building regular weekly time series from raw rows and validating them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from demandcycles.columns import WEEK
from demandcycles.functions.measures import finite_or_null, finite_or_zero
from demandcycles.functions.weeks import (
    WEEKS_PER_YEAR,
    add_weeks,
    is_monday,
    monday_of,
    week_sequence,
    weeks_between,
)
from demandcycles.runtime import repartition_by_row_count


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by week."""
    return Window.partitionBy(*keys).orderBy(WEEK)


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window over each series.

    It is ordered so that Spark evaluates it together with :func:`series_window`.
    """
    return series_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def complete_weeks(df: DataFrame, run_date: date) -> DataFrame:
    """Keep rows dated before the Monday of the run date's week, since that week is incomplete."""
    return df.filter(F.col(WEEK) < monday_of(run_date))


def filter_since(df: DataFrame, since: date | None) -> DataFrame:
    """Keep rows dated on or after ``since``, or all rows if it is ``None``."""
    return df if since is None else df.filter(F.col(WEEK) >= since)


def filter_completed_weeks(
    df: DataFrame, run_date: date, since: date | None = None
) -> DataFrame:
    """Keep the rows used to build curves: those dated on the Monday of a completed week, on or after ``since``."""
    return filter_since(complete_weeks(df, run_date), since).filter(is_monday(WEEK))


def collapse_history_before(df: DataFrame, since: date) -> DataFrame:
    """Reassign all rows dated before ``since`` (a Monday) to the week immediately before it.

    The earlier rows then aggregate to one row per series. Use this when a job needs only the later
    values but must still know which series had already started.
    """
    return df.withColumn(
        WEEK, F.when(F.col(WEEK) < since, monday_of(since, -1)).otherwise(F.col(WEEK))
    )


def sanitize_measure(df: DataFrame, measure: str) -> Column:
    """Return the ``measure`` column with null and non-finite values replaced by 0 for summing."""
    if isinstance(df.schema[measure].dataType, IntegralType):
        return F.coalesce(measure, F.lit(0))
    return finite_or_zero(F.col(measure))


def aggregate_weekly(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Sum ``measures`` by key and week, optionally adding a row count named ``count_as``.

    Rows are not deduplicated, and those with a null week are dropped. Supports streaming DataFrames.
    """
    sums = [F.sum(sanitize_measure(df, measure)).alias(measure) for measure in measures]
    counts = [F.count("*").alias(count_as)] if count_as else []
    return df.filter(F.col(WEEK).isNotNull()).groupBy(*keys, WEEK).agg(*sums, *counts)


def get_series_bounds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``first_week`` and ``last_week`` of each series."""
    return df.groupBy(*keys).agg(
        F.min(WEEK).alias("first_week"), F.max(WEEK).alias("last_week")
    )


def series_extent_aggs() -> list[Column]:
    """Return aggregate expressions for ``first_week``, ``last_week`` and the observed week count ``n_weeks``."""
    return [
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.count(WEEK).alias("n_weeks"),
    ]


def explode_future_weeks(bounds_df: DataFrame, horizon: int) -> DataFrame:
    """Explode each row into the ``horizon`` Mondays after its ``last_week``, numbered from 1."""
    steps = (
        F.sequence(F.lit(1), F.lit(horizon))
        if horizon > 0
        else F.array().cast("array<int>")
    )
    return bounds_df.withColumn("horizon", F.explode(steps)).withColumn(
        WEEK, add_weeks("last_week", F.col("horizon"))
    )


def fill_week_gaps(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Zero-fill the missing Mondays between the first and last week of each series.

    Each row is exploded to cover the gap that follows it, which avoids a calendar join. Adds a
    0-based ``week_no`` and an ``is_filled`` flag.
    """
    window = series_window(keys)
    gaps_df = df.withColumns(
        {
            "week_no": weeks_between(
                F.first(WEEK).over(full_series_window(keys)), WEEK
            ),
            "gap": F.coalesce(
                weeks_between(WEEK, F.lead(WEEK).over(window)) - 1, F.lit(0)
            ),
        }
    )
    step = F.col("step")
    return gaps_df.withColumn("step", F.explode(F.sequence(F.lit(0), "gap"))).select(
        *keys,
        add_weeks(WEEK, step).alias(WEEK),
        (F.col("week_no") + step).alias("week_no"),
        *[
            F.when(step == 0, F.col(value_col)).otherwise(0).alias(value_col)
            for value_col in value_cols
        ],
        (step > 0).alias("is_filled"),
    )


def pack_series(
    df: DataFrame, keys: Sequence[str], value_col: str, calendar: Column | None = None
) -> DataFrame:
    """Aggregate each series into one row with ``first_week`` and a chronological, zero-filled ``values`` array.

    The array covers the series' own date range or, if given, the ``calendar`` array, which must
    include every week of the series. Its length is bounded by the calendar, not by the data volume.
    """
    weeks = week_sequence(F.min(WEEK), F.max(WEEK)) if calendar is None else calendar
    values = align_to_calendar(collect_week_points(value_col), weeks)
    return df.groupBy(*keys).agg(
        F.array_min(weeks).alias("first_week"), values.alias("values")
    )


def unpack_series(
    packed_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Explode the output of :func:`pack_series` into one row per series and week."""
    exploded_df = packed_df.select(
        *keys, "first_week", F.posexplode("values").alias("week_no", value_col)
    )
    return exploded_df.select(
        *keys, add_weeks("first_week", F.col("week_no")).alias(WEEK), value_col
    )


def collect_week_points(value_col: str) -> Column:
    """Aggregate the rows of a series into an unordered array of ``(week, value)`` structs."""
    return F.collect_list(
        F.struct(
            F.col(WEEK).alias("week"), F.col(value_col).cast("double").alias("value")
        )
    )


def align_to_calendar(points: Column, calendar: Column) -> Column:
    """Convert an array of ``(week, value)`` structs to one value per calendar week, filling missing weeks with 0."""
    missing_weeks = F.array_except(calendar, points["week"])
    zeros = F.transform(
        missing_weeks,
        lambda week: F.struct(week.alias("week"), F.lit(0.0).alias("value")),
    )
    return F.sort_array(F.concat(points, zeros))["value"]


def get_last_cycle(
    df: DataFrame, keys: Sequence[str], period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Return the rows in the latest ``period`` weeks of each series."""
    age = weeks_between(WEEK, F.max(WEEK).over(full_series_window(keys)))
    return df.withColumn("age", age).filter(F.col("age") < period).drop("age")


def repeat_cycle(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    horizon: int,
    period: int = WEEKS_PER_YEAR,
) -> DataFrame:
    """Extend gap-free series by ``horizon`` weeks, repeating the values from one period earlier (seasonal naive).

    Historical rows have ``horizon`` 0. Series shorter than one period are dropped.
    """
    window = full_series_window(keys)
    history_df = df.select(
        *keys,
        WEEK,
        value_col,
        weeks_between(WEEK, F.max(WEEK).over(window)).alias("age"),
        F.count("*").over(window).alias("n_weeks"),
    ).filter(F.col("n_weeks") >= period)
    age, shift = F.col("age"), F.col("shift")
    shifts = F.sequence(
        F.lit(0), F.when(age < period, age + horizon).otherwise(0), F.lit(period)
    )
    return history_df.withColumn("shift", F.explode(shifts)).select(
        *keys,
        add_weeks(WEEK, shift).alias(WEEK),
        F.greatest(shift - age, F.lit(0)).alias("horizon"),
        value_col,
    )


def repartition_by_phase(
    df: DataFrame, keys: Sequence[str], lag: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Add a ``phase`` column shared by weeks ``lag`` apart, and repartition by ``keys`` and ``phase``.

    Grouping by both then pairs those weeks without another shuffle, and large series are spread across tasks.
    """
    phase = F.pmod(F.unix_date(F.to_date(WEEK)), F.lit(7 * max(abs(lag), 1)))
    return repartition_by_row_count(df.withColumn("phase", phase), *keys, "phase")


def align_lagged(
    df: DataFrame, keys: Sequence[str], measure: str, lag: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Return the weekly sum of ``measure`` as ``current`` and the sum from ``lag`` weeks earlier as ``lagged``.

    Weeks are matched by date, and a side with no rows is null. This is equivalent to a full outer
    self-join of the sums, computed in one aggregation by emitting each row for both weeks it contributes to.
    """
    is_lagged = F.col("is_lagged")
    amount = F.col("amount")
    amounts_df = repartition_by_phase(
        df.select(*keys, WEEK, sanitize_measure(df, measure).alias("amount")), keys, lag
    )
    exploded_df = amounts_df.withColumn("is_lagged", F.explode(F.lit([False, True])))
    week = F.when(is_lagged, add_weeks(WEEK, lag)).otherwise(F.col(WEEK))
    aligned_df = exploded_df.groupBy(*keys, "phase", week.alias(WEEK)).agg(
        F.sum(F.when(~is_lagged, amount)).alias("current"),
        F.sum(F.when(is_lagged, amount)).alias("lagged"),
    )
    return aligned_df.drop("phase")


def check_series(
    df: DataFrame, keys: Sequence[str], value_col: str, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Count the data quality issues in each raw series and report the first failed check as ``status``.

    A series is ``ok`` if it can be decomposed without cleaning: it spans at least two periods of
    consecutive Mondays, each with exactly one finite value.
    """
    weekly_df = df.groupBy(*keys, F.when(is_monday(WEEK), F.col(WEEK)).alias(WEEK)).agg(
        F.count("*").alias("n_rows"),
        F.count_if(finite_or_null(F.col(value_col)).isNull()).alias("n_bad_values"),
    )
    has_valid_date = F.col(WEEK).isNotNull()
    n_rows = F.col("n_rows")
    counts_df = weekly_df.groupBy(*keys).agg(
        *series_extent_aggs(),
        F.coalesce(
            weeks_between(F.min(WEEK), F.max(WEEK)) + 1 - F.count(WEEK), F.lit(0)
        ).alias("n_missing_weeks"),
        F.sum(F.when(has_valid_date, n_rows - 1).otherwise(0)).alias("n_repeats"),
        F.sum(F.when(has_valid_date, 0).otherwise(n_rows)).alias("n_bad_dates"),
        F.sum("n_bad_values").alias("n_bad_values"),
    )
    status = (
        F.when(F.col("n_bad_dates") > 0, "bad_date")
        .when(F.col("n_repeats") > 0, "repeated_week")
        .when(F.col("n_missing_weeks") > 0, "gap")
        .when(F.col("n_bad_values") > 0, "bad_value")
        .when(F.col("n_weeks") < 2 * period, "too_short")
        .otherwise("ok")
    )
    return counts_df.withColumn("status", status)


def rejected_series(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    period: int = WEEKS_PER_YEAR,
    allow_gaps: bool = False,
) -> DataFrame:
    """Return one row per series that cannot be modelled, with its rejection ``reason``, date range and length."""
    reason = _rejection_reason(value_col, period, allow_gaps, lambda agg: agg)
    return (
        df.groupBy(*keys)
        .agg(reason.alias("reason"), *series_extent_aggs())
        .filter(F.col("reason").isNotNull())
    )


def filter_valid_series(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    period: int = WEEKS_PER_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Drop the series that :func:`rejected_series` reports.

    If ``strict`` is set, an invalid series fails the job instead.
    """
    window = full_series_window(keys)
    checked_df = df.withColumn(
        "reason",
        _rejection_reason(value_col, period, False, lambda agg: agg.over(window)),
    )
    is_valid = F.col("reason").isNull()
    if strict:
        message = F.concat_ws(
            " ",
            F.lit("rejected series:"),
            *[F.col(key).cast("string") for key in keys],
            "reason",
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(message))
    return checked_df.filter(is_valid).drop("reason")


def _rejection_reason(
    value_col: str,
    period: int,
    allow_gaps: bool,
    per_series: Callable[[Column], Column],
) -> Column:
    n_weeks = per_series(F.count("*"))
    span = F.coalesce(
        weeks_between(per_series(F.min(WEEK)), per_series(F.max(WEEK))) + 1, F.lit(0)
    )
    return (
        F.when(per_series(F.count_if(is_monday(WEEK))) < n_weeks, "bad_date")
        .when(n_weeks > span, "repeated_week")
        .when(F.lit(not allow_gaps) & (n_weeks < span), "gap")
        .when(
            per_series(F.count(finite_or_null(F.col(value_col)))) < n_weeks, "bad_value"
        )
        .when(span < 2 * period, "too_short")
    )
