"""Panel data operators that align multiple series to a shared weekly calendar for comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.operators.series import align_to_calendar, collect_week_points

# Every pivoted column appears in the query plan, so the column count must be capped.
MAX_WIDE_COLUMNS = 10_000


def observed_weeks(df: DataFrame) -> Column:
    """Return the sorted array of distinct weeks across all series as a scalar subquery."""
    return df.agg(F.sort_array(F.collect_set(WEEK))).scalar()


def build_week_key_grid(
    df: DataFrame, keys: Sequence[str], calendar: Column
) -> DataFrame:
    """Return the cross product of the distinct keys in ``df`` and the weeks in the ``calendar`` array."""
    calendar_df = df.select(*keys).distinct().withColumn("calendar", calendar)
    return calendar_df.select(*keys, F.explode("calendar").alias(WEEK))


def pad_series(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    calendar: Column | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Zero-fill the missing calendar weeks of each series, flagging the added rows with ``is_padding``.

    ``calendar`` defaults to :func:`observed_weeks`. ``only`` is a predicate on the keys that selects
    the series to pad; the others pass through unchanged. ``df`` is scanned several times, so pass a
    materialised DataFrame.
    """
    selected_df = df if only is None else df.filter(only)
    grid_df = build_week_key_grid(
        selected_df, keys, observed_weeks(df) if calendar is None else calendar
    )
    padding_df = grid_df.subtract(selected_df.select(*keys, WEEK)).withColumns(
        {value_col: F.lit(0) for value_col in value_cols}
    )
    observed_df = df.select(*keys, WEEK, *value_cols).withColumn(
        "is_padding", F.lit(False)
    )
    return observed_df.unionByName(padding_df.withColumn("is_padding", F.lit(True)))


def build_dense_panel(
    df: DataFrame, keys: Sequence[str], value_col: str, calendar: Column
) -> DataFrame:
    """Return one row per series and week in the sorted ``calendar`` array, filling missing weeks with 0."""
    packed_df = (
        df.groupBy(*keys)
        .agg(collect_week_points(value_col).alias("points"))
        .withColumn(WEEK, calendar)
    )
    dense_df = packed_df.withColumn(
        value_col, align_to_calendar(F.col("points"), F.col(WEEK))
    )
    return dense_df.select(*keys, F.inline(F.arrays_zip(WEEK, value_col)))


def z_score(keys: Sequence[str], value_col: str) -> Column:
    """Compute per-series z-scores using the population standard deviation. Constant series score 0."""
    window = Window.partitionBy(*keys)
    score = F.try_divide(
        F.col(value_col) - F.avg(value_col).over(window),
        F.stddev_pop(value_col).over(window),
    )
    return F.coalesce(
        F.when(F.min(value_col).over(window) < F.max(value_col).over(window), score),
        F.lit(0.0),
    )


def pivot_panel(
    df: DataFrame, key: str, value_col: str, max_columns: int = MAX_WIDE_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Return a wide table with one row per week and one column per key, plus the key-to-column mapping.

    Columns are numbered in key order rather than named after the keys, because keys that differ only
    in case would collide. Missing values are filled with 0. ``df`` is scanned twice.
    """
    key_values = [
        row[key] for row in df.select(key).distinct().orderBy(key).take(max_columns + 1)
    ]
    if len(key_values) > max_columns:
        raise ValueError(
            f"{key} has more than {max_columns} values; keep the panel in its long form"
        )
    columns = [f"c{position:05d}" for position in range(len(key_values))]
    key_array = F.lit(key_values).cast(
        f"array<{df.schema[key].dataType.simpleString()}>"
    )
    mapping_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(key_array).alias("position", key)
    )
    mapping_df = mapping_df.withColumn(
        "column_name", F.format_string("c%05d", "position")
    )
    wide_df = (
        df.join(F.broadcast(mapping_df), key)
        .groupBy(WEEK)
        .pivot("column_name", columns)
        .agg(F.sum(value_col))
    )
    return wide_df.fillna(0.0), mapping_df
