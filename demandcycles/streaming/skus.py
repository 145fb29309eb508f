"""Streaming jobs for SKU sales: Holt-Winters models and gap detection."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from demandcycles.columns import SKU, WEEK
from demandcycles.functions.measures import finite_or_zero
from demandcycles.functions.weeks import (
    WEEKS_PER_YEAR,
    add_weeks,
    is_monday,
    weeks_between,
)
from demandcycles.operators.holt_winters import (
    DEFAULT_SMOOTHING_PARAMS,
    SmoothingParams,
    fit_on_grid,
    predicted,
)
from demandcycles.operators.series import complete_weeks
from demandcycles.sources.folder_table import FolderTable, LoadId
from demandcycles.sources.merge import read_latest_rows, upsert, upsert_by_appending
from demandcycles.sources.schemas import SKU_WEEKS
from demandcycles.streaming.feed import Feed

# Per-SKU state: the first Monday, in days since the Unix epoch, and the weekly sales from that week on.
_SERIES_SCHEMA = "first_day int, values array<double>"
_CHANGED_COLUMNS = pd.Index([SKU, "first_day", "values"])


def start_holt_winters(
    feed: Feed,
    models_table: FolderTable,
    run_date: date | None = None,
    params: SmoothingParams = DEFAULT_SMOOTHING_PARAMS,
) -> StreamingQuery:
    """Maintain each SKU's model and ``next_forecast``. If ``run_date`` is set, use only weeks complete by then.

    The stream's state holds each SKU's weekly sales as one array, so a late row is simply added to its
    week. Each batch reads, fits and writes only the SKUs it contains, and a SKU is not fitted until
    it has two years of history. Read the table with :func:`get_latest_models`.
    """

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        series_df = batch_df.select(
            SKU, F.date_from_unix_date("first_day").alias("first_week"), "values"
        )
        models_df = fit_on_grid(series_df, [params]).withColumn(
            "next_forecast", predicted(1)
        )
        upsert_by_appending(models_table, models_df, [SKU], load_id)

    # Cast to double: when converting to pandas, Spark scans integer columns for nulls once per SKU, but skips doubles.
    epoch_day = F.unix_date(WEEK).cast("double")
    sales_df = _filter_valid_rows(feed, run_date).select(
        SKU, epoch_day.alias("day"), finite_or_zero(F.col("qty")).alias("qty")
    )
    by_sku = sales_df.mapInArrow(_preaggregate_weekly_sales, sales_df.schema).groupBy(
        SKU
    )
    updates_df = by_sku.applyInPandasWithState(
        _update_sales_state,
        f"{SKU} long, {_SERIES_SCHEMA}",
        _SERIES_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return feed.start(
        updates_df, "holt_winters", "update", process_batch, [models_table]
    )


def get_latest_models(models_table: FolderTable) -> DataFrame:
    """Return the latest model for each SKU from the table written by :func:`start_holt_winters`."""
    return read_latest_rows(models_table, [SKU])


def start_series_gaps_stream(
    feed: Feed, table: FolderTable, run_date: date | None = None
) -> StreamingQuery:
    """Maintain a table of gaps in each SKU's series. Per-SKU state is bounded at one entry per calendar week.

    Use ``partition_by_hash`` on the table's SKU column, so that a batch rewrites only the affected buckets.
    """

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        exploded_df = batch_df.select(
            SKU, "weeks", F.posexplode("weeks").alias("position", "before")
        )
        next_observed_week = F.get("weeks", F.col("position") + 1)
        gaps_df = exploded_df.select(
            SKU,
            add_weeks("before", 1).alias("gap_start"),
            add_weeks(next_observed_week, -1).alias("gap_end"),
            (weeks_between("before", next_observed_week) - 1)
            .cast("long")
            .alias("n_weeks"),
        )
        upsert(
            table,
            gaps_df.where(F.col("n_weeks") > 0),
            [SKU],
            changed=batch_df,
            load=load_id,
        )

    weeks_df = (
        _filter_valid_rows(feed, run_date)
        .groupBy(SKU)
        .agg(F.sort_array(F.collect_set(WEEK)).alias("weeks"))
    )
    return feed.start(weeks_df, "series_gaps", "update", process_batch, [table])


def _filter_valid_rows(feed: Feed, run_date: date | None) -> DataFrame:
    """Keep Monday-dated rows for weeks complete by ``run_date``, or for all started weeks if it is not set.

    Future-dated rows are dropped because they would artificially extend their series.
    """
    sales_df = feed.rows(SKU_WEEKS).where(is_monday(WEEK))
    return (
        sales_df.where(F.col(WEEK) <= F.current_date())
        if run_date is None
        else complete_weeks(sales_df, run_date)
    )


def _preaggregate_weekly_sales(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum sales by SKU and week before the shuffle, which would otherwise send all raw rows of a hot key to one task."""
    for batch in batches:
        sums = (
            pa.table(batch)
            .group_by([SKU, "day"], use_threads=False)
            .aggregate([("qty", "sum")])
        )
        yield from sums.rename_columns({"qty_sum": "qty"}).select(
            batch.column_names
        ).to_batches()


def _update_sales_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add new sales to a SKU's state and emit the series once it spans two years.

    This runs once per SKU, so DataFrames are converted as whole arrays to avoid per-column overhead.
    """
    first_day, values = state.get if state.exists else (0, [])
    for pdf in frames:
        _, new_days, qty = pdf.to_numpy().T
        days = np.append(first_day + 7 * np.arange(len(values)), new_days.astype(int))
        first_day = int(days.min())
        values = np.bincount((days - first_day) // 7, np.append(values, qty))
    series = (first_day, values.tolist())
    state.update(series)
    if len(values) >= 2 * WEEKS_PER_YEAR:
        yield pd.DataFrame(
            np.array([(*key, *series)], dtype=object),
            columns=_CHANGED_COLUMNS,
            dtype=object,
        )
