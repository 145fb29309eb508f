"""Ingest demand data for the weekly job: staging, validation, file loading and incremental aggregation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import (
    CATEGORY,
    CATEGORY_LEVEL_COLUMNS,
    MEASURE_COLUMNS,
    SALES_AND_STOCK,
    SHOP,
    WEEK,
)
from demandcycles.functions.measures import finite_or_null, nan_to_null
from demandcycles.functions.weeks import calendar_parts, is_monday, monday_of
from demandcycles.operators.categories import compact_shuffle_key
from demandcycles.operators.series import (
    complete_weeks,
    filter_completed_weeks,
    aggregate_weekly,
)
from demandcycles.operators.smooth import CurveShape
from demandcycles.plans.curves import build_total_curves, with_weekly_count
from demandcycles.plans.demand import category_sums
from demandcycles.plans.refresh import publish_total
from demandcycles.runtime import cached, materialize, repartition_by_row_count
from demandcycles.sources.extracts import bad_lines, select_valid_rows, parse_lines
from demandcycles.sources.folder_table import FolderTable, LoadId
from demandcycles.sources.merge import accumulate
from demandcycles.sources.schemas import DEMAND_FIGURES
from demandcycles.sources.storage_types import split_storable
from demandcycles.sources.table import Table

# A row is late if it arrives this many days or more after its week began.
LATE_AFTER_DAYS = 14


def select_demand_figures(demand: DataFrame) -> DataFrame:
    """Select the shop, week, category level and measure columns, replacing NaN with null."""
    return demand.select(*DEMAND_FIGURES.names).withColumns(
        {name: nan_to_null(name) for name in ("qty", "qty_capped")}
    )


def stage_complete_weeks(
    demand: DataFrame, staging_table: Table, run_date: date
) -> None:
    """Overwrite ``staging_table`` with all rows from completed weeks, adding calendar columns."""
    staging_table.replace(
        select_demand_figures(complete_weeks(demand, run_date)).withColumns(
            calendar_parts(WEEK)
        )
    )


def write_with_quarantine(df: DataFrame, table: Table, quarantine: Table) -> None:
    """Write rows that fit the storage types to ``table``, and the rest to ``quarantine`` without truncation."""
    accepted, rejected = split_storable(df)
    quarantine.replace(rejected)
    table.replace(accepted)


def build_quality_report(demand: DataFrame, run_date: date) -> DataFrame:
    """Count the rows per shop that would be dropped, be double-counted or distort a refresh on ``run_date``."""
    is_late = F.datediff(F.to_date("loaded_at"), WEEK) >= LATE_AFTER_DAYS
    # Duplicate detection shuffles every row, so replace the strings and timestamp with a compact key and a flag.
    levels_key = compact_shuffle_key(demand.select(*CATEGORY_LEVEL_COLUMNS))
    projected = demand.select(
        SHOP,
        WEEK,
        *MEASURE_COLUMNS,
        levels_key.alias("levels"),
        is_late.alias("is_late"),
    )
    # Do not partition by double columns: Spark normalises them before grouping, which would cause a second shuffle.
    repartitioned = repartition_by_row_count(
        projected, SHOP, WEEK, "levels", "num_sold_items", "num_instock_items"
    )
    deduplicated = repartitioned.groupBy(SHOP, WEEK, "levels", *MEASURE_COLUMNS).agg(
        F.count("*").alias("copies"), F.count_if("is_late").alias("late")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    sales = finite_or_null(F.col("qty_capped"))
    stock = F.col("num_instock_items")
    return deduplicated.groupBy(SHOP).agg(
        F.sum("copies").alias("n_rows"),
        count_rows_where(F.col(WEEK).isNull()).alias("n_null_week"),
        count_rows_where(~is_monday(WEEK)).alias("n_off_monday"),
        count_rows_where(F.col(WEEK) >= monday_of(run_date)).alias("n_unfinished"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        count_rows_where(sales.isNull() | stock.isNull()).alias("n_missing"),
        count_rows_where(sales < 0).alias("n_negative"),
        count_rows_where((sales > 0) & (stock == 0)).alias("n_sold_without_stock"),
        F.sum("late").alias("n_late"),
    )


def load_extract(lines: DataFrame, table: Table, quarantine: Table) -> None:
    """Parse extract lines once, writing typed rows to ``table`` and invalid lines to ``quarantine``."""
    with cached(parse_lines(lines)) as parsed:
        quarantine.replace(bad_lines(parsed))
        table.replace(select_valid_rows(parsed))


def publish_curve_from_extract(
    lines: DataFrame,
    table: Table,
    quarantine: Table,
    run_date: date,
    shape: CurveShape = CurveShape(),
) -> None:
    """Publish the total curve for the shops in the extract files, with each week's source line count."""
    with cached(parse_lines(lines, mondays_only=True)) as parsed:
        quarantine.replace(bad_lines(parsed))
        valid_rows = filter_completed_weeks(select_valid_rows(parsed), run_date)
        sums = materialize(
            aggregate_weekly(valid_rows, [], SALES_AND_STOCK, count_as="n_lines")
        )
    publish_total(
        with_weekly_count(build_total_curves(sums, shape=shape).rows, sums, "n_lines"),
        table,
    )


def apply_incremental_load(
    table: FolderTable, batch: DataFrame, rules: DataFrame, load_id: LoadId
) -> None:
    """Add a batch of demand rows to the stored category sums without rereading earlier batches.

    Late-arriving rows are added to the weeks they belong to. An already applied load is skipped without being read.
    """
    if table.has_applied(load_id):
        return
    valid_rows = batch.filter(is_monday(WEEK)).select(
        WEEK, *CATEGORY_LEVEL_COLUMNS, *SALES_AND_STOCK, F.lit(1).alias("n_rows")
    )
    sums = category_sums(valid_rows, rules, measures=[*SALES_AND_STOCK, "n_rows"])
    accumulate(
        table,
        materialize(sums.withColumn("n_loads", F.lit(1).cast("long"))),
        [CATEGORY, WEEK],
        load_id,
    )
