"""Restatements of weekly figures. A figure holds the summed measures for one shop, week and category level pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY_LEVEL_COLUMNS, MEASURE_COLUMNS, SHOP, WEEK
from demandcycles.operators.series import sanitize_measure, aggregate_weekly
from demandcycles.runtime import materialize, repartition_by_row_count
from demandcycles.sources.folder_table import FolderTable
from demandcycles.sources.merge import null_safe_join_condition, upsert

FIGURE_KEY = (SHOP, WEEK, *CATEGORY_LEVEL_COLUMNS)

# Versions of a figure are ordered by these columns; the highest takes precedence.
_PRECEDENCE_COLUMNS = ("issued_at", "restatement_id")


def write_figures(demand: DataFrame, table: FolderTable) -> None:
    """Overwrite ``table`` with the weekly figures as originally reported by the shops."""
    restatement_defaults = {
        "issued_at": F.lit(None).cast("timestamp_ntz"),
        "restatement_id": F.lit(None).cast("long"),
        "withdrawn": F.lit(False),
    }
    figures = aggregate_weekly(
        repartition_by_row_count(demand, SHOP, WEEK),
        [SHOP, *CATEGORY_LEVEL_COLUMNS],
        MEASURE_COLUMNS,
    ).select(*FIGURE_KEY, *MEASURE_COLUMNS)
    table.replace(figures.withColumns(restatement_defaults))


def get_latest_restatements(restatements: DataFrame) -> DataFrame:
    """Return the latest restatement for each figure, with the input row count as ``n_versions``.

    Ties are broken by the highest ID. Null or non-finite measures in the selected row are replaced with 0.
    Supports both batch and streaming DataFrames.
    """
    version = F.struct(
        *_PRECEDENCE_COLUMNS,
        "withdrawn",
        *[sanitize_measure(restatements, name).alias(name) for name in MEASURE_COLUMNS],
    )
    latest = restatements.groupBy(*FIGURE_KEY).agg(
        F.max(version).alias("winner"), F.count("*").alias("n_versions")
    )
    return latest.select(*FIGURE_KEY, "winner.*", "n_versions")


def merge_restatements(table: FolderTable, restatements: DataFrame) -> None:
    """Upsert or soft-delete figures whose restatement is newer than the stored version.

    Withdrawn figures are retained as tombstones so that an older, late-arriving restatement
    cannot restore them. The merge is idempotent and order-independent.
    """
    latest = materialize(
        get_latest_restatements(
            repartition_by_row_count(restatements, *FIGURE_KEY)
        ).drop("n_versions")
    )
    restated = table.read(table.partitions_of(latest)).filter(
        F.col("restatement_id").isNotNull()
    )
    stored_version, incoming_version = (
        F.struct(*[f"{side}.{name}" for name in _PRECEDENCE_COLUMNS])
        for side in ("stored", "changed")
    )
    is_outdated = [
        *null_safe_join_condition(FIGURE_KEY),
        stored_version >= incoming_version,
    ]
    updates = latest.alias("changed").join(
        restated.alias("stored"), is_outdated, "left_anti"
    )
    upsert(table, materialize(updates), FIGURE_KEY)


def read_current_figures(table: FolderTable) -> DataFrame:
    """Read the non-withdrawn figures with their ``restatement_id``, which is null if never restated."""
    return (
        table.read()
        .filter(~F.col("withdrawn"))
        .select(*FIGURE_KEY, *MEASURE_COLUMNS, "restatement_id")
    )
