"""Streaming jobs for weekly demand: export file ingestion, cluster aggregates, the total curve and restatements."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcycles.columns import CLUSTER, MEASURE_COLUMNS, SALES_AND_STOCK, SHOP, WEEK
from demandcycles.functions.measures import sales_per_item
from demandcycles.functions.weeks import is_monday
from demandcycles.operators.series import complete_weeks, aggregate_weekly
from demandcycles.operators.smooth import CurveShape
from demandcycles.plans.curves import build_total_curves, with_weekly_count
from demandcycles.plans.demand import cluster_sums
from demandcycles.plans.restatements import FIGURE_KEY, get_latest_restatements
from demandcycles.runtime import cached, materialize
from demandcycles.sources.extracts import bad_lines, select_valid_rows, parse_lines
from demandcycles.sources.folder_table import FolderTable, LoadId
from demandcycles.sources.merge import accumulate, upsert
from demandcycles.sources.schemas import CURVE_INPUT, DEMAND_RESTATEMENTS, WEEKLY_DEMAND
from demandcycles.sources.table import Table
from demandcycles.streaming.feed import Feed


def start_extract_ingest(
    feed: Feed,
    valid_table: FolderTable,
    quarantine_table: FolderTable,
    sums_table: FolderTable,
    line_sep: str | None = None,
) -> StreamingQuery:
    """Ingest export files as they arrive: append valid rows, quarantine bad lines and update weekly sums per shop."""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df) as parsed_df:
            quarantine_table.append(bad_lines(parsed_df), load_id)
            valid_table.append(select_valid_rows(parsed_df), load_id)
            accumulate(
                sums_table,
                aggregate_weekly(
                    select_valid_rows(parsed_df), [SHOP], SALES_AND_STOCK, "n_lines"
                ),
                [SHOP, WEEK],
                load_id,
            )

    lines_df = parse_lines(feed.lines(line_sep), mondays_only=True)
    return feed.start(
        lines_df,
        "extract_ingest",
        "append",
        process_batch,
        [valid_table, quarantine_table, sums_table],
    )


def read_ingested_sums(sums_table: FolderTable) -> DataFrame:
    """Read the sums written by :func:`start_extract_ingest` and derive the non-additive ``sales_norm`` ratio."""
    return sums_table.read().withColumn("sales_norm", sales_per_item())


def start_cluster_weekly(
    feed: Feed, rules_df: DataFrame, cluster_map_df: DataFrame, table: FolderTable
) -> StreamingQuery:
    """Incrementally aggregate sales and stock by shop, cluster and week, adding each batch's sums to ``table``."""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if not table.has_applied(load_id):
            accumulate(
                table,
                materialize(cluster_sums(batch_df, rules_df, cluster_map_df, [SHOP])),
                [SHOP, CLUSTER, WEEK],
                load_id,
            )

    demand_df = (
        feed.rows(WEEKLY_DEMAND)
        .filter(is_monday(WEEK))
        .select(SHOP, *CURVE_INPUT.names)
    )
    return feed.start(demand_df, "cluster_weekly", "append", process_batch, [table])


def read_cluster_weekly(table: FolderTable) -> DataFrame:
    """Read the sums written by :func:`start_cluster_weekly` and derive ``sales_norm`` (0 with no stock and no sales)."""
    return table.read().withColumn("sales_norm", sales_per_item(idle_as_zero=True))


def start_total_curve(
    feed: Feed,
    curve_table: Table,
    rejections_table: Table,
    run_date: date | None = None,
    config: CurveShape = CurveShape(),
) -> StreamingQuery:
    """Overwrite the total curve after every batch. The stream's state is one row per week.

    Only weeks complete as of ``run_date`` are included; it defaults to the day the batch runs.
    While the series is invalid, ``curve_table`` is empty and ``rejections_table`` records the reason.
    """

    def process_batch(batch_df: DataFrame, _: LoadId) -> None:
        complete_df = complete_weeks(batch_df, run_date or date.today())
        curves = build_total_curves(complete_df, shape=config)
        rejections_table.replace(curves.rejected)
        curve_table.replace(with_weekly_count(curves.rows, complete_df, "n_rows"))

    totals_df = aggregate_weekly(
        feed.rows(WEEKLY_DEMAND).filter(is_monday(WEEK)),
        [],
        SALES_AND_STOCK,
        count_as="n_rows",
    )
    return feed.start(totals_df, "total_curve", "complete", process_batch)


def start_restatement_upsert(feed: Feed, table: FolderTable) -> StreamingQuery:
    """Upsert the latest restatement of each demand record, handling out-of-order and duplicate events.

    Withdrawn records stay in the state as tombstones, so an older restatement cannot reinsert them.
    """

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        active_df = batch_df.filter(~F.col("withdrawn")).select(
            *FIGURE_KEY, "restatement_id", *MEASURE_COLUMNS, "n_versions"
        )
        upsert(table, active_df, FIGURE_KEY, changed=batch_df, load=load_id)

    restatements_df = feed.rows(DEMAND_RESTATEMENTS).mapInArrow(
        _deduplicate_before_shuffle, DEMAND_RESTATEMENTS
    )
    latest_df = get_latest_restatements(
        restatements_df.dropDuplicates(["restatement_id"])
    )
    return feed.start(latest_df, "restatement_upsert", "update", process_batch, [table])


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch map-side, since streaming ``dropDuplicates`` runs only after the shuffle."""
    for batch in batches:
        ids = batch["restatement_id"]
        yield batch.take(pc.index_in(pc.unique(ids), ids))
