"""The weekly job: read the finished weeks once, and replace the total curve and the cluster curves.

Every output is a replacement that depends only on the input and the settings. So a job that has
stopped anywhere is simply started again, and ends in the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcycles.columns import (
    CATEGORY,
    CLUSTER,
    CATEGORY_LEVEL_COLUMNS,
    SALES_AND_STOCK,
    WEEK,
)
from demandcycles.functions.weeks import monday_of, invalid_week_reason
from demandcycles.operators.categories import attach_clusters, normalize_categories
from demandcycles.operators.series import (
    sanitize_measure,
    filter_since,
    series_extent_aggs,
    aggregate_weekly,
)
from demandcycles.operators.smooth import CurveShape
from demandcycles.plans.clusters import N_CLUSTERS, learn_clusters
from demandcycles.plans.curves import Curves, build_demand_curves, build_total_curves
from demandcycles.plans.demand import CLUSTERING_SINCE, CURVES_SINCE
from demandcycles.runtime import ScratchDir, materialize, run_concurrently
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.schemas import (
    CURVE_INPUT,
    DEMAND_FIGURES,
    cast_to_declared_types,
)
from demandcycles.sources.storage_types import FRACTION_LIMIT, to_storage_types
from demandcycles.sources.table import Table

logger = logging.getLogger(__name__)

TOTAL, CLUSTERS = "total", "cluster"

# Placeholder cluster name for rows of the total curve.
ALL_CLUSTERS = "ALL"

TABLE_NAMES = (
    "total_curve",
    "cluster_curves",
    "quarantined_rows",
    "rejected_series",
    "cluster_mappings",
)


@dataclass(frozen=True)
class RefreshSettings:
    """Settings for a refresh run. Only weeks before the Monday of ``run_date`` are included."""

    run_date: date = field(default_factory=date.today)
    curves: tuple[str, ...] = (TOTAL, CLUSTERS)
    shape: CurveShape = CurveShape()
    total_target: str = "sales_norm"
    cluster_target: str = "log_sales_norm"
    cluster_fit: str = "least_squares"
    curves_since: date = CURVES_SINCE
    recluster: bool = False
    n_clusters: int = N_CLUSTERS
    clustering_since: date = CLUSTERING_SINCE

    def __post_init__(self) -> None:
        if not self.curves or not set(self.curves) <= {TOTAL, CLUSTERS}:
            raise ValueError(
                f"curves must name {TOTAL!r}, {CLUSTERS!r} or both, not {self.curves}"
            )


@dataclass(frozen=True)
class RefreshTargets:
    """Output tables for the total and cluster curves, quarantined rows, rejected series and per-run cluster mappings.

    ``cluster_column`` is the name of the cluster column in the cluster curves table.
    """

    total: Table
    clusters: Table
    quarantine: Table
    rejections: Table
    mappings: Table
    cluster_column: str = CLUSTER

    @classmethod
    def fresh(cls, spark: SparkSession) -> RefreshTargets:
        """Return targets backed by five new catalog tables in the Spark cluster's shared directory."""
        return cls(*[CatalogTable.fresh(spark, name) for name in TABLE_NAMES])

    def read_total(self) -> DataFrame:
        """Read the total curve, casting its values to double."""
        return self.total.read().select(
            WEEK, F.col("smooth_seasonality").cast("double")
        )

    def read_clusters(self) -> DataFrame:
        """Read the cluster curves, casting their values to double."""
        cluster = F.col(self.cluster_column).alias(CLUSTER)
        return self.clusters.read().select(
            cluster, WEEK, F.col("seasonality").cast("double")
        )

    def read_curves(self) -> DataFrame:
        """Return the union of both curve tables, with a ``curve`` column identifying the source."""
        total = self.read_total().withColumnRenamed("smooth_seasonality", "seasonality")
        return _with_curve_labels(TOTAL, total).unionByName(
            _with_curve_labels(CLUSTERS, self.read_clusters())
        )


def refresh(
    demand: DataFrame | Sequence[DataFrame],
    targets: RefreshTargets,
    settings: RefreshSettings,
    rules: DataFrame | None = None,
    cluster_map: DataFrame | None = None,
    after_write: Callable[[str], None] | None = None,
) -> None:
    """Run the refresh on one or more ``demand`` sources, whose column types may differ.

    Cluster curves require the recode ``rules``, and also ``cluster_map`` unless reclustering is enabled.
    If the total series is rejected, its table keeps the previous curve. Cluster values that overflow the
    storage type are set to null and reported by week as ``out_of_range``. ``after_write`` is called with
    each curve type as soon as its tables are final, for example to trigger downstream jobs.
    """
    sources = [demand] if isinstance(demand, DataFrame) else demand
    typed_sources = [
        cast_to_declared_types(
            source, DEMAND_FIGURES, "weekly demand", CURVE_INPUT.names
        )
        for source in sources
    ]
    if CLUSTERS in settings.curves and (
        rules is None or (cluster_map is None and not settings.recluster)
    ):
        raise ValueError(
            "cluster curves need recode rules, and a cluster map unless clusters are learned"
        )

    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), typed_sources
    )
    spark = combined.sparkSession
    with ScratchDir(spark, "refresh") as scratch:
        sums, quarantined = _aggregate_and_validate(
            combined, settings.run_date, scratch
        )
        steps = {
            TOTAL: partial(_prepare_total, sums, targets, settings),
            CLUSTERS: partial(
                _prepare_clusters, sums, targets, settings, rules, cluster_map
            ),
        }
        enabled_steps = [
            step for curve_type, step in steps.items() if curve_type in settings.curves
        ]
        _, *prepared = run_concurrently(
            spark, partial(targets.quarantine.replace, quarantined), *enabled_steps
        )

        rejections = reduce(
            DataFrame.unionByName,
            [_with_curve_labels(result.curve, result.rejected) for result in prepared],
        )
        targets.rejections.replace(
            rejections.withColumn("run_date", F.lit(settings.run_date))
        )
        for result in prepared:
            result.publish()
            logger.info(
                "the %s table is settled for %s", result.curve, settings.run_date
            )
            if after_write:
                after_write(result.curve)


def publish_total(curve: DataFrame, table: Table) -> None:
    """Create ``table`` if needed and overwrite it, keeping existing data if the series was rejected (empty ``curve``)."""
    _make_total_publisher(curve, table)()


class _PreparedCurves(NamedTuple):
    """The result for one curve type: its rejected series and a callback that publishes the valid curves."""

    curve: str
    rejected: DataFrame
    publish: Callable[[], object]


def _prepare_total(
    sums: DataFrame, targets: RefreshTargets, settings: RefreshSettings
) -> _PreparedCurves:
    curves = build_total_curves(
        aggregate_weekly(sums, [], SALES_AND_STOCK),
        [],
        settings.total_target,
        settings.shape,
    )
    output = to_storage_types(curves.rows.drop("is_future"))
    return _PreparedCurves(
        TOTAL, curves.rejected, _make_total_publisher(output, targets.total)
    )


def _make_total_publisher(curve: DataFrame, table: Table) -> Callable[[], None]:
    curve = materialize(curve)
    if curve.isEmpty():
        logger.warning("the total series is not usable, so %s keeps its content", table)
        return partial(table.create_if_absent, curve.schema)
    return partial(table.replace, curve)


def _prepare_clusters(
    sums: DataFrame,
    targets: RefreshTargets,
    settings: RefreshSettings,
    rules: DataFrame,
    mapping: DataFrame | None,
) -> _PreparedCurves:
    clustered = materialize(_assign_clusters(sums, rules, mapping, settings)).coalesce(
        1
    )
    curves = _build_cluster_curves(clustered, settings)
    output = to_storage_types(curves.rows.drop("is_future")).withColumnRenamed(
        CLUSTER, targets.cluster_column
    )
    run_mapping = _build_run_mapping(clustered, curves.rows, settings)

    def publish() -> None:
        targets.clusters.replace(output)
        targets.mappings.create_if_absent(run_mapping.schema)
        other_run_mappings = targets.mappings.read().filter(
            F.col("run_date") != settings.run_date
        )
        targets.mappings.replace(run_mapping.unionByName(other_run_mappings))

    return _PreparedCurves(CLUSTERS, curves.rejected, publish)


def _aggregate_and_validate(
    demand: DataFrame, run_date: date, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the sums by week and category levels, and the rows to quarantine, from a single scan of the source.

    One aggregation produces both: valid rows are grouped only by week and category levels, while rows with
    an invalid week are grouped by all columns, which preserves them along with a duplicate count. The outputs
    are written to separate partitions, so reading the sums never scans quarantined rows. The sums have one row
    per week and category regardless of source size, so they are coalesced to one partition to avoid further shuffles.
    """
    grain = [WEEK, *CATEGORY_LEVEL_COLUMNS]
    other_cols = [name for name in demand.columns if name.lower() not in grain]
    is_invalid = F.col("reason").isNotNull()
    grouped = (
        demand.filter(F.col(WEEK).isNull() | (F.col(WEEK) < monday_of(run_date)))
        .withColumn("reason", invalid_week_reason(WEEK))
        .groupBy(
            "reason",
            *grain,
            *[F.when(is_invalid, F.col(name)).alias(name) for name in other_cols],
        )
        .agg(
            *[
                F.sum(sanitize_measure(demand, name)).alias(f"sum_of_{name}")
                for name in SALES_AND_STOCK
            ],
            F.count("*").alias("n_copies"),
        )
    )
    staged = scratch.keep(grouped, partition_by="reason")
    sums = staged.filter(~is_invalid).select(
        *grain, *[F.col(f"sum_of_{name}").alias(name) for name in SALES_AND_STOCK]
    )
    return sums.coalesce(1), staged.filter(is_invalid).select(
        "reason", *demand.columns, "n_copies"
    )


def _assign_clusters(
    sums: DataFrame,
    rules: DataFrame,
    mapping: DataFrame | None,
    settings: RefreshSettings,
) -> DataFrame:
    """Add category and cluster columns to the sums, dropping categories that have no cluster."""
    categorized = normalize_categories(sums, rules).drop(*CATEGORY_LEVEL_COLUMNS)
    if settings.recluster:
        recent_sums = aggregate_weekly(
            filter_since(categorized, settings.clustering_since),
            [CATEGORY],
            SALES_AND_STOCK,
        )
        mapping = learn_clusters(recent_sums, settings.n_clusters)
    return attach_clusters(categorized, mapping).dropna(subset=CLUSTER)


def _build_cluster_curves(clustered: DataFrame, settings: RefreshSettings) -> Curves:
    """Build the cluster curves, nulling values that overflow the storage type (e.g. after a spike in recent weeks)."""
    sums = aggregate_weekly(
        filter_since(clustered, settings.curves_since), [CLUSTER], SALES_AND_STOCK
    )
    curves = build_demand_curves(
        sums, [CLUSTER], settings.cluster_target, settings.shape, settings.cluster_fit
    )
    curve_rows = materialize(curves.rows).coalesce(1)
    is_in_range = F.abs("seasonality") < FRACTION_LIMIT
    out_of_range = (
        curve_rows.filter(~is_in_range)
        .groupBy(CLUSTER, WEEK)
        .agg(F.lit("out_of_range").alias("reason"), *series_extent_aggs())
    )
    sanitized = curve_rows.withColumn(
        "seasonality", F.when(is_in_range, F.col("seasonality"))
    )
    return Curves(sanitized, curves.rejected.unionByName(out_of_range.drop(WEEK)))


def _build_run_mapping(
    clustered: DataFrame, curves: DataFrame, settings: RefreshSettings
) -> DataFrame:
    """Build this run's category-to-cluster mapping, with the number of weeks in each cluster's curve."""
    categories = clustered.select(CLUSTER, CATEGORY).distinct()
    weeks = curves.select(CLUSTER, WEEK)
    combined = categories.unionByName(weeks, allowMissingColumns=True).coalesce(1)
    with_counts = combined.withColumn(
        "n_curve_weeks", F.count(WEEK).over(Window.partitionBy(CLUSTER))
    )
    return with_counts.filter(F.col(WEEK).isNull()).select(
        F.lit(settings.run_date).alias("run_date"),
        CATEGORY,
        CLUSTER,
        F.lit("learned" if settings.recluster else "static").alias("mapping_source"),
        "n_curve_weeks",
    )


def _with_curve_labels(curve_type: str, df: DataFrame) -> DataFrame:
    cluster = F.lit(ALL_CLUSTERS) if curve_type == TOTAL else F.col(CLUSTER)
    return df.select(
        F.lit(curve_type).alias("curve"),
        cluster.alias(CLUSTER),
        *df.drop(CLUSTER).columns,
    )
