"""SKU similarity queries. SKUs are compared on log-transformed weekly sales from 2018 onward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, SKU
from demandcycles.functions.measures import demand_feature
from demandcycles.functions.weeks import WEEKS_PER_YEAR, monday_of, week_sequence
from demandcycles.operators.decompose import decompose, build_seasonal_profiles
from demandcycles.operators.kmeans import kmeans
from demandcycles.operators.neighbors import approx_top_correlated
from demandcycles.operators.panel import build_dense_panel
from demandcycles.operators.similarity import (
    find_best_pattern,
    find_correlation_groups,
    top_correlated,
)
from demandcycles.operators.tiles import Vectors
from demandcycles.plans.clusters import N_CLUSTERS
from demandcycles.plans.demand import CLUSTERING_SINCE
from demandcycles.plans.skus import log_units, get_recent_series, build_sku_vectors
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE
from demandcycles.runtime import materialize
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.warehouse import Warehouse


def sku_top_correlated(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each SKU's five most correlated SKUs in the same category, using exact search."""
    neighbors_df = top_correlated(
        _build_vectors_by_category(Snapshot(spark, sf_dir, run_date)), places=5
    )
    return neighbors_df.select(SKU, "place", CATEGORY, "neighbor_id", "correlation")


def sku_comovement_groups(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Group each category's SKUs into connected components (correlation >= 0.9) for joint planning."""
    groups_df = find_correlation_groups(
        _build_vectors_by_category(Snapshot(spark, sf_dir, run_date)), threshold=0.9
    )
    return groups_df.select(SKU, CATEGORY, "group_id", "n_members")


def approx_sku_neighbors(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Approximate each SKU's five most correlated SKUs across all categories, avoiding an all-pairs comparison."""
    vectors = Vectors.of(
        build_sku_vectors(
            Warehouse(spark, sf_dir).sku_weeks, run_date, CLUSTERING_SINCE
        ),
        SKU,
    )
    return approx_top_correlated(vectors, places=5).select(
        SKU, "place", "neighbor_id", "correlation"
    )


def sku_nearest_cluster(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each SKU's most correlated manually maintained cluster and the cluster its category maps to.

    Correlation is computed over the SKU's own weeks. Constant series and those shorter than a year are excluded.
    """
    snapshot = Snapshot(spark, sf_dir, run_date)
    features_df = snapshot.cluster_sums(since=CLUSTERING_SINCE).withColumn(
        "y", demand_feature()
    )
    cluster_panel_df = build_dense_panel(
        features_df,
        [CLUSTER],
        "y",
        week_sequence(CLUSTERING_SINCE, monday_of(run_date, -1)),
    )
    sales_df = get_recent_series(
        snapshot.sku_weeks, run_date, CLUSTERING_SINCE
    ).withColumn("y", log_units())
    return (
        find_best_pattern(sales_df, SKU, cluster_panel_df, CLUSTER, "y")
        .filter((F.col("n_weeks") >= WEEKS_PER_YEAR) & ~F.col("is_constant"))
        .select(SKU, F.col(CLUSTER).alias("nearest_cluster"), "correlation")
        .join(
            snapshot.sku_clusters().select(SKU, F.col(CLUSTER).alias("listed_cluster")),
            SKU,
            "left",
        )
    )


def sku_profile_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit eight k-means clusters to the SKU seasonal profiles, store the centroids and return the assignments."""
    first_cycle_df = decompose(
        Snapshot(spark, sf_dir, run_date).sku_series(), [SKU], "qty"
    ).filter(F.col("week_no") < WEEKS_PER_YEAR)
    clustering = kmeans(
        materialize(
            build_seasonal_profiles(first_cycle_df, [SKU], "seasonal", CLUSTERING_SINCE)
        ),
        SKU,
        N_CLUSTERS,
    )
    CatalogTable.fresh(spark, "sku_shapes").replace(
        clustering.means.withColumnRenamed("values", "mean_profile")
    )
    return clustering.members


def _build_vectors_by_category(snapshot: Snapshot) -> Vectors:
    vectors_df = build_sku_vectors(
        snapshot.sku_weeks, snapshot.run_date, CLUSTERING_SINCE
    )
    return Vectors.of(vectors_df.join(snapshot.sku_categories(), SKU), SKU, [CATEGORY])
