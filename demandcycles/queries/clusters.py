"""Correlation and clustering queries for categories and shops. Categories are compared on weeks from 2018 onward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, SHOP
from demandcycles.functions import measures, names
from demandcycles.operators.categories import attach_clusters
from demandcycles.operators.similarity import (
    compute_pairwise_correlations,
    top_correlated,
)
from demandcycles.plans import clusters
from demandcycles.plans.demand import CLUSTERING_SINCE
from demandcycles.plans.shops import seasonal_types
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE
from demandcycles.runtime import materialize
from demandcycles.sources.warehouse import Warehouse


def learned_category_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Group categories into eight clusters using Ward linkage on the correlation distances of weekly demand."""
    return clusters.learn_clusters(_load_recent_sums(spark, sf_dir, run_date))


def shop_category_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Group categories into eight clusters independently for each shop, in a single job."""
    return clusters.learn_clusters(
        _load_recent_sums(spark, sf_dir, run_date, SHOP), groups=[SHOP]
    )


def cluster_categories(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each category with its static and learned clusters; either is null if unassigned."""
    sums = materialize(_load_recent_sums(spark, sf_dir, run_date))
    lookup = Warehouse(spark, sf_dir).cluster_map
    static = attach_clusters(
        sums.select(CATEGORY).distinct(), lookup, keep_unmapped=True
    )
    learned = clusters.learn_clusters(sums).withColumnRenamed(
        CLUSTER, "learned_cluster"
    )
    return static.withColumnRenamed(CLUSTER, "static_cluster").join(
        learned, CATEGORY, "left"
    )


def category_correlation(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the correlation and correlation distance of each category pair; null if either series is constant."""
    pairs = compute_pairwise_correlations(
        clusters.build_category_vectors(
            _load_recent_sums(spark, sf_dir, run_date), keep_constant=True
        )
    )
    renamed = pairs.withColumnsRenamed({"key_a": "category_a", "key_b": "category_b"})
    return renamed.withColumn(
        "distance", measures.correlation_distance(F.col("correlation"))
    )


def series_correlation(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each category's three most correlated categories within each shop, to guide product placement."""
    neighbors = top_correlated(
        clusters.build_category_vectors(
            _load_recent_sums(spark, sf_dir, run_date, SHOP), [SHOP]
        ),
        3,
    )
    return neighbors.select(
        SHOP, CATEGORY, "place", F.col("neighbor_id").alias("partner"), "correlation"
    )


def correlation_distance(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each category's distance to its nearest neighbor; a large distance means it fits no cluster well."""
    nearest = top_correlated(
        clusters.build_category_vectors(_load_recent_sums(spark, sf_dir, run_date)), 1
    )
    distance = measures.correlation_distance(F.col("correlation"))
    return nearest.select(
        CATEGORY,
        F.col("neighbor_id").alias("nearest_category"),
        distance.alias("distance"),
    )


def ward_merge_tree(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the full category dendrogram, which can be cut into any number of clusters."""
    return clusters.build_category_tree(
        _load_recent_sums(spark, sf_dir, run_date)
    ).merges()


def ward_linkage(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a separate category dendrogram for each shop."""
    return clusters.build_category_tree(
        _load_recent_sums(spark, sf_dir, run_date, SHOP), [SHOP]
    ).merges()


def ward_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Cut a single category dendrogram into 4, 8 and 16 nested clusters."""
    return clusters.build_category_tree(_load_recent_sums(spark, sf_dir, run_date)).cut(
        4, 8, 16
    )


def cluster_label(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each learned cluster's published label, first category and size."""
    members = clusters.build_category_tree(
        _load_recent_sums(spark, sf_dir, run_date)
    ).cut(clusters.N_CLUSTERS)
    by_label = members.groupBy(names.cluster_label(F.col("cluster_no")).alias(CLUSTER))
    return by_label.agg(
        F.min(CATEGORY).alias("first_category"), F.count("*").alias("n_members")
    )


def ward_cut_quality(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Report cluster sizes, dispersion and silhouette score for 2 to 16 clusters, to validate the choice of eight."""
    return clusters.evaluate_cuts(
        _load_recent_sums(spark, sf_dir, run_date), range(2, 17)
    )


def cluster_mapping_drift(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the overlap between static and newly learned clusters to detect stale mappings."""
    learned = learned_category_clusters(spark, sf_dir, run_date=run_date)
    return clusters.compute_mapping_drift(Warehouse(spark, sf_dir).cluster_map, learned)


def unmapped_category_suggestions(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the categories missing from the static cluster mapping, with their sales and most similar cluster."""
    return clusters.suggest_clusters(
        _load_recent_sums(spark, sf_dir, run_date), Warehouse(spark, sf_dir).cluster_map
    )


def shop_ward_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Group shops into eight clusters using Ward linkage on their seasonal profiles for the next year."""
    return seasonal_types(
        Snapshot(spark, sf_dir, run_date).shop_sums(), run_date, clusters.N_CLUSTERS
    )


def _load_recent_sums(
    spark: SparkSession, sf_dir: str, run_date: date, *keys: str
) -> DataFrame:
    return Snapshot(spark, sf_dir, run_date).category_sums(
        *keys, since=CLUSTERING_SINCE
    )
