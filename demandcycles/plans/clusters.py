"""Cluster categories by seasonality and validate the manually maintained mapping against the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, SALES_AND_STOCK
from demandcycles.functions.measures import demand_feature
from demandcycles.functions.names import cluster_label
from demandcycles.operators.categories import attach_clusters
from demandcycles.operators.panel import build_dense_panel, observed_weeks
from demandcycles.operators.series import aggregate_weekly
from demandcycles.operators.similarity import (
    build_aligned_vectors,
    find_best_pattern,
    compute_silhouette_scores,
)
from demandcycles.operators.tiles import Vectors
from demandcycles.operators.ward import (
    WardTree,
    cluster_by_correlation,
    build_correlation_tree,
)
from demandcycles.runtime import materialize

N_CLUSTERS = 8
FEATURE = "log_sales_norm"


def build_category_vectors(
    sums: DataFrame, groups: Sequence[str] = (), keep_constant: bool = False
) -> Vectors:
    """Build each category's vector of log sales per item over all weeks in its group, using 0 if missing or undefined."""
    vectors = build_aligned_vectors(
        sums.withColumn(FEATURE, demand_feature()),
        CATEGORY,
        FEATURE,
        groups,
        keep_constant,
    )
    return Vectors.of(vectors, CATEGORY, groups)


def build_category_tree(sums: DataFrame, groups: Sequence[str] = ()) -> WardTree:
    """Build the dendrogram of non-constant categories using Ward linkage on correlation distances."""
    return build_correlation_tree(build_category_vectors(sums, groups))


def learn_clusters(
    sums: DataFrame, n_clusters: int = N_CLUSTERS, groups: Sequence[str] = ()
) -> DataFrame:
    """Cluster categories by demand correlation and return a mapping from category to ``cluster_name``.

    Constant categories are excluded. If ``groups`` is given (e.g. the shop), each group is clustered independently.
    """
    clusters = cluster_by_correlation(build_category_vectors(sums, groups), n_clusters)
    return clusters.select(
        *groups, CATEGORY, cluster_label(F.col("cluster_no")).alias(CLUSTER)
    )


def evaluate_cuts(sums: DataFrame, cluster_counts: Sequence[int]) -> DataFrame:
    """Score the clustering for each value in ``cluster_counts`` that is less than the number of categories."""
    vectors = build_category_vectors(sums)
    tree = build_correlation_tree(vectors).stored()
    clusters = materialize(tree.cut(*cluster_counts))
    sizes = clusters.groupBy("n_clusters").agg(
        F.min("n_members").alias("min_size"), F.max("n_members").alias("max_size")
    )
    scores = (
        compute_silhouette_scores(vectors, clusters)
        .groupBy("n_clusters")
        .agg(F.avg("silhouette").alias("silhouette"))
    )
    metrics = sizes.join(tree.within_squares(*cluster_counts), "n_clusters").join(
        scores, "n_clusters"
    )
    return metrics.filter(F.col("n_clusters") < vectors.largest_group)


def compute_mapping_drift(
    static_mapping: DataFrame, learned_mapping: DataFrame
) -> DataFrame:
    """Compute the Jaccard similarity between static and learned clusters, over the categories in both mappings."""
    overlaps = (
        static_mapping.withColumnRenamed(CLUSTER, "static_cluster")
        .join(learned_mapping.withColumnRenamed(CLUSTER, "learned_cluster"), CATEGORY)
        .groupBy("static_cluster", "learned_cluster")
        .agg(F.count("*").alias("n_shared"))
    )
    n_shared = F.col("n_shared")
    static_window = Window.partitionBy("static_cluster")
    learned_window = Window.partitionBy("learned_cluster")
    return overlaps.withColumns(
        {
            "jaccard": n_shared
            / (
                F.sum(n_shared).over(static_window)
                + F.sum(n_shared).over(learned_window)
                - n_shared
            ),
            "is_best": F.row_number().over(
                static_window.orderBy(n_shared.desc(), "learned_cluster")
            )
            == 1,
        }
    )


def suggest_clusters(sums: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the categories missing from ``mapping``, with their sales and most correlated cluster."""
    sums = materialize(attach_clusters(sums, mapping, keep_unmapped=True))
    unmapped = sums.filter(F.col(CLUSTER).isNull())
    clusters = aggregate_weekly(
        sums.filter(F.col(CLUSTER).isNotNull()), [CLUSTER], SALES_AND_STOCK
    )

    def to_panel(df: DataFrame, key: str) -> DataFrame:
        return build_dense_panel(
            df.withColumn(FEATURE, demand_feature()),
            [key],
            FEATURE,
            observed_weeks(sums),
        )

    matches = find_best_pattern(
        to_panel(unmapped, CATEGORY),
        CATEGORY,
        to_panel(clusters, CLUSTER),
        CLUSTER,
        FEATURE,
    )
    sales = unmapped.groupBy(CATEGORY).agg(F.sum("qty_capped").alias("sales"))
    share = F.try_divide("sales", sums.agg(F.sum("qty_capped")).scalar())
    return sales.withColumn("sales_share", share).join(
        matches.select(CATEGORY, CLUSTER, "correlation"), CATEGORY
    )
