"""Queries for category keys, manually maintained lookup tables and weekly demand panels by category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import (
    CATEGORY,
    CLUSTER,
    CATEGORY_LEVEL_COLUMNS,
    MEASURE_COLUMNS,
    SALES_AND_STOCK,
    SHOP,
    SKU,
    WEEK,
)
from demandcycles.functions import names
from demandcycles.functions.measures import demand_feature, sales_per_item
from demandcycles.operators import categories, panel
from demandcycles.plans.clusters import FEATURE
from demandcycles.plans.demand import CLUSTERING_SINCE, category_sums
from demandcycles.plans.ingest import select_demand_figures
from demandcycles.plans.snapshot import Snapshot
from demandcycles.queries import RUN_DATE
from demandcycles.runtime import materialize
from demandcycles.sources.catalog_table import CatalogTable
from demandcycles.sources.warehouse import Warehouse

# Categories whose key contains this substring are stocked for only a few weeks a year.
SPARSE_MARKER = "Advent"


def category_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct category level pair with its raw key and row count; different pairs may share a key."""
    pairs = (
        Warehouse(spark, sf_dir)
        .weekly_demand.groupBy(*CATEGORY_LEVEL_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    return pairs.select(
        *CATEGORY_LEVEL_COLUMNS,
        names.category_key(*CATEGORY_LEVEL_COLUMNS).alias("plain_key"),
        "n_rows",
    )


def normalize_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all demand rows, regardless of week, with the category key derived from their levels and the recode rules."""
    warehouse = Warehouse(spark, sf_dir)
    demand = categories.normalize_categories(
        select_demand_figures(warehouse.weekly_demand), warehouse.recode_rules
    )
    return demand.select(
        SHOP, WEEK, *CATEGORY_LEVEL_COLUMNS, CATEGORY, *MEASURE_COLUMNS
    )


def recode_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each catalog SKU with its raw category key and recoded category."""
    warehouse = Warehouse(spark, sf_dir)
    plain_key = names.category_key(*CATEGORY_LEVEL_COLUMNS)
    skus = warehouse.sku_catalog.select(
        SKU, plain_key.alias("plain_key"), plain_key.alias(CATEGORY)
    )
    return categories.recode_by_rules(skus, warehouse.recode_rules)


def recode_rule_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each rule's matches across all demand rows, and how many are not overridden by a higher-priority rule."""
    warehouse = Warehouse(spark, sf_dir)
    return categories.audit_rules(warehouse.weekly_demand, warehouse.recode_rules)


def static_category_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each observed, mapped category with its static cluster, first and last week, and row count."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    demand = snapshot.finished_demand().withColumn("n_rows", F.lit(1))
    weekly_counts = category_sums(demand, snapshot.recode_rules, measures=["n_rows"])
    return (
        categories.attach_clusters(weekly_counts, snapshot.cluster_map)
        .groupBy(CATEGORY, CLUSTER)
        .agg(
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def static_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the static cluster of each SKU whose category is in the lookup table."""
    warehouse = Warehouse(spark, sf_dir)
    skus = categories.normalize_categories(
        warehouse.sku_catalog, warehouse.recode_rules
    )
    return categories.attach_clusters(skus, warehouse.cluster_map).select(
        SKU, CATEGORY, CLUSTER
    )


def attach_clusters(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return mapped demand rows with their static cluster, for drilling down from a cluster curve."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    demand = categories.normalize_categories(
        select_demand_figures(snapshot.finished_demand()), snapshot.recode_rules
    )
    return categories.attach_clusters(demand, snapshot.cluster_map).select(
        CLUSTER, CATEGORY, SHOP, WEEK, *MEASURE_COLUMNS
    )


def distinct_keys(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the distinct categories reported by each shop, with their cluster (null if unmapped)."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    pairs = snapshot.finished_demand().select(SHOP, *CATEGORY_LEVEL_COLUMNS).distinct()
    shop_categories = (
        categories.normalize_categories(pairs, snapshot.recode_rules)
        .select(SHOP, CATEGORY)
        .distinct()
    )
    return categories.attach_clusters(
        shop_categories, snapshot.cluster_map, keep_unmapped=True
    ).select(SHOP, CATEGORY, CLUSTER)


def keys_matching(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the first week, last week and week count per shop, Advent category and year."""
    sparse = Snapshot(spark, sf_dir, run_date).category_sums(SHOP).filter(_is_sparse())
    seasons = sparse.groupBy(SHOP, CATEGORY, F.year(WEEK).alias("week_year"))
    return seasons.agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.count("*").alias("n_weeks"),
    )


def week_key_grid(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a planning grid by cross joining each shop's Advent categories with all weeks observed chain-wide."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    demand = categories.normalize_categories(
        snapshot.finished_demand(), snapshot.recode_rules
    )
    return panel.build_week_key_grid(
        demand.filter(_is_sparse()), [SHOP, CATEGORY], panel.observed_weeks(demand)
    )


def pad_sparse_keys(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Zero-pad the sales series of SKUs in Advent categories to cover every week in the SKU feed."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    sales = materialize(
        snapshot.sku_sales().join(
            snapshot.sku_categories().filter(_is_sparse()), SKU, "left_semi"
        )
    )
    return panel.pad_series(
        sales, [SKU], ["qty"], calendar=panel.observed_weeks(snapshot.sku_sales())
    )


def merge_padded(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return sales and stock per shop, category and week, with Advent categories zero-padded."""
    sums = materialize(Snapshot(spark, sf_dir, run_date).category_sums(SHOP))
    return panel.pad_series(sums, [SHOP, CATEGORY], SALES_AND_STOCK, only=_is_sparse())


def pad_sparse_categories(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return chain-wide sums per category and week, with Advent categories zero-padded to all observed weeks."""
    sums = materialize(
        Snapshot(spark, sf_dir, run_date).category_sums(measures=MEASURE_COLUMNS)
    )
    return panel.pad_series(sums, [CATEGORY], MEASURE_COLUMNS, only=_is_sparse())


def category_feature_panel(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the dense panel used for clustering: log sales per item and its z-score, by category and week."""
    features = _build_category_features(Snapshot(spark, sf_dir, run_date))
    dense = panel.build_dense_panel(
        features, [CATEGORY], FEATURE, panel.observed_weeks(features)
    )
    return dense.withColumn("z_score", panel.z_score([CATEGORY], FEATURE))


def category_week_matrix(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Write log sales per item pivoted by category, plus a column legend; return weekly ``cells`` arrays in key order."""
    matrix_table = CatalogTable.fresh(spark, "category_matrix")
    legend_table = CatalogTable.fresh(spark, "category_matrix_legend")
    wide, legend = panel.pivot_panel(
        _build_category_features(Snapshot(spark, sf_dir, run_date)), CATEGORY, FEATURE
    )
    legend_table.replace(legend)
    matrix_table.replace(wide)
    stored = matrix_table.read()
    return stored.select(
        WEEK, F.array(*stored.drop(WEEK).columns).cast("array<double>").alias("cells")
    )


def pivot_panel(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Pivot weekly sales per item by static cluster for spreadsheet export; undefined values are 0."""
    ratios = materialize(
        Snapshot(spark, sf_dir, run_date)
        .cluster_sums()
        .withColumn("sales_norm", sales_per_item())
    )
    wide, legend = panel.pivot_panel(ratios, CLUSTER, "sales_norm")
    return wide.toDF(WEEK, *[row[CLUSTER] for row in legend.collect()])


def _is_sparse() -> Column:
    return F.col(CATEGORY).contains(SPARSE_MARKER)


def _build_category_features(snapshot: Snapshot) -> DataFrame:
    sums = snapshot.category_sums(since=CLUSTERING_SINCE)
    return materialize(sums.select(CATEGORY, WEEK, demand_feature().alias(FEATURE)))
