"""Aggregate weekly demand by shop, category and cluster as input for curve fitting and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from demandcycles.columns import (
    CATEGORY,
    CLUSTER,
    CATEGORY_LEVEL_COLUMNS,
    SALES_AND_STOCK,
    SHOP,
)
from demandcycles.operators.categories import attach_clusters, normalize_categories
from demandcycles.operators.series import filter_completed_weeks, aggregate_weekly

# Default history start dates for fitting cluster curves and for clustering.
CURVES_SINCE = date(2016, 1, 1)
CLUSTERING_SINCE = date(2018, 1, 1)


def shop_sums(demand: DataFrame, run_date: date) -> DataFrame:
    """Sum sales and stock by shop and completed week."""
    return aggregate_weekly(
        filter_completed_weeks(demand, run_date), [SHOP], SALES_AND_STOCK
    )


def category_sums(
    demand: DataFrame,
    rules: DataFrame,
    keys: Sequence[str] = (),
    measures: Sequence[str] = SALES_AND_STOCK,
) -> DataFrame:
    """Sum ``measures`` by ``keys``, normalised category and week."""
    return aggregate_weekly(
        _categorize_demand(demand, rules, keys, measures), [*keys, CATEGORY], measures
    )


def cluster_sums(
    demand: DataFrame,
    rules: DataFrame,
    mapping: DataFrame,
    keys: Sequence[str] = (),
    measures: Sequence[str] = SALES_AND_STOCK,
) -> DataFrame:
    """Sum ``measures`` by ``keys``, cluster and week, excluding categories missing from ``mapping``."""
    clustered = attach_clusters(
        _categorize_demand(demand, rules, keys, measures), mapping
    )
    return aggregate_weekly(clustered, [*keys, CLUSTER], measures)


def _categorize_demand(
    demand: DataFrame, rules: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    # Chain-wide aggregates do not grow with the input size, so aggregate first and normalise only the grouping keys.
    return normalize_categories(
        demand if keys else aggregate_weekly(demand, CATEGORY_LEVEL_COLUMNS, measures),
        rules,
    )
