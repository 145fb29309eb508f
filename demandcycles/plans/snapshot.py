"""A view of the warehouse as of a run date, with the base aggregates that most jobs use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from demandcycles.columns import SALES_AND_STOCK, SKU
from demandcycles.operators.series import (
    fill_week_gaps,
    filter_completed_weeks,
    pack_series,
)
from demandcycles.plans import demand, skus
from demandcycles.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Snapshot(Warehouse):
    """The tables in ``folder`` as of ``run_date``. Methods use only rows dated on the Monday of a completed week."""

    run_date: date

    def finished_demand(self, since: date | None = None) -> DataFrame:
        """Return the demand rows dated on the Monday of a completed week."""
        return filter_completed_weeks(self.weekly_demand, self.run_date, since)

    def shop_sums(self) -> DataFrame:
        """Sum sales and stock per shop and week."""
        return demand.shop_sums(self.weekly_demand, self.run_date)

    def category_sums(
        self,
        *keys: str,
        since: date | None = None,
        measures: Sequence[str] = SALES_AND_STOCK,
    ) -> DataFrame:
        """Sum ``measures`` by ``keys``, recoded category and week."""
        return demand.category_sums(
            self.finished_demand(since), self.recode_rules, keys, measures
        )

    def cluster_sums(
        self,
        *keys: str,
        since: date | None = None,
        measures: Sequence[str] = SALES_AND_STOCK,
    ) -> DataFrame:
        """Sum ``measures`` by ``keys``, static (manually maintained) cluster and week."""
        return demand.cluster_sums(
            self.finished_demand(since),
            self.recode_rules,
            self.cluster_map,
            keys,
            measures,
        )

    def sku_sales(self, since: date | None = None) -> DataFrame:
        """Sum ``qty`` per SKU and week, without filling gaps."""
        return skus.sku_sales(self.sku_weeks, self.run_date, since)

    def sku_series(self) -> DataFrame:
        """Return each SKU's weekly ``qty`` from its first to its last observed week, filling gaps with 0."""
        return fill_week_gaps(self.sku_sales(), [SKU], ["qty"])

    def packed_sku_series(self) -> DataFrame:
        """Return the series from :meth:`sku_series` as one array per SKU."""
        return pack_series(self.sku_sales(), [SKU], "qty")

    def sku_categories(self) -> DataFrame:
        """Return each catalog SKU with its recoded category."""
        return skus.sku_categories(self.sku_catalog, self.recode_rules)

    def sku_clusters(self) -> DataFrame:
        """Return each catalog SKU with its recoded category and cluster (null if unmapped)."""
        return skus.sku_clusters(self.sku_catalog, self.recode_rules, self.cluster_map)
