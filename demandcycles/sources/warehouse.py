"""Read the input tables from a folder with one ``NAME.parquet`` dataset per table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcycles.sources import schemas


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from Parquet and cast them to their declared types.

    The files' own schema is read and validated, since Spark would otherwise read a missing column as nulls.
    """
    return schemas.cast_to_declared_types(
        spark.read.parquet(path), schema, path
    ).select(*schema.names)


@dataclass(frozen=True)
class Warehouse:
    """The input tables in ``folder``. File listing and schema validation happen on first access to each table."""

    spark: SparkSession
    folder: str

    @cached_property
    def weekly_demand(self) -> DataFrame:
        """Sales and stock per shop, week and category; rows with the same key are additive."""
        return self._read("weekly_demand", schemas.WEEKLY_DEMAND)

    @cached_property
    def demand_restatements(self) -> DataFrame:
        """Corrections that each replace or withdraw one weekly demand record."""
        return self._read("demand_restatements", schemas.DEMAND_RESTATEMENTS)

    @cached_property
    def demand_extract(self) -> DataFrame:
        """Archived raw lines from the franchise shops' export files."""
        return self._read("demand_extract", schemas.DEMAND_EXTRACT)

    @cached_property
    def sku_weeks(self) -> DataFrame:
        """Chain-wide weekly sales per SKU."""
        return self._read("sku_weeks", schemas.SKU_WEEKS)

    @cached_property
    def sku_catalog(self) -> DataFrame:
        """Category levels and weekly quantity cap, one row per SKU."""
        return self._read("sku_catalog", schemas.SKU_CATALOG)

    @cached_property
    def recode_rules(self) -> DataFrame:
        """Manually maintained overrides of the category key."""
        return self._read("recode_rules", schemas.RECODE_RULES)

    @cached_property
    def cluster_map(self) -> DataFrame:
        """Manually maintained lookup from category key to seasonal cluster."""
        return self._read("cluster_map", schemas.CLUSTER_MAP)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{name}.parquet", schema)
