"""An output table in the session catalog that plain Spark can read by name or by path."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcycles.runtime import (
    materialize,
    new_shared_path,
    concurrent_partition_writes,
)
from demandcycles.sources.files import Folder
from demandcycles.sources.storage_types import column_definition, quote_identifier
from demandcycles.sources.table import conform_to_schema


@dataclass(frozen=True)
class CatalogTable:
    """A handle to the catalog table ``name``. Whether overwrites are atomic depends on the table format.

    The format, ``partition_by`` and ``location`` apply when the table is created.
    """

    spark: SparkSession
    name: str
    table_format: str = "parquet"
    partition_by: str | None = None
    location: str | None = None

    @classmethod
    def fresh(
        cls, spark: SparkSession, prefix: str, partition_by: str | None = None
    ) -> CatalogTable:
        """Return a table handle with a unique name and a new location under the shared directory."""
        path = new_shared_path(spark, prefix)
        return cls(
            spark,
            path.rpartition("/")[2].replace("-", "_"),
            partition_by=partition_by,
            location=path,
        )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table unless it already exists. Creation fails if the location is not empty."""
        if self.exists():
            return
        if self.location and Folder(self.spark, self.location).names():
            raise FileExistsError(
                f"{self.location} is in use, so {self.name} cannot be created there"
            )
        columns = ", ".join(map(column_definition, schema))
        statement = (
            f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING {self.table_format}"
        )
        if self.partition_by:
            statement += f" OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({quote_identifier(self.partition_by)})"
        if self.location:
            statement += " LOCATION :location"
        self.spark.sql(statement, args={"name": self.name, "location": self.location})

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. If it already exists, ``rows`` is materialized before the old data is deleted."""
        is_new = not self.exists()
        self.create_if_absent(rows.schema)
        output_df = conform_to_schema(rows, self.read().schema, self.name)
        output_df = output_df if is_new else materialize(output_df)
        with concurrent_partition_writes(rows.sparkSession):
            output_df.write.insertInto(self.name, overwrite=True)
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)

    def replace_partitions(
        self, rows: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the given partitions one at a time with their matching ``rows``, leaving the others unchanged."""
        self.create_if_absent(rows.schema)
        output_df = materialize(conform_to_schema(rows, self.read().schema, self.name))
        column = quote_identifier(self.partition_by)
        statement = f"INSERT OVERWRITE TABLE IDENTIFIER(:name) PARTITION ({column} = :value) SELECT * FROM {{part}}"
        for value in partition_values:
            partition_df = output_df.filter(F.col(column) == value).drop(
                self.partition_by
            )
            self.spark.sql(
                statement,
                args={"name": self.name, "value": str(value)},
                part=partition_df,
            )

    def partitions(self) -> set[str]:
        """Return the values of all written partitions, including empty ones, as encoded in their directory names."""
        if not self.exists():
            return set()
        partition_rows = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": self.name}
        ).collect()
        return {spec.partition("=")[2] for (spec,) in partition_rows}

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self.spark.table(self.name)
