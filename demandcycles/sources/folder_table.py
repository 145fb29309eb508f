"""A versioned Parquet table for merges and streams, which must apply each load exactly once.

Plain Parquet cannot atomically change rows and record the change. Here each load is written to a new
subfolder and then committed by a small version file that lists the active subfolders::

    table_load=v7-5f0c.../week_year=2020/part-....parquet
    _versions/0000000007.json

A job that fails before committing its version file leaves the table unchanged. The same file records
which loads have been applied, so retries are idempotent. Concurrent writers are not supported.

The folder also holds superseded loads, so read it through :meth:`FolderTable.read` only. Results that are
fully overwritten belong in a :class:`~demandcycles.sources.catalog_table.CatalogTable`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcycles.columns import WEEK
from demandcycles.runtime import new_shared_path, concurrent_partition_writes
from demandcycles.sources.files import Folder
from demandcycles.sources.storage_types import column_named, quote_identifier
from demandcycles.sources.table import conform_to_schema

# Number of recent versions whose data is retained so that in-flight reads can finish.
RETAINED_VERSIONS = 10

# Load folders use Hive-style partition names so that Spark reads several of them as one table.
_LOAD_PREFIX = "table_load="


class Split(NamedTuple):
    """A partition column name and the SQL expression that computes its date or integer values.

    Set ``gather`` if there are many partitions. Each load is then rebalanced by the partition column,
    with skewed partitions split, so that not every task writes a file to every partition.
    """

    name: str
    expression: str
    gather: bool = False


BY_YEAR = Split("week_year", f"year({WEEK})")
BY_WEEK = Split(WEEK, WEEK, gather=True)


def partition_by_hash(column: str, num_buckets: int) -> Split:
    """Return a spec of evenly sized hash buckets, for tables updated by key rather than by date."""
    return Split(
        "key_bucket",
        f"pmod(xxhash64({quote_identifier(column)}), {num_buckets})",
        gather=True,
    )


class LoadId(NamedTuple):
    """A load's idempotency key. Numbers must increase within each ``name``, like a stream's batch IDs."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    schema: dict
    split: list | None
    number: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)


class FolderTable:
    """A versioned table at ``path``. ``partition_spec`` applies on creation; an existing table uses its stored spec."""

    def __init__(
        self, spark: SparkSession, path: str, partition_spec: Split | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._split = partition_spec
        self._folder = Folder(spark, self.path)
        self._version: _Version | None = None
        self._own_loads: dict[str, int] = {}

    @classmethod
    def fresh(
        cls, spark: SparkSession, name: str, partition_spec: Split | None = None
    ) -> FolderTable:
        """Return a table at an unused path inside the cluster's shared folder."""
        return cls(spark, new_shared_path(spark, name), partition_spec)

    def __repr__(self) -> str:
        return f"FolderTable({self.path!r})"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._latest() is not None

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._blank(schema))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        version = self._existing()
        schema = StructType.fromJson(version.schema)
        folders = [
            name
            for name in version.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).select(
            *map(column_named, schema.names)
        )

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        version = self._latest()
        return (
            {_parse_partition_value(name) for name in version.folders}
            if version
            else set()
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``. An unpartitioned table counts as one partition."""
        partition_spec = self._existing().split
        if partition_spec is None:
            return {""}
        values_df = rows.select(_partition_value(Split(*partition_spec))).distinct()
        return {row[0] for row in values_df.collect()}

    def has_applied(self, load: LoadId) -> bool:
        """Return whether ``load`` has already been committed."""
        version = self._latest()
        return version is not None and version.loads.get(load.name, -1) >= load.number

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``rows`` and record ``load``."""
        base_version = self._latest() or self._blank(rows.schema)
        retained = [
            name
            for name in base_version.folders
            if partitions is not None and _parse_partition_value(name) not in partitions
        ]
        written = self._write(
            conform_to_schema(
                rows, StructType.fromJson(base_version.schema), self.path
            ),
            base_version,
        )
        loads = (
            {**base_version.loads, load.name: load.number}
            if load
            else base_version.loads
        )
        self._publish(replace(base_version, folders=retained + written, loads=loads))

    def append(self, rows: DataFrame, load: LoadId) -> None:
        """Append ``rows`` unless ``load`` has already been applied."""
        if not self.has_applied(load):
            self.replace(rows, partitions=(), load=load)

    def superseded_folders(self) -> list[str]:
        """List the load folders that the current version does not reference, for a retention job to delete."""
        active_folders = {name.split("/")[0] for name in self._existing().folders}
        load_folders = [
            name for name in self._folder.names() if name.startswith(_LOAD_PREFIX)
        ]
        return [
            f"{self.path}/{name}" for name in load_folders if name not in active_folders
        ]

    def _write(self, rows: DataFrame, base_version: _Version) -> list[str]:
        name = f"{_LOAD_PREFIX}v{base_version.number + 1}-{uuid.uuid4().hex[:12]}"
        self._own_loads[name] = base_version.number
        if base_version.split is None:
            rows.write.parquet(f"{self.path}/{name}")
            return [name]
        spec = Split(*base_version.split)
        output_df = rows.withColumn(spec.name, _partition_value(spec))
        if spec.gather:
            output_df.hint("rebalance", spec.name).write.partitionBy(spec.name).parquet(
                f"{self.path}/{name}"
            )
        else:
            with concurrent_partition_writes(rows.sparkSession):
                output_df.write.partitionBy(spec.name).parquet(f"{self.path}/{name}")
        return [
            f"{name}/{subfolder}"
            for subfolder in self._folder.names(name)
            if subfolder.startswith(f"{spec.name}=")
        ]

    def _publish(self, pending_version: _Version) -> None:
        version = replace(pending_version, number=pending_version.number + 1)
        self._folder.publish_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._version = version
        self._clear_own_loads(version)

    def _clear_own_loads(self, version: _Version) -> None:
        """Delete load folders written by this instance that no retained version references."""
        active_folders = {name.split("/")[0] for name in version.folders}
        for name, last_used in list(self._own_loads.items()):
            if name in active_folders:
                self._own_loads[name] = version.number
            elif version.number - last_used >= RETAINED_VERSIONS:
                self._folder.remove(name)
                del self._own_loads[name]

    def _blank(self, schema: StructType) -> _Version:
        return _Version(
            schema.toNullable().jsonValue(), list(self._split) if self._split else None
        )

    def _latest(self) -> _Version | None:
        if self._version is None or self._folder.exists(
            _version_file_path(self._version.number + 1)
        ):
            if files := [
                name
                for name in self._folder.names("_versions")
                if name.endswith(".json")
            ]:
                self._version = _Version(
                    **json.loads(self._folder.read_text(f"_versions/{files[-1]}"))
                )
        return self._version

    def _existing(self) -> _Version:
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version


def _version_file_path(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _partition_value(partition_spec: Split) -> Column:
    return F.coalesce(
        F.expr(partition_spec.expression).cast("string"),
        F.lit("__HIVE_DEFAULT_PARTITION__"),
    )


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]
