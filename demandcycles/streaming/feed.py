"""A streaming file source backed by a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from demandcycles.runtime import materialize
from demandcycles.sources.extracts import LINE_SCHEMA
from demandcycles.sources.files import Folder
from demandcycles.sources.folder_table import FolderTable, LoadId

# State that is never evicted outgrows the heap; these session settings keep it in RocksDB instead.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchFunction = Callable[[DataFrame, LoadId], None]


@dataclass(frozen=True)
class Feed:
    """The landing directory (``inbox``) and checkpoint location (``progress``) of one streaming job.

    The checkpoint and the target tables must stay in sync: to start from scratch, use new locations for both.
    Without a trigger ``interval`` such as ``"10 minutes"``, the job processes the available files and stops.
    """

    spark: SparkSession
    inbox: str
    progress: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3

    def rows(self, schema: StructType) -> DataFrame:
        """Stream the Parquet files in the landing directory with the given schema."""
        return self._reader().schema(schema).parquet(self.inbox)

    def lines(self, line_sep: str | None = None) -> DataFrame:
        """Stream the text files in the landing directory, one row per line."""
        return self._reader().schema(LINE_SCHEMA).text(self.inbox, lineSep=line_sep)

    def start(
        self,
        stream_df: DataFrame,
        name: str,
        output_mode: str,
        process_batch: BatchFunction,
        tables: Sequence[FolderTable] = (),
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``stream_df`` to ``process_batch``, which writes to ``tables``.

        Aggregation batches are materialised first. This commits the stream's state exactly once,
        whether ``process_batch`` reads the batch several times or not at all. Update-mode state grows with
        the number of keys, so it is kept in RocksDB unless the session configures another state store.
        """
        loaded_tables = [table for table in tables if table.has_applied(LoadId(name))]
        if loaded_tables and not Folder(self.spark, self.progress).exists("offsets"):
            raise RuntimeError(
                f"{loaded_tables[0]} holds batches of {name}, but {self.progress} has no record of them"
            )

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(
                batch_df if output_mode == "append" else materialize(batch_df),
                LoadId(name, batch_id),
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.progress
        )
        with _temporary_conf_defaults(
            self.spark, LARGE_STATE_SETTINGS if output_mode == "update" else {}
        ):
            return writer.trigger(**trigger).foreachBatch(handle_batch).start()

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, recursiveFileLookup=True
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to unset session config keys; a query started meanwhile keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
