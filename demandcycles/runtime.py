"""SparkSession setup, the shared checkpoint directory, and query execution helpers."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 500_000

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and clustering iterations repeat the same plans; these two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on a caller-provided session."""
    builder = SparkSession.builder.appName("demandcycles").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Where none is named, a session on a single machine gets a temporary folder. A cluster is
    refused, because its executors would each write to a disk of their own.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="demandcycles-")
    if not checkpoint_dir or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchDir:
    """A temporary directory on shared storage for a job's large intermediate tables.

    It is deleted when the ``with`` block exits, so any DataFrame used afterwards must be materialized.
    Loops that join their own results also store them here: a checkpoint inherits its plan's size
    estimate, which every join multiplies, until Spark spends minutes just computing that estimate.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = new_shared_path(spark, purpose)

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, enabling column and partition pruning downstream."""
        path = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        Folder(self.spark, self.folder).remove(".")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a derived join input and add a broadcast hint if its JSON size is within ``max_bytes``.

    Spark overestimates the size of aggregation output and would shuffle the large side first.
    Inputs above the limit fall back to a shuffle join, where Spark splits skewed partitions.
    """
    rows = materialize(rows)
    size_bytes = (
        rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(rows) if size_bytes <= max_bytes else rows


def repartition_by_row_count(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, targeting at most ``ROWS_PER_TASK`` rows per partition. Smaller inputs are unchanged.

    Spark sizes tasks by compressed bytes, but a few bytes on disk can expand to a hundred in a hash table
    or sort. Aggregations and windows whose keys include ``keys`` reuse this partitioning without another
    shuffle. This suits small groups, where partial aggregation would barely reduce the data.
    This triggers a count, so pass a scan or a materialized DataFrame.
    """
    n_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    if n_partitions <= 1:
        return rows
    return rows.repartition(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers within the block, so each task keeps one file open per table partition.

    By default a task first sorts all its rows by partition. Here it only sorts the rows remaining once
    ``OPEN_FILES`` files are open. An explicit session setting takes precedence. Results are unaffected.
    """
    return _temporary_conf_default(spark, OPEN_FILES_SETTING, OPEN_FILES)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of DataFrames built within the block as soon as their action completes.

    By default the files remain until the driver runs garbage collection, so they accumulate in loops.
    This suits single-use DataFrames. An explicit session setting takes precedence. Results are unaffected.
    """
    return _temporary_conf_default(spark, SHUFFLE_CLEANUP_SETTING, True)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. All steps finish before any error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
