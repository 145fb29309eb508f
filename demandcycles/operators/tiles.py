"""Blocked all-pairs comparison within groups, without materializing the pairs.

Each group is hash-partitioned into blocks of bounded size. Each pair of blocks (a *tile*) is processed
by one task, which compares them by matrix multiplication and emits only a reduced result, such as top
neighbors, a spanning forest or partial sums. A skewed group holding a third of all rows is therefore
split into many equal-sized tasks, while a small group is a single tile.

Every vector is shuffled once. Blocks of large groups are written to shared storage, only their file
names are joined, and each task reads the blocks it compares. Searches with a known maximum distance
assign blocks by band instead of by hash, and prune tiles whose bands are too far apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.operators.arrays import (
    Columns,
    get_column_ddl,
    map_groups,
    with_group_columns,
)
from demandcycles.operators.ranking import top_n_per_group
from demandcycles.runtime import (
    ScratchDir,
    broadcast_if_small,
    materialize,
    get_parallelism,
)
from demandcycles.sources.files import Folder
from demandcycles.sources.task_files import read_block, write_block

BLOCK_SIZE = 4096

# Number of tile rows multiplied at a time, which bounds task memory.
_STRIPE_ROWS = 256

TileFunction = Callable[[pa.Table, pa.Table], Columns]


@dataclass(frozen=True)
class Vectors:
    """A materialized DataFrame of ``groups``, a ``key`` and a ``values`` array, plus the largest group's size.

    Within a group, keys must be unique and arrays must have equal length. Nulls are not allowed.
    """

    rows: DataFrame
    key: str
    groups: tuple[str, ...]
    largest_group: int
    block_size: int

    @property
    def most_blocks(self) -> int:
        """The number of blocks in the largest group."""
        return max(1, math.ceil(self.largest_group / self.block_size))

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        groups: Sequence[str] = (),
        block_size: int = BLOCK_SIZE,
    ) -> Vectors:
        """Materialize ``rows`` and compute the largest group size."""
        return cls(rows, key, tuple(groups), 0, block_size).holding(materialize(rows))

    def holding(self, rows: DataFrame) -> Vectors:
        """Return a copy backed by the already materialized ``rows``, recomputing the largest group size."""
        max_group_size = (
            rows.groupBy(*self.groups).count().agg(F.max("count")).first()[0] or 0
        )
        return replace(self, rows=rows, largest_group=max_group_size)


def split_duplicates(
    vectors: Vectors, keep: int = 1, compared: Column | str = "values"
) -> tuple[Vectors, DataFrame]:
    """Deduplicate vectors to avoid redundant comparisons, retaining the ``keep`` smallest keys per duplicate set.

    Also returns the removed keys, each mapped to the last retained key of its set as ``stand_in``.
    Only a 128-bit fingerprint of ``compared`` is shuffled to detect duplicates.
    """
    key = vectors.key
    dedup_keys = [*vectors.groups, "fingerprint"]
    fingerprint = F.struct(F.xxhash64(compared), F.xxhash64(F.lit(1), compared))
    fingerprints = materialize(
        vectors.rows.select(*vectors.groups, key, fingerprint.alias("fingerprint"))
    )
    representatives = top_n_per_group(fingerprints, dedup_keys, [key], keep).filter(
        F.col("place") == keep
    )
    duplicates = fingerprints.join(
        materialize(representatives.select(*dedup_keys, F.col(key).alias("stand_in"))),
        dedup_keys,
    )
    duplicates = materialize(
        duplicates.filter(F.col(key) > F.col("stand_in")).select(
            *vectors.groups, key, "stand_in"
        )
    )
    deduplicated = vectors.rows.join(duplicates, [*vectors.groups, key], "left_anti")
    return Vectors.of(deduplicated, key, vectors.groups, vectors.block_size), duplicates


def restore_duplicates(results: DataFrame, copies: DataFrame, key: str) -> DataFrame:
    """Add back the duplicates removed by :func:`split_duplicates`, each with the results of its ``stand_in``."""
    results = materialize(results)
    join_keys = [name for name in copies.columns if name != key]
    duplicate_results = copies.join(
        results.withColumnRenamed(key, "stand_in"), join_keys
    )
    return results.unionByName(duplicate_results.drop("stand_in"))


def map_tiles(
    vectors: Vectors,
    compare: TileFunction,
    schema: Sequence[str],
    both_ways: bool = True,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    reach: int | None = None,
) -> DataFrame:
    """Call ``compare(left, right)`` on every pair of blocks within each group, including self-pairs.

    Both tables are sorted by key and include ``block`` and ``n_blocks``; for a self-pair, ``left is right``.
    If ``both_ways`` is false, distinct blocks are compared in one order only. ``combine`` aggregates the tile
    results. All tiles of a left block run in one task, so this aggregation happens before a shuffle.

    If ``reach`` is set, every row must have a ``band`` from a bounded integer range, and two blocks are
    compared only if they contain bands that differ by at most ``reach``.
    """
    key = vectors.key
    groups = vectors.groups
    spark = vectors.rows.sparkSession
    blocked_df = (
        _assign_blocks_by_hash(vectors)
        if reach is None
        else _assign_blocks_by_band(vectors)
    )

    def compare_within_block(block: pa.Table) -> Columns:
        block = block.sort_by(key)
        return compare(block, block)

    small_group_results = map_groups(
        blocked_df.filter(F.col("n_blocks") == 1), groups, compare_within_block, schema
    )
    if vectors.most_blocks == 1:
        return combine(small_group_results)

    with ScratchDir(spark, "blocks") as scratch:
        block_dir = Folder(spark, scratch.folder).address

        def write_sorted_block(block: pa.Table) -> Columns:
            bands = block["band"].to_numpy()
            return {
                "file": [write_block(block_dir, block.sort_by(key))],
                "low": [bands.min()],
                "high": [bands.max()],
            }

        def compare_block_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_cached = lru_cache(maxsize=2)(partial(read_block, block_dir))
            for tile in (tile for batch in batches for tile in batch.to_pylist()):
                left = read_cached(tile["file"])
                yield from with_group_columns(
                    compare(left, read_cached(tile["other_file"])), left, groups
                ).to_batches()

        manifest_schema = [
            "file string",
            *get_column_ddl(blocked_df, low="band", high="band"),
        ]
        block_manifest = map_groups(
            blocked_df.filter(F.col("n_blocks") > 1),
            [*groups, "n_blocks", "block"],
            write_sorted_block,
            manifest_schema,
        )
        tiles = _paired_files(
            materialize(block_manifest), groups, both_ways, reach or 0
        )
        tiles = repartition_by_tile(tiles, ["file"], 4 * vectors.most_blocks)
        output_schema = ", ".join([*get_column_ddl(blocked_df, *groups), *schema])
        large_group_results = tiles.sortWithinPartitions("file").mapInArrow(
            compare_block_files, output_schema
        )
        return materialize(
            combine(small_group_results.unionByName(large_group_results))
        )


def repartition_by_tile(
    rows: DataFrame, tile_key: Sequence[str], n_tiles: int
) -> DataFrame:
    """Repartition to about one full tile per task. Spark sizes tasks by bytes and would put too many in each."""
    parallelism = get_parallelism(rows.sparkSession)
    return rows.repartition(min(max(n_tiles, parallelism), 8 * parallelism), *tile_key)


def iter_row_slices(n_rows: int) -> Iterator[slice]:
    """Iterate over consecutive slices covering the rows of a tile."""
    return (
        slice(start, start + _STRIPE_ROWS) for start in range(0, n_rows, _STRIPE_ROWS)
    )


def _paired_files(
    blocks: DataFrame, groups: Sequence[str], both_ways: bool, reach: int
) -> DataFrame:
    """Return ``file`` and ``other_file`` for each pair of blocks in a group with a band gap of at most ``reach``."""
    right_columns = [
        F.col(name).alias(f"other_{name}") for name in ("file", "low", "high")
    ]
    right_blocks = blocks.select(*groups, F.col("block").alias("other"), *right_columns)
    right_block_ids = F.sequence(
        F.lit(0) if both_ways else F.col("block"), F.col("n_blocks") - 1
    )
    tiles = blocks.withColumn("other", F.explode(right_block_ids)).join(
        right_blocks, [*groups, "other"]
    )
    band_gap = F.greatest(
        F.col("other_low") - F.col("high"), F.col("low") - F.col("other_high")
    )
    return tiles.filter(band_gap <= reach).select("file", "other_file")


def _assign_blocks_by_hash(vectors: Vectors) -> DataFrame:
    block_id = F.pmod(F.xxhash64(vectors.key), F.col("n_blocks")).cast("int")
    return _with_block_counts(vectors).withColumns(
        {"block": block_id, "band": F.lit(0)}
    )


def _assign_blocks_by_band(vectors: Vectors) -> DataFrame:
    """Range-partition each group by band into even blocks. Rows are hashed within a band, so large bands are split."""
    band_keys = [*vectors.groups, "band"]
    group_window = Window.partitionBy(*vectors.groups)
    band_size = F.col("n_band")
    group_size = F.col("n_group")
    band_stats = vectors.rows.groupBy(*band_keys).agg(F.count("*").alias("n_band"))
    band_stats = band_stats.withColumns(
        {
            "n_before": F.sum(band_size).over(group_window.orderBy("band")) - band_size,
            "n_group": F.sum(band_size).over(group_window),
        }
    )
    n_blocks = F.ceil(group_size / vectors.block_size).cast("int")
    position = F.col("n_before") + F.pmod(F.xxhash64(vectors.key), band_size)
    block_id = F.floor(position * n_blocks / group_size).cast("int")
    with_band_stats = vectors.rows.join(broadcast_if_small(band_stats), band_keys)
    return with_band_stats.select(
        *vectors.rows.columns, n_blocks.alias("n_blocks"), block_id.alias("block")
    )


def _with_block_counts(vectors: Vectors) -> DataFrame:
    df = vectors.rows
    groups = list(vectors.groups)
    block_size = vectors.block_size
    if not groups or vectors.most_blocks == 1:
        return df.withColumn("n_blocks", F.lit(vectors.most_blocks))
    block_counts = df.groupBy(*groups).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("n_blocks")
    )
    return df.join(
        broadcast_if_small(block_counts.filter(F.col("n_blocks") > 1)), groups, "left"
    ).fillna({"n_blocks": 1})
