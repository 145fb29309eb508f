"""Approximate nearest-neighbour search for datasets too large for an all-pairs comparison.

Series are clustered into k-means cells, and each is compared only with the members of its nearest
cells (an inverted file index; Jégou, Douze and Schmid 2011). The number of cells to probe depends
on the data, so it is calibrated with an exact search on a few hundred sampled series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.operators.arrays import (
    Columns,
    get_column_ddl,
    map_groups,
    to_list_array,
    to_matrix,
)
from demandcycles.operators.kmeans import (
    compute_centroid_distances,
    run_kmeans_iteration,
    find_nearest_centroid,
)
from demandcycles.operators.similarity import (
    find_top_neighbors,
    neighbor_schema,
    rank_neighbors,
    center_and_normalize_rows,
)
from demandcycles.operators.tiles import (
    Vectors,
    restore_duplicates,
    split_duplicates,
    repartition_by_tile,
    iter_row_slices,
)
from demandcycles.runtime import materialize

# Limits the size of the centroid broadcast: 44 MB for series of 167 weeks.
MAX_CELLS = 32_768

_TRAINING_ITERATIONS = 3
_N_CALIBRATION_QUERIES = 512
_CALIBRATION_DEPTH = 8
_TILE_KEY = ("cell", "tile")


def approx_top_correlated(
    vectors: Vectors,
    places: int = 5,
    tolerance: float = 0.02,
    recall: float = 0.96,
    cell_size: int = 700,
) -> DataFrame:
    """Return the approximate top ``places`` neighbours of each non-constant series, with exact ``correlation``.

    Enough cells are probed that, on the calibration sample, a fraction ``recall`` of the results are
    within ``tolerance`` of the exact result at the same rank. If there are fewer than ``places`` other
    series, all of them are returned.
    """
    if vectors.groups:
        raise ValueError(
            "the approximate search runs over all series; use top_correlated within groups"
        )
    key = vectors.key
    if vectors.largest_group < 2:
        return rank_neighbors(
            vectors.rows.sparkSession.createDataFrame(
                [], ", ".join(neighbor_schema(vectors))
            ),
            [key],
            places,
        )

    deduplicated, duplicates = split_duplicates(vectors, keep=places + 1)
    normalized_df = materialize(
        deduplicated.rows.select(
            key,
            F.arrow_udf(_normalize_vectors, "array<double>")("values").alias("values"),
        )
    )
    n_series = deduplicated.largest_group
    n_cells = math.ceil(
        min(
            max(n_series / cell_size, math.sqrt(n_series) / 2),
            4 * math.sqrt(n_series),
            MAX_CELLS,
        )
    )
    centroids, sizes = _train_cells(normalized_df, key, n_cells)
    n_probes = _estimate_n_probes(
        normalized_df, key, centroids, places, tolerance, recall
    )
    probes_df = materialize(
        _with_probes(normalized_df, key, centroids, sizes, n_probes, places)
    )
    tiles_df = repartition_by_tile(
        _build_cell_tiles(probes_df, key, vectors.block_size), _TILE_KEY, len(centroids)
    )
    candidates_df = map_groups(
        tiles_df,
        _TILE_KEY,
        lambda tile: _search_tile(tile, key, places),
        neighbor_schema(vectors),
    )
    return restore_duplicates(
        rank_neighbors(candidates_df.drop(*_TILE_KEY), [key], places), duplicates, key
    )


def _normalize_vectors(values: pa.Array) -> pa.Array:
    return to_list_array(center_and_normalize_rows(values))


def _sample_by_hash(df: DataFrame, key: str, sample_size: int, seed: int) -> pa.Table:
    """Sample up to ``sample_size`` series, hashing the key to keep the sample deterministic."""
    key_hash = F.xxhash64(F.lit(seed), key)
    sampled_keys_df = (
        df.groupBy(F.pmod(key_hash, F.lit(sample_size)))
        .agg(F.min_by(key, key_hash).alias(key))
        .select(key)
    )
    return df.join(F.broadcast(sampled_keys_df), key).toArrow().sort_by(key)


def _train_cells(
    normalized_df: DataFrame, key: str, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids and sizes of the non-empty cells."""
    centroids = to_matrix(
        _sample_by_hash(normalized_df, key, n_cells, seed=1)["values"]
    )
    for _ in range(_TRAINING_ITERATIONS):
        centroids = run_kmeans_iteration(normalized_df, centroids).means
        centroids = (
            centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-12)
        ).round(6)
    stats = run_kmeans_iteration(normalized_df, centroids)
    return centroids[stats.numbers], stats.sizes


def _estimate_n_probes(
    normalized_df: DataFrame,
    key: str,
    centroids: np.ndarray,
    places: int,
    tolerance: float,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using the exact neighbours of sampled queries."""
    queries = _sample_by_hash(normalized_df, key, _N_CALIBRATION_QUERIES, seed=2)
    cell_ranks = (
        compute_centroid_distances(to_matrix(queries["values"]), centroids)
        .argsort(axis=1, kind="stable")
        .argsort(axis=1)
    )
    centroids_bc = normalized_df.sparkSession.sparkContext.broadcast(centroids)
    n_candidates = _CALIBRATION_DEPTH * places

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.table(batch).sort_by(key)
            candidates = find_top_neighbors(queries, members, key, n_candidates)
            member_cells = find_nearest_centroid(
                to_matrix(members["values"]), centroids_bc.value
            )
            candidate_cells = member_cells[
                pc.index_in(candidates["neighbor_id"], members[key]).to_numpy()
            ]
            yield from pa.table({**candidates, "cell": candidate_cells}).to_batches()

    schema = ", ".join(
        [
            *get_column_ddl(normalized_df, key, neighbor_id=key),
            "correlation double, cell bigint",
        ]
    )
    neighbors = (
        rank_neighbors(
            normalized_df.mapInArrow(search_partition, schema), [key], n_candidates
        )
        .toArrow()
        .sort_by("place")
    )
    query_indices = pc.index_in(neighbors[key], queries[key]).to_numpy()
    all_correlations = neighbors["correlation"].to_numpy()
    all_probes = cell_ranks[query_indices, neighbors["cell"].to_numpy()] + 1

    # Rank k counts as recalled once the probed cells hold k neighbours within tolerance of its exact correlation.
    required_probes = []
    for query_idx in range(queries.num_rows):
        correlations, probes = (
            all_correlations[query_indices == query_idx],
            all_probes[query_indices == query_idx],
        )
        required_probes += [
            np.sort(probes[correlations >= exact - tolerance])[rank]
            for rank, exact in enumerate(correlations[:places])
        ]
    return int(np.quantile(required_probes, recall, method="higher"))


def _with_probes(
    normalized_df: DataFrame,
    key: str,
    centroids: np.ndarray,
    sizes: np.ndarray,
    n_probes: int,
    places: int,
) -> DataFrame:
    """Add a ``cells`` column listing the ``n_probes`` nearest cells in order of distance.

    More cells are included if needed to provide ``places`` neighbours.
    """
    index_bc = normalized_df.sparkSession.sparkContext.broadcast((centroids, sizes))
    max_probes = min(len(sizes), max(n_probes, places + 1))

    def assign_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_centroids, cell_sizes = index_bc.value
        for batch in batches:
            for row_slice in iter_row_slices(batch.num_rows):
                distances = compute_centroid_distances(
                    to_matrix(batch["values"][row_slice]), cell_centroids
                )
                nearest_cells = np.sort(
                    distances.argpartition(max_probes - 1, axis=1)[:, :max_probes],
                    axis=1,
                )
                order = np.take_along_axis(distances, nearest_cells, axis=1).argsort(
                    axis=1, kind="stable"
                )
                cells = np.take_along_axis(nearest_cells, order, axis=1)
                required_probes = (cell_sizes[cells].cumsum(axis=1) <= places).sum(
                    axis=1
                ) + 1
                yield batch[row_slice].append_column(
                    "cells",
                    to_list_array(cells, required_probes.clip(n_probes, max_probes)),
                )

    return normalized_df.mapInArrow(
        assign_probes,
        ", ".join(
            [*get_column_ddl(normalized_df, key, "values"), "cells array<bigint>"]
        ),
    )


def _build_cell_tiles(probes_df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Assign each cell's queries (``is_visitor``) and members to tiles, splitting large cells into blocks of both."""
    exploded_df = probes_df.select(
        key, "values", F.posexplode("cells").alias("nearness", "cell")
    )
    is_member = F.col("nearness") == 0
    block_counts_df = exploded_df.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias("visitor_blocks"),
        F.greatest(F.ceil(F.count_if(is_member) / block_size), F.lit(1)).alias(
            "member_blocks"
        ),
    )

    # Tile IDs are row-major. Replicate each query across one row of tiles, and each member also down one column.
    height = F.col("visitor_blocks")
    width = F.col("member_blocks")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64(key), height)
    column = F.pmod(F.xxhash64(key), width)
    query_tiles = F.sequence(row * width, row * width + width - 1)
    member_tiles = F.sequence(column, height * width - 1, width)
    return (
        exploded_df.join(F.broadcast(block_counts_df), "cell")
        .withColumn(
            "tile",
            F.explode(
                F.when(is_member, F.array_union(query_tiles, member_tiles)).otherwise(
                    query_tiles
                )
            ),
        )
        .withColumns(
            {
                "is_visitor": F.floor(tile / width) == row,
                "is_member": is_member & (tile % width == column),
            }
        )
        .select(*_TILE_KEY, key, "values", "is_visitor", "is_member")
    )


def _search_tile(tile: pa.Table, key: str, places: int) -> Columns:
    queries = tile.filter(tile["is_visitor"])
    members = tile.filter(tile["is_member"]).sort_by(key)
    if not (queries.num_rows and members.num_rows):
        return {
            key: tile[key][:0],
            "neighbor_id": tile[key][:0],
            "correlation": np.empty(0),
        }
    return find_top_neighbors(queries, members, key, places)
