"""Deterministic k-means that is independent of row order and partitioning.

MLlib's k-means initialises by sampling each partition, so repartitioning the input changes the
clusters. This implementation initialises from a summary of all points: they are hashed into buckets
using a few fixed hyperplanes, and the bucket means are merged with Ward's method. Each iteration of
Lloyd's algorithm is one Spark job that returns a sum per cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.operators.arrays import get_column_ddl, to_list_array, to_matrix
from demandcycles.operators.components import union_roots
from demandcycles.operators.tiles import iter_row_slices
from demandcycles.operators.ward import agglomerate

# Centroid initialisation uses at most 2 ** _N_HYPERPLANES buckets.
_N_HYPERPLANES = 10


class ClusterStats(NamedTuple):
    """IDs, means and sizes of the non-empty clusters, and the number of reassigned points."""

    numbers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    n_moved: float


@dataclass(frozen=True)
class Clustering:
    """k-means result. ``members`` holds each key's ``cluster_no`` and ``distance`` to its centroid in ``means``."""

    members: DataFrame
    means: DataFrame


def kmeans(
    points: DataFrame,
    key: str,
    n_clusters: int,
    tolerance: float = 0.005,
    max_passes: int = 200,
) -> Clustering:
    """Cluster the vectors in ``values``, iterating until the fraction reassigned is at most ``tolerance``.

    No cluster is left empty if there are enough distinct points. ``points`` is scanned on every
    iteration, so pass a materialised DataFrame.
    """
    centroids = _init_centroids(points, n_clusters)
    stats = run_kmeans_iteration(points, centroids)
    for _ in range(max_passes):
        centroids = centroids[stats.numbers]
        means = stats.means
        if 0 < len(means) < n_clusters:
            farthest = (
                _assign_clusters(points, "values", means, means)
                .agg(F.max(F.struct("distance", "values")))
                .first()[0]
            )
            if farthest["distance"] > 1e-4:
                centroids = np.vstack([means, farthest["values"]])
                stats = run_kmeans_iteration(points, centroids)
                continue
        stats = run_kmeans_iteration(points, means, before=centroids)
        if stats.n_moved <= tolerance * stats.sizes.sum():
            table = pa.table(
                {
                    "cluster_no": np.arange(1, len(means) + 1, dtype=np.int32),
                    "values": to_list_array(means),
                }
            )
            return Clustering(
                _assign_clusters(points, key, centroids, means),
                points.sparkSession.createDataFrame(table),
            )
        centroids = means
    raise ArithmeticError(f"k-means did not settle in {max_passes} passes")


def run_kmeans_iteration(
    points: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None
) -> ClusterStats:
    """Assign each point to its nearest centroid and return the cluster statistics.

    Reassignments are counted against the previous centroids in ``before``, if given.
    """
    centroids_bc = points.sparkSession.sparkContext.broadcast((centroids, before))

    def assign_labels(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        current, previous = centroids_bc.value
        labels = find_nearest_centroid(matrix, current)
        return labels, (
            labels if previous is None else find_nearest_centroid(matrix, previous)
        )

    return _compute_cluster_stats(points, assign_labels)


def compute_centroid_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared point-to-centroid distances, up to a per-point constant.

    Results are rounded to remove floating-point noise.
    """
    return (
        np.einsum("ij,ij->i", centroids, centroids) - 2 * (matrix @ centroids.T)
    ).round(10)


def find_nearest_centroid(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return np.concatenate(
        [
            compute_centroid_distances(matrix[row_slice], centroids).argmin(axis=1)
            for row_slice in iter_row_slices(len(matrix))
        ]
    )


def _init_centroids(points: DataFrame, n_clusters: int) -> np.ndarray:
    def hash_to_buckets(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hyperplanes = np.random.RandomState(0).standard_normal(
            (matrix.shape[1], _N_HYPERPLANES)
        )
        bucket_ids = (matrix @ hyperplanes > 0) @ 2 ** np.arange(_N_HYPERPLANES)
        return bucket_ids, bucket_ids

    buckets = _compute_cluster_stats(points, hash_to_buckets)
    if len(buckets.sizes) <= n_clusters:
        return buckets.means
    merges = np.array(
        [merge[:2] for merge in agglomerate(buckets.means, buckets.sizes)]
    )
    roots = union_roots(
        np.arange(len(buckets.sizes)), *merges[: len(buckets.sizes) - n_clusters].T
    )
    return np.array(
        [
            np.average(buckets.means, axis=0, weights=buckets.sizes * (roots == root))
            for root in np.unique(roots)
        ]
    )


def _compute_cluster_stats(
    points: DataFrame,
    assign_labels: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> ClusterStats:
    """Aggregate points by cluster. ``assign_labels`` returns each point's current and previous label."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["values"])
            labels, prev_labels = assign_labels(matrix)
            order = np.argsort(labels, kind="stable")
            cluster_ids, offsets = np.unique(labels[order], return_index=True)
            sums = np.add.reduceat(
                np.column_stack([matrix, np.ones(len(matrix)), labels != prev_labels])[
                    order
                ],
                offsets,
            )
            yield pa.record_batch({"cell": cluster_ids, "sums": to_list_array(sums)})

    totals = (
        points.select("values")
        .mapInArrow(compute_partial_sums, "cell bigint, sums array<double>")
        .groupBy("cell")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
        .sort_by("cell")
    )
    sums = to_matrix(totals["sums"]) if totals.num_rows else np.empty((0, 2))
    return ClusterStats(
        totals["cell"].to_numpy(),
        sums[:, :-2] / sums[:, -2:-1],
        sums[:, -2],
        sums[:, -1].sum(),
    )


def _assign_clusters(
    points: DataFrame, passthrough_col: str, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["values"])
            labels = find_nearest_centroid(matrix, centroids)
            distance = np.linalg.norm(matrix - means[labels], axis=1)
            yield pa.record_batch(
                {
                    passthrough_col: batch[passthrough_col],
                    "cluster_no": labels.astype(np.int32) + 1,
                    "distance": distance,
                }
            )

    return points.mapInArrow(
        assign_partition,
        ", ".join(
            [
                *get_column_ddl(points, passthrough_col),
                "cluster_no int, distance double",
            ]
        ),
    )
