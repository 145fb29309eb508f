"""Exact Ward hierarchical clustering (Ward 1963) for any number of groups of any size.

Ward linkage is reducible: merging two clusters never brings them closer to a third. All mutual nearest
neighbors can therefore be merged at once without changing the tree (Murtagh 1983). Large groups are
reduced by repeated passes, each a tiled search on Spark, until the remaining clusters fit in one task.
For the same reason, a cluster's nearest neighbor is cached and recomputed only after either of them merges.

A cluster's ID is its smallest member key. Merges of equal cost are ordered by cluster ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.functions.vectors import squared_distance
from demandcycles.operators.arrays import Columns, get_column_ddl, map_groups, to_matrix
from demandcycles.operators.components import connected_components, union_roots
from demandcycles.operators.ranking import running_total
from demandcycles.operators.similarity import (
    to_distance_vectors,
    pairwise_correlation_distances,
    center_and_normalize_rows,
)
from demandcycles.operators.tiles import (
    Vectors,
    map_tiles,
    split_duplicates,
    iter_row_slices,
)
from demandcycles.runtime import ScratchDir, broadcast_if_small, materialize

# Maximum number of clusters merged in a single task; their cost matrix takes 128 MB.
MAX_TASK_POINTS = 4096

# Round squared heights to this many decimals before comparing, so floating-point error never breaks a tie.
_DECIMALS = 9

_MERGE_COLUMNS = ("merged_into", "height", "n_members")
_CUT_COLUMNS = "n_clusters int, cluster_no int, n_members bigint"

_PointsTransform = Callable[[pa.ChunkedArray], np.ndarray]


@dataclass(frozen=True)
class WardTree:
    """The dendrograms of all groups, with one row in ``members`` per point.

    Each row records how the cluster with that point's key as its ID was ``merged_into`` a cluster with
    a smaller ID at ``step`` and ``height``, producing a cluster of ``n_members`` and leaving
    ``clusters_left`` in the group. The smallest key is the root and has ``clusters_left`` 0.
    """

    members: DataFrame
    key: str
    groups: tuple[str, ...]
    fits_one_task: bool

    def stored(self) -> WardTree:
        """Return a materialized copy of the tree for reuse across jobs."""
        return replace(self, members=materialize(self.members))

    def merges(self) -> DataFrame:
        """Return one row per merge, with the two cluster IDs as ``left_name`` < ``right_name``."""
        id_columns = [
            F.col("merged_into").alias("left_name"),
            F.col(self.key).alias("right_name"),
        ]
        merges = self.members.where(F.col("merged_into").isNotNull())
        return merges.select(*self.groups, "step", *id_columns, "height", "n_members")

    def cut(self, *n_clusters: int) -> DataFrame:
        """Cut the tree into at most ``n_clusters`` and return each point's ``cluster_no`` and ``n_members``.

        Returns one row per point per cut. Clusters are numbered from 1 in ID order.
        """
        if min(n_clusters) < 1:
            raise ValueError("a cut leaves at least one cluster")
        key, groups = self.key, self.groups
        if self.fits_one_task:
            return _cut_trees(
                self.members.withColumn("size", F.lit(1)), key, groups, n_clusters
            )

        # The cuts differ only at the top of the tree, so resolve the subtrees below it once.
        is_top = F.col("clusters_left") < max(n_clusters)
        parent = F.when(is_top, F.col(key)).otherwise(F.col("merged_into"))
        edges = self.members.select(
            *groups, F.col(key).alias("node"), parent.alias("other")
        )
        subtrees = materialize(
            connected_components(edges, groups).withColumnRenamed("component", key)
        )
        subtree_sizes = subtrees.groupBy(*groups, key).agg(F.count("*").alias("size"))
        subtree_labels = _cut_trees(
            self.members.where(is_top).join(subtree_sizes, [*groups, key]),
            key,
            groups,
            n_clusters,
        )
        return (
            subtrees.join(broadcast_if_small(subtree_labels), [*groups, key])
            .drop(key)
            .withColumnRenamed("node", key)
        )

    def within_squares(self, *n_clusters: int) -> DataFrame:
        """Compute the within-cluster sum of squares, ``within_ss``, for each cut.

        Each merge adds half its squared height to the sum, so the points do not need to be read again.
        """
        ss_increase = F.when(
            F.col("clusters_left") >= F.col("n_clusters"), F.col("height") ** 2 / 2
        ).otherwise(0.0)
        per_cut = self.members.withColumn(
            "n_clusters", F.explode(F.lit(list(n_clusters)))
        )
        return per_cut.groupBy(*self.groups, "n_clusters").agg(
            F.sum(ss_increase).alias("within_ss")
        )


def build_ward_tree(
    points: Vectors, max_task_points: int = MAX_TASK_POINTS
) -> WardTree:
    """Build each group's dendrogram using the Euclidean distance between the points' ``values``."""
    key, groups = points.key, points.groups
    if points.largest_group <= max_task_points:
        return WardTree(
            _merge_in_task(_init_singleton_clusters(points), key, groups, to_matrix),
            key,
            groups,
            fits_one_task=True,
        )

    with ScratchDir(points.rows.sparkSession, "ward") as scratch:
        merges = materialize(
            reduce(
                DataFrame.unionByName,
                _merge_iteratively(points, max_task_points, scratch),
            )
        )

    # Passes do not produce merges in height order, so number the steps afterwards.
    sort_order = [
        F.round(F.col("height") ** 2, _DECIMALS).asc_nulls_last(),
        F.col("merged_into"),
        F.col(key),
    ]
    numbered_merges = running_total(merges, groups, sort_order, "step")
    step = F.col("step").cast("int")
    members = numbered_merges.withColumns(
        {"step": step, "clusters_left": F.col("group_total").cast("int") - step}
    )
    return WardTree(
        members.drop("group_total"), key, groups, fits_one_task=False
    ).stored()


def build_correlation_tree(
    vectors: Vectors, max_task_points: int = MAX_TASK_POINTS
) -> WardTree:
    """Build the dendrogram of non-constant series, using rows of the correlation distance matrix as features.

    Two series are therefore close if they correlate similarly with every series in their group.
    """
    if vectors.largest_group > max_task_points:
        return build_ward_tree(to_distance_vectors(vectors), max_task_points)
    members = _merge_in_task(
        _init_singleton_clusters(vectors), vectors.key, vectors.groups, _distance_matrix
    )
    return WardTree(members, vectors.key, vectors.groups, fits_one_task=True)


def cluster_by_correlation(
    vectors: Vectors, n_clusters: int, max_task_points: int = MAX_TASK_POINTS
) -> DataFrame:
    """Return one cut of :func:`build_correlation_tree`. Small groups are merged and cut in the same task."""
    key = vectors.key
    if vectors.largest_group > max_task_points or n_clusters < 1:
        return build_correlation_tree(vectors, max_task_points).cut(n_clusters)

    def merge_and_cut(group: pa.Table) -> Columns:
        tree = pa.table(
            {**_agglomerate_group(group, key, _distance_matrix), "size": group["size"]}
        )
        return _assign_cluster_labels(tree, key, [n_clusters])

    return map_groups(
        _init_singleton_clusters(vectors),
        vectors.groups,
        merge_and_cut,
        [*get_column_ddl(vectors.rows, key), _CUT_COLUMNS],
    )


def compute_merge_costs(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Compute the squared merge height for each pair of left and right clusters from their centroids and sizes."""
    costs = (-2 * left) @ right.T
    costs += np.einsum("ij,ij->i", left, left)[:, None]
    costs += np.einsum("ij,ij->i", right, right)
    costs /= np.add.outer(0.5 / left_sizes, 0.5 / right_sizes)
    return costs


def agglomerate(
    centroids: np.ndarray, sizes: np.ndarray
) -> list[tuple[int, int, float, int]]:
    """Merge clusters in order of cost, returning ``(left, right, height, size)`` with indices ``left < right``.

    Costs are updated following Lance and Williams (1967). Each cluster caches its nearest neighbor among
    the higher-indexed clusters and recomputes it only when that neighbor changes (Müllner 2011).
    """
    centroids = centroids.astype(float)
    sizes = sizes.astype(float)
    costs = compute_merge_costs(centroids, sizes, centroids, sizes)
    min_costs = np.full(len(sizes), np.inf)
    neighbors = np.full(len(sizes), -1)
    merges, stale_clusters = [], range(len(sizes) - 1)
    while len(merges) < len(sizes) - 1:
        for cluster in stale_clusters:
            candidate_costs = costs[cluster, cluster + 1 :].round(_DECIMALS)
            min_costs[cluster], neighbors[cluster] = (
                candidate_costs.min(),
                cluster + 1 + candidate_costs.argmin(),
            )
        left = min_costs.argmin()
        right = neighbors[left]
        merged_size = sizes[left] + sizes[right]
        delta = centroids[right] - centroids[left]
        cost = 2 * sizes[left] * sizes[right] / merged_size * (delta @ delta)
        merges.append((left, right, np.sqrt(cost), int(merged_size)))

        weighted_costs = (
            (sizes + sizes[left]) * costs[left]
            + (sizes + sizes[right]) * costs[right]
            - sizes * cost
        )
        costs[left] = costs[:, left] = weighted_costs / (sizes + merged_size)
        costs[right] = costs[:, right] = min_costs[right] = np.inf
        centroids[left] += delta * (sizes[right] / merged_size)
        sizes[left], neighbors[right] = merged_size, -1
        stale_clusters = np.flatnonzero((neighbors == left) | (neighbors == right))
    return merges


def _init_singleton_clusters(points: Vectors) -> DataFrame:
    return points.rows.select(
        *points.groups,
        points.key,
        "values",
        F.lit(1).cast("long").alias("size"),
        F.lit(0.0).alias("height"),
    )


def _distance_matrix(values: pa.ChunkedArray) -> np.ndarray:
    unit_vectors = center_and_normalize_rows(values)
    return pairwise_correlation_distances(unit_vectors, unit_vectors)


def _merge_in_task(
    clusters: DataFrame, key: str, groups: Sequence[str], to_points: _PointsTransform
) -> DataFrame:
    """Complete each group's dendrogram in a single task. The caller must ensure the groups are small enough."""
    schema = [
        *get_column_ddl(clusters, key, merged_into=key),
        "height double, n_members bigint, step int, clusters_left int",
    ]
    return map_groups(
        clusters,
        groups,
        lambda group: _agglomerate_group(group, key, to_points),
        schema,
    )


def _agglomerate_group(
    group: pa.Table, key: str, to_points: _PointsTransform
) -> Columns:
    group = group.sort_by(key)
    n_rows = group.num_rows
    cluster_heights = group["height"].to_numpy().copy()
    parents = np.full(n_rows, -1)
    steps = np.full(n_rows, n_rows, dtype=np.int32)
    merge_heights = np.full(n_rows, np.nan)
    sizes = np.full(n_rows, pc.sum(group["size"]).as_py())
    max_height = 0.0
    merges = agglomerate(to_points(group["values"]), group["size"].to_numpy())
    for step, (left, right, height, size) in enumerate(merges, start=1):
        # Keep heights monotonic despite rounding error, both within this task and relative to earlier passes.
        cluster_heights[left] = max_height = max(
            max_height, height, cluster_heights[left], cluster_heights[right]
        )
        parents[right], steps[right], merge_heights[right], sizes[right] = (
            left,
            step,
            max_height,
            size,
        )
    return {
        key: group[key],
        "merged_into": group[key].take(pa.array(parents, mask=parents < 0)),
        "height": pa.array(merge_heights, from_pandas=True),
        "n_members": sizes,
        "step": steps,
        "clusters_left": n_rows - steps,
    }


def _merge_iteratively(
    points: Vectors, max_task_points: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """Yield the merges from deduplication, from each distributed pass, and from the final single-task step."""
    key, groups = points.key, points.groups
    active, duplicate_merges = _merge_duplicate_points(points)
    yield duplicate_merges
    active = _with_partners(active, F.lit(None))
    is_stalled = False
    while active.largest_group > max_task_points:
        remaining = active.holding(scratch.keep(_merge_mutual_neighbors(active)))
        was_stalled = is_stalled
        is_stalled = remaining.largest_group == active.largest_group
        if was_stalled and is_stalled:
            raise ArithmeticError(
                "no two clusters are each other's nearest; are all coordinates finite?"
            )
        merged = remaining.rows.where(F.col("absorbed").isNotNull())
        yield merged.select(*groups, "absorbed", key, "height", "size").toDF(
            *groups, key, *_MERGE_COLUMNS
        )
        # Costs that tie only after rounding can create a cycle of cached neighbors; a full search breaks it.
        active = (
            _with_partners(remaining, F.lit(None))
            if is_stalled
            else _reset_merged_partners(remaining)
        )
    yield _merge_in_task(active.rows, key, groups, to_matrix).select(
        *groups, key, *_MERGE_COLUMNS
    )


def _merge_duplicate_points(points: Vectors) -> tuple[Vectors, DataFrame]:
    """Merge points that are equal after rounding at height 0, avoiding one pass per duplicate.

    Returns the distinct points as clusters, and the merge records of the duplicates.
    """
    key, groups = points.key, points.groups
    deduplicated, duplicates = split_duplicates(
        points, compared=F.transform("values", lambda x: F.round(x, _DECIMALS))
    )
    duplicate_counts = duplicates.groupBy(*groups, F.col("stand_in").alias(key)).count()
    size = F.col("size") + F.coalesce("count", F.lit(0))
    clusters = (
        _init_singleton_clusters(deduplicated)
        .join(duplicate_counts, [*groups, key], "left")
        .withColumn("size", size)
        .drop("count")
    )
    merges = running_total(duplicates, [*groups, "stand_in"], [key], "copy_no")
    merges = merges.select(*groups, key, "stand_in", F.lit(0.0), F.col("copy_no") + 1)
    return replace(deduplicated, rows=materialize(clusters)), merges.toDF(
        *groups, key, *_MERGE_COLUMNS
    )


def _with_partners(clusters: Vectors, partner: Column) -> Vectors:
    """Select the columns needed for a merge pass. A null ``partner`` triggers a nearest-neighbor search."""
    partner = partner.cast(clusters.rows.schema[clusters.key].dataType).alias("partner")
    return replace(
        clusters,
        rows=clusters.rows.select(
            *clusters.groups, clusters.key, "values", "size", "height", partner
        ),
    )


def _reset_merged_partners(clusters: Vectors) -> Vectors:
    groups = clusters.groups
    merged_ids = F.explode(F.array(clusters.key, "absorbed")).alias("partner")
    merged = clusters.rows.where(F.col("absorbed").isNotNull()).select(
        *groups, merged_ids, F.lit(True).alias("has_merged")
    )
    flagged = replace(
        clusters, rows=clusters.rows.join(merged, [*groups, "partner"], "left")
    )
    return _with_partners(
        flagged, F.when(F.col("has_merged").isNull(), F.col("partner"))
    )


def find_nearest_partners(left: pa.Table, right: pa.Table, key: str) -> Columns:
    """Find the nearest ``right`` cluster for each ``left`` one with no ``partner``. ``right`` must be sorted by key."""
    query_idx = np.flatnonzero(left["partner"].is_null())
    left_centroids = to_matrix(left["values"])[query_idx]
    left_sizes = left["size"].to_numpy()[query_idx]
    right_centroids = to_matrix(right["values"])
    right_sizes = right["size"].to_numpy()
    neighbors = np.empty(len(left_sizes), dtype=np.int64)
    min_costs = np.empty(len(left_sizes))
    for row_slice in iter_row_slices(len(left_sizes)):
        costs = compute_merge_costs(
            left_centroids[row_slice],
            left_sizes[row_slice],
            right_centroids,
            right_sizes,
        )
        costs.round(_DECIMALS, out=costs)
        if left is right:
            costs[np.arange(len(costs)), query_idx[row_slice]] = np.inf
        neighbors[row_slice], min_costs[row_slice] = costs.argmin(axis=1), costs.min(
            axis=1
        )
    return {
        key: left[key].take(query_idx),
        "found": right[key].take(neighbors),
        "cost": min_costs,
    }


def _merge_mutual_neighbors(active: Vectors) -> DataFrame:
    """Merge mutual nearest neighbors in one pass. Sets ``absorbed`` on merged clusters and ``partner`` on the rest."""
    key, groups = active.key, active.groups
    nearest_neighbors = map_tiles(
        active,
        lambda left, right: find_nearest_partners(left, right, key),
        [*get_column_ddl(active.rows, key, found=key), "cost double"],
        combine=lambda df: df.groupBy(*groups, key).agg(
            F.min(F.struct("cost", "found"))["found"].alias("found")
        ),
    )
    # Two clusters share the same sorted ID pair if and only if they are mutual nearest neighbors.
    pairs = (
        active.rows.join(nearest_neighbors, [*groups, key], "left")
        .withColumn("partner", F.coalesce("partner", "found"))
        .groupBy(*groups, F.least(key, "partner"), F.greatest(key, "partner"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(key, "values", "size", "height", "partner"))
            ).alias("pair")
        )
        .select(
            *groups, F.get("pair", 0).alias("left"), F.get("pair", 1).alias("right")
        )
    )
    left, right = F.col("left"), F.col("right")
    merged_size = left["size"] + right["size"]
    centroid = F.zip_with(
        left["values"],
        right["values"],
        lambda a, b: a + (b - a) * (right["size"] / merged_size),
    )
    height = F.sqrt(
        2.0
        * left["size"]
        * right["size"]
        / merged_size
        * squared_distance(left["values"], right["values"])
    )
    return pairs.select(
        *groups,
        left[key].alias(key),
        F.coalesce(centroid, left["values"]).alias("values"),
        F.coalesce(merged_size, left["size"]).alias("size"),
        F.greatest(height, left["height"], right["height"]).alias("height"),
        right[key].alias("absorbed"),
        F.when(right.isNull(), left["partner"]).alias("partner"),
    )


def _cut_trees(
    members: DataFrame, key: str, groups: Sequence[str], cluster_counts: Sequence[int]
) -> DataFrame:
    """Cut dendrograms already known to fit in one task. Each member represents ``size`` points."""
    return map_groups(
        members,
        groups,
        lambda tree: _assign_cluster_labels(tree, key, cluster_counts),
        [*get_column_ddl(members, key), _CUT_COLUMNS],
    )


def _assign_cluster_labels(
    tree: pa.Table, key: str, cluster_counts: Sequence[int]
) -> Columns:
    tree = tree.sort_by(key)
    n_rows = tree.num_rows
    clusters_left = tree["clusters_left"].to_numpy()
    parents = pc.index_in(tree["merged_into"], tree[key]).fill_null(0).to_numpy()
    labels_per_cut, sizes_per_cut = [], []
    for n_clusters in cluster_counts:
        merged_idx = np.flatnonzero(clusters_left >= n_clusters)
        labels = np.unique(
            union_roots(np.arange(n_rows), merged_idx, parents[merged_idx]),
            return_inverse=True,
        )[1]
        labels_per_cut.append(labels.astype(np.int32) + 1)
        sizes_per_cut.append(
            np.bincount(labels, weights=tree["size"].to_numpy()).astype(np.int64)[
                labels
            ]
        )
    return {
        key: tree[key].take(np.tile(np.arange(n_rows), len(cluster_counts))),
        "n_clusters": np.repeat(np.array(cluster_counts, dtype=np.int32), n_rows),
        "cluster_no": np.concatenate(labels_per_cut),
        "n_members": np.concatenate(sizes_per_cut),
    }
