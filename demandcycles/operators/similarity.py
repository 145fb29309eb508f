"""Pearson correlation between series: pairwise scores, top neighbors, connected groups and pattern matching."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import WEEK
from demandcycles.operators.arrays import (
    Columns,
    get_column_ddl,
    list_lengths,
    to_list_array,
    to_matrix,
)
from demandcycles.operators.components import connected_components, union_roots
from demandcycles.operators.ranking import top_n_per_group
from demandcycles.operators.series import align_to_calendar, collect_week_points
from demandcycles.operators.tiles import (
    Vectors,
    map_tiles,
    restore_duplicates,
    split_duplicates,
    iter_row_slices,
)
from demandcycles.runtime import broadcast_if_small, materialize

# Round correlations to this many decimals before comparing, so floating-point error never breaks a tie.
DECIMALS = 9

# Tiles that output a value for every pair need a smaller block size.
_FULL_OUTPUT_BLOCK_SIZE = 512

# Angles between series are bucketed into bands of this width in radians. The tolerance far exceeds rounding error.
_BAND_WIDTH = math.pi / 256
_ANGLE_TOLERANCE = 1e-5


def build_aligned_vectors(
    series: DataFrame,
    key: str,
    value: str,
    groups: Sequence[str] = (),
    keep_constant: bool = True,
) -> DataFrame:
    """Build a ``values`` array per series covering all weeks in its group, filling missing weeks with 0."""
    points = F.col("points")
    calendar = F.col("calendar")
    points_df = series.groupBy(*groups, key).agg(
        collect_week_points(value).alias("points")
    )
    weeks = points_df.select(*groups, F.explode_outer(points["week"]).alias(WEEK))
    calendars = weeks.groupBy(*groups).agg(F.collect_set(WEEK).alias("calendar"))
    with_calendar = (
        points_df.join(calendars, list(groups))
        if groups
        else points_df.withColumn("calendar", calendars.scalar())
    )
    if not keep_constant:
        # Filter on the raw points; filtering on the aligned array would make Spark compute it twice.
        has_missing_weeks = F.size(points) < F.size(calendar)
        with_calendar = with_calendar.where(
            is_non_constant(points["value"])
            | (has_missing_weeks & (F.array_max(points["value"]) != 0))
        )
    return with_calendar.select(
        *groups, key, align_to_calendar(points, calendar).alias("values")
    )


def is_non_constant(values: Column | str = "values") -> Column:
    """Check whether an array is non-constant. Correlation is undefined for a constant series."""
    return F.array_min(values) < F.array_max(values)


def center_and_normalize_rows(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Mean-center and L2-normalize each series so dot products are correlations. Constant series become NaN."""
    matrix = to_matrix(values)
    value_range = np.ptp(matrix, axis=1, keepdims=True)
    centered = (matrix - matrix[:, :1]) / np.where(value_range > 0, value_range, np.nan)
    centered -= centered.mean(axis=1, keepdims=True)
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


def pairwise_correlation_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute correlation distances between unit vectors. Distances within rounding error are set to exactly 0."""
    squared_distances = 2 - 2 * (left @ right.T)
    return np.sqrt(np.where(squared_distances < 1e-13, 0.0, squared_distances))


def compute_pairwise_correlations(vectors: Vectors) -> DataFrame:
    """Return the ``correlation`` of each pair ``key_a`` < ``key_b`` in a group, or null if either is constant.

    Output size is quadratic in the group size. For large groups use :func:`top_correlated` or
    :func:`find_correlation_groups`, whose output size is linear.
    """
    key = vectors.key

    def correlate_tile(left: pa.Table, right: pa.Table) -> Columns:
        shape = (left.num_rows, right.num_rows)
        left_idx, right_idx = (
            np.triu_indices(shape[0], 1)
            if left is right
            else np.indices(shape).reshape(2, -1)
        )
        correlation = (
            center_and_normalize_rows(left["values"])
            @ center_and_normalize_rows(right["values"]).T
        ).clip(-1, 1)[left_idx, right_idx]
        return {
            "one": left[key].take(left_idx),
            "other": right[key].take(right_idx),
            "correlation": pa.array(correlation, from_pandas=True),
        }

    schema = [*get_column_ddl(vectors.rows, one=key, other=key), "correlation double"]
    small_block_vectors = replace(
        vectors, block_size=min(vectors.block_size, _FULL_OUTPUT_BLOCK_SIZE)
    )
    ordered_keys = [
        F.least("one", "other").alias("key_a"),
        F.greatest("one", "other").alias("key_b"),
    ]
    return map_tiles(
        small_block_vectors, correlate_tile, schema, both_ways=False
    ).select(*vectors.groups, *ordered_keys, "correlation")


def to_distance_vectors(vectors: Vectors) -> Vectors:
    """Replace each series with its row in the group's correlation distance matrix."""
    key, groups = vectors.key, vectors.groups

    def compute_tile_distances(left: pa.Table, right: pa.Table) -> Columns:
        distances = pairwise_correlation_distances(
            center_and_normalize_rows(left["values"]),
            center_and_normalize_rows(right["values"]),
        )
        return {
            key: left[key],
            "block": pa.repeat(right["block"][0], left.num_rows),
            "part": to_list_array(distances),
        }

    schema = [*get_column_ddl(vectors.rows, key), "block int", "part array<double>"]
    small_block_vectors = replace(
        vectors, block_size=min(vectors.block_size, _FULL_OUTPUT_BLOCK_SIZE)
    )
    distance_row = F.flatten(
        F.sort_array(F.collect_list(F.struct("block", "part")))["part"]
    )
    distances_df = map_tiles(
        small_block_vectors,
        compute_tile_distances,
        schema,
        combine=lambda df: df.groupBy(*groups, key).agg(distance_row.alias("values")),
    )
    return replace(small_block_vectors, rows=materialize(distances_df))


def find_top_neighbors(
    left: pa.Table, right: pa.Table, key: str, places: int
) -> Columns:
    """Find each ``left`` row's most correlated ``right`` rows, excluding itself. ``right`` must be sorted by key."""
    queries = center_and_normalize_rows(left["values"])
    candidates = center_and_normalize_rows(right["values"])
    self_positions = pc.index_in(left[key], right[key]).fill_null(-1).to_numpy()
    top_indices = np.empty((len(queries), min(places, len(candidates))), dtype=np.int64)
    top_scores = np.empty(top_indices.shape)
    for row_slice in iter_row_slices(len(queries)):
        scores = (queries[row_slice] * 10.0**DECIMALS) @ candidates.T
        np.rint(scores, out=scores)
        row_idx = np.arange(len(scores))
        self_idx = self_positions[row_slice]
        scores[row_idx[self_idx >= 0], self_idx[self_idx >= 0]] = -np.inf
        for rank in range(top_indices.shape[1]):
            best_idx = scores.argmax(axis=1)
            top_indices[row_slice, rank], top_scores[row_slice, rank] = (
                best_idx,
                scores[row_idx, best_idx],
            )
            scores[row_idx, best_idx] = -np.inf
    left_idx = np.nonzero(np.isfinite(top_scores))[0]
    right_idx = top_indices[np.isfinite(top_scores)]
    correlation = np.einsum("ij,ij->i", queries[left_idx], candidates[right_idx]).clip(
        -1, 1
    )
    return {
        key: left[key].take(left_idx),
        "neighbor_id": right[key].take(right_idx),
        "correlation": correlation,
    }


def top_correlated(vectors: Vectors, places: int = 5) -> DataFrame:
    """Find the exact top ``places`` neighbors by correlation for each non-constant series within its group.

    Returns ``neighbor_id``, ``correlation`` and ``place``. Ties are broken by the smaller key.
    """
    key = vectors.key

    def search_neighbors(candidates: Vectors) -> DataFrame:
        return map_tiles(
            candidates,
            lambda left, right: find_top_neighbors(left, right, key, places),
            neighbor_schema(candidates),
            combine=lambda df: rank_neighbors(df, [key, *candidates.groups], places),
        )

    if vectors.most_blocks == 1:
        return search_neighbors(vectors)
    # Duplicates beyond the first ``places + 1`` never rank as a neighbor and share the last retained one's neighbors.
    deduplicated, duplicates = split_duplicates(vectors, keep=places + 1)
    return restore_duplicates(search_neighbors(deduplicated), duplicates, key)


def neighbor_schema(vectors: Vectors) -> list[str]:
    """Return the output schema of :func:`find_top_neighbors`."""
    return [
        *get_column_ddl(vectors.rows, vectors.key, neighbor_id=vectors.key),
        "correlation double",
    ]


def rank_neighbors(
    candidates: DataFrame, keys: Sequence[str], places: int
) -> DataFrame:
    """Reduce the per-task candidates to the overall top ``places`` neighbors of each series."""
    return top_n_per_group(
        candidates,
        keys,
        [F.rint(F.col("correlation") * 10.0**DECIMALS).desc(), "neighbor_id"],
        places,
    )


def find_correlation_groups(vectors: Vectors, threshold: float = 0.9) -> DataFrame:
    """Find connected components of each group's non-constant series, linked by correlation >= ``threshold``.

    Each series gets a ``group_id`` (the smallest key in its component) and ``n_members``. A tile emits
    at most one edge per series instead of every edge it finds, so duplicates do not inflate the output.

    A correlation is the cosine of an angle. By the triangle inequality, the angle between two series is at
    least the difference of their angles to the group centroid. Tiles where this rules out every edge are pruned.
    """
    key, groups = vectors.key, vectors.groups
    min_correlation = threshold - 0.5 * 10.0**-DECIMALS

    def build_spanning_forest(left: pa.Table, right: pa.Table) -> Columns:
        nodes = left if left is right else pa.concat_tables([left, right])
        unit_vectors = center_and_normalize_rows(nodes["values"])
        offset = nodes.num_rows - right.num_rows
        roots = np.arange(nodes.num_rows)
        for row_slice in iter_row_slices(left.num_rows):
            edge_idx = np.flatnonzero(
                unit_vectors[: left.num_rows][row_slice] @ unit_vectors[offset:].T
                >= min_correlation
            )
            left_idx, right_idx = np.divmod(edge_idx, right.num_rows)
            roots = union_roots(roots, left_idx + row_slice.start, right_idx + offset)
        output_idx = np.flatnonzero((left is right) | (roots != np.arange(len(roots))))
        return {
            "node": nodes[key].take(output_idx),
            "other": nodes[key].take(roots[output_idx]),
            "n_members": np.bincount(roots)[roots[output_idx]],
            "n_blocks": nodes["n_blocks"].take(output_idx),
        }

    schema = [
        *get_column_ddl(vectors.rows, node=key, other=key),
        "n_members bigint",
        "n_blocks int",
    ]
    if vectors.most_blocks == 1:
        forests = map_tiles(vectors, build_spanning_forest, schema)
        return forests.select(
            *groups,
            F.col("node").alias(key),
            F.col("other").alias("group_id"),
            "n_members",
        )

    deduplicated, duplicates = split_duplicates(vectors)
    max_band_gap = math.ceil(
        (np.arccos(np.clip(min_correlation, -1, 1)) + _ANGLE_TOLERANCE) / _BAND_WIDTH
    )
    forests = map_tiles(
        _assign_angle_bands(deduplicated),
        build_spanning_forest,
        schema,
        False,
        lambda df: df.drop("n_members").distinct(),
        max_band_gap,
    )
    forests = materialize(forests)
    is_single_block = F.col("n_blocks") == 1
    multi_tile_components = connected_components(
        forests.where(~is_single_block), groups
    )
    single_tile_components = forests.where(is_single_block).select(
        *groups, "node", F.col("other").alias("component")
    )
    labeled = single_tile_components.unionByName(
        multi_tile_components
    ).withColumnsRenamed({"node": key, "component": "group_id"})
    labeled = restore_duplicates(labeled, duplicates, key)
    component_sizes = materialize(
        labeled.groupBy(*groups, "group_id").agg(F.count("*").alias("n_members"))
    )
    return labeled.join(component_sizes, [*groups, "group_id"]).select(
        *groups, key, "group_id", "n_members"
    )


def _assign_angle_bands(vectors: Vectors) -> Vectors:
    """Bucket each series' angle to its group centroid as ``band``. A constant centroid yields a single band."""
    df, groups = vectors.rows, list(vectors.groups)

    @F.arrow_udf("int")
    def compute_band(values: pa.Array, centroids: pa.Array) -> pa.Array:
        lengths = list_lengths(values)
        cosines = np.empty(len(values))
        for length in np.unique(lengths):
            row_idx = np.flatnonzero(lengths == length)
            cosines[row_idx] = np.einsum(
                "ij,ij->i",
                center_and_normalize_rows(values.take(row_idx)),
                center_and_normalize_rows(centroids.take(row_idx)),
            )
        return pa.array(
            (np.arccos(np.nan_to_num(cosines).clip(-1, 1)) / _BAND_WIDTH).astype(
                np.int32
            )
        )

    points = df.select(*groups, F.posexplode("values").alias("position", "value"))
    means = points.groupBy(*groups, "position").agg(F.avg("value").alias("value"))
    ordered_means = F.sort_array(F.collect_list(F.struct("position", "value")))["value"]
    centroids = means.groupBy(*groups).agg(ordered_means.alias("centre"))
    with_centroid = (
        df.join(broadcast_if_small(centroids), groups)
        if groups
        else df.withColumn("centre", centroids.scalar())
    )
    return replace(
        vectors,
        rows=materialize(
            with_centroid.withColumn("band", compute_band("values", "centre")).drop(
                "centre"
            )
        ),
    )


def find_best_pattern(
    series: DataFrame, key: str, patterns: DataFrame, pattern_key: str, value: str
) -> DataFrame:
    """Find the most correlated pattern for each series, measured over that series' ``n_weeks``.

    ``patterns`` must be a small panel covering all of those weeks. Patterns that are constant over them
    are skipped, and ties are broken by the smaller pattern key. ``pattern_key`` and ``correlation`` are
    null if the series ``is_constant`` or no pattern qualifies.
    """
    series_value = F.col(value)
    pattern_value = F.col("pattern_value")
    weekly_patterns = broadcast_if_small(
        patterns.select(pattern_key, WEEK, series_value.alias("pattern_value"))
    )
    is_constant = F.min(series_value) == F.max(series_value)
    correlation = F.try_divide(
        F.covar_pop(series_value, pattern_value),
        F.stddev_pop(series_value) * F.stddev_pop(pattern_value),
    )
    scores = (
        series.join(weekly_patterns, WEEK, "left")
        .groupBy(key, pattern_key)
        .agg(
            F.when(
                ~is_constant & (F.min(pattern_value) < F.max(pattern_value)),
                correlation,
            ).alias("correlation"),
            F.count("*").alias("n_weeks"),
            is_constant.alias("is_constant"),
        )
    )
    best_matches = top_n_per_group(
        scores,
        [key],
        [F.round("correlation", DECIMALS).desc_nulls_last(), pattern_key],
        1,
    )
    return best_matches.withColumn(
        pattern_key, F.when(F.col("correlation").isNotNull(), F.col(pattern_key))
    ).drop("place")


def compute_silhouette_scores(vectors: Vectors, assignments: DataFrame) -> DataFrame:
    """Compute each series' ``silhouette`` (Rousseeuw 1987) on correlation distances for several clusterings.

    ``assignments`` maps every key to a ``cluster_no`` from 1 to ``n_clusters`` for each ``n_clusters``.
    A tile emits only the partial sums of distances from each series to each cluster.
    """
    key, groups = vectors.key, vectors.groups
    labeled = (
        assignments.groupBy(*groups, key)
        .agg(
            F.sort_array(F.collect_list(F.struct("n_clusters", "cluster_no"))).alias(
                "cuts"
            )
        )
        .join(vectors.rows, [*groups, key])
        .select(*groups, key, "values", "cuts.n_clusters", "cuts.cluster_no")
    )

    def sum_cluster_distances(left: pa.Table, right: pa.Table) -> Columns:
        cluster_counts = to_matrix(left["n_clusters"])[0]
        cut_idx = np.repeat(np.arange(len(cluster_counts)), cluster_counts)
        cluster_labels = np.concatenate(
            [
                np.arange(1, n_clusters + 1, dtype=np.int32)
                for n_clusters in cluster_counts
            ]
        )
        is_member = (
            to_matrix(right["cluster_no"])[:, cut_idx] == cluster_labels
        ).astype(float)
        left_vectors = center_and_normalize_rows(left["values"])
        right_vectors = center_and_normalize_rows(right["values"])
        distance_sums = np.concatenate(
            [
                pairwise_correlation_distances(left_vectors[row_slice], right_vectors)
                @ is_member
                for row_slice in iter_row_slices(len(left_vectors))
            ]
        )
        row_idx, col_idx = np.indices(distance_sums.shape).reshape(2, -1)
        return {
            key: left[key].take(row_idx),
            "n_clusters": cluster_counts[cut_idx][col_idx],
            "cluster_no": cluster_labels[col_idx],
            "is_own": (
                to_matrix(left["cluster_no"])[:, cut_idx] == cluster_labels
            ).ravel(),
            "distance": distance_sums.ravel(),
            "n_members": is_member.sum(axis=0)[col_idx],
        }

    schema = "n_clusters int, cluster_no int, is_own boolean, distance double, n_members double"
    is_own_cluster = F.col("is_own")
    intra_distance = F.col("own")
    nearest_distance = F.col("nearest")

    def compute_mean_distances(partial_sums: DataFrame) -> DataFrame:
        mean_distance = F.try_divide(
            F.sum("distance"), F.sum("n_members") - is_own_cluster.cast("int")
        )
        return partial_sums.groupBy(
            *groups, key, "n_clusters", "cluster_no", "is_own"
        ).agg(mean_distance.alias("mean"))

    return (
        map_tiles(
            replace(vectors, rows=labeled),
            sum_cluster_distances,
            [*get_column_ddl(labeled, key), schema],
            combine=compute_mean_distances,
        )
        .groupBy(*groups, key, "n_clusters")
        .agg(
            F.min(F.when(is_own_cluster, F.col("mean"))).alias("own"),
            F.min(F.when(~is_own_cluster, F.col("mean"))).alias("nearest"),
        )
        .withColumn(
            "silhouette",
            F.coalesce(
                F.try_divide(
                    nearest_distance - intra_distance,
                    F.greatest(intra_distance, nearest_distance),
                ),
                F.lit(0.0),
            ),
        )
        .drop("own", "nearest")
    )
