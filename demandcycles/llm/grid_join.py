"""Near-duplicate embedding detection with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel 2001).

Two unit vectors have cosine similarity of at least ``t`` if and only if their distance is at most
``epsilon = sqrt(2 - 2t)``. Vectors are projected onto the leading principal axes and sorted by their cell
in a grid of that width. Two intervals of this order are joined by recursive splitting, and are pruned if
their bounding boxes are more than epsilon apart. Projection never increases a distance, so no match is lost.

The upper levels of the recursion are joins of small bounding box tables. The lower levels run in tasks
that read their two vector blocks from a shared folder, so vectors are not replicated for each block pair.
The remaining intervals are prefiltered by distance on a few dozen axes, and only the vectors that pass
are compared on all dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.batches import (
    Batches,
    offsets_to_row_indices,
    row_sums,
    iter_sorted_groups,
    sum_partition_vectors,
)
from demandcycles.llm.components import find_component_roots, with_component_ids
from demandcycles.operators.arrays import to_list_array, to_matrix
from demandcycles.operators.components import union_roots
from demandcycles.operators.ranking import running_total
from demandcycles.runtime import ScratchDir, materialize, get_parallelism
from demandcycles.sources.files import Folder
from demandcycles.sources.task_files import read_block, write_block

MIN_COSINE = 0.93
# Number of principal axes used by the grid and by the distance prefilter, whose leading axes are the grid's.
N_AXES = 8
N_SCREEN_AXES = 30
# PCA uses at most this many leading dimensions. The choice of axes does not affect the matches.
MAX_AXIS_WIDTH = 1024

BLOCK_SIZE = 2048
LEAF_SIZE = 256
FAN_OUT = 16
MAX_HELD_BYTES = 32 << 20
# Added to epsilon squared. Ten times the worst-case float32 error, so rounding never prunes a match.
TOLERANCE = 1e-4


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_size: int = BLOCK_SIZE,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Match rows (``vec_id``, ``embedding``, ``label``) with equal labels and cosine similarity >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its own).
    The threshold is inclusive. A row matches nothing if its label is null, or its vector is null, empty,
    zero or has a null or non-finite element. Vectors of different dimensions never match. Duplicate rows
    match each other. A row with a null id is matched as usual, but never supplies a component id. Empty
    input gives empty output, and other columns are ignored.

    Identical vectors are deduplicated and weighted before the join. Tasks count matches and return a
    spanning forest, so pairs are never materialized, even for a large group of near-duplicates.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    rows = embeddings.select(
        "vec_id",
        F.when(is_valid, F.xxhash64("label", embedding)).alias("node"),
        F.xxhash64("label", F.size(embedding)).alias("group"),
        embedding.alias("values"),
    )
    epsilon = math.sqrt(2 - 2 * min_cosine + TOLERANCE)

    with ScratchDir(embeddings.sparkSession, "grid-join") as scratch:
        block_dir = Folder(embeddings.sparkSession, f"{scratch.folder}/blocks").address
        points = (
            rows.dropna(subset="node")
            .groupBy("group", "node", "values")
            .agg(F.count("*").alias("weight"))
        )
        points = scratch.keep(points)
        axes = compute_principal_axes(points, N_SCREEN_AXES)
        blocks = materialize(
            _write_grid_ordered_blocks(points, axes, epsilon, block_size, block_dir)
        )
        block_pairs = find_candidate_block_pairs(blocks, epsilon).repartition(
            get_parallelism(embeddings.sparkSession)
        )
        matches = scratch.keep(
            _join_blocks(block_pairs, block_dir, min_cosine, epsilon, leaf_size)
        )

        exact_counts = points.select("node", (F.col("weight") - 1).alias("n_links"))
        counts = materialize(
            exact_counts.union(matches.drop("root"))
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        clustered = with_component_ids(
            rows.select("vec_id", "node"),
            find_component_roots(matches),
            "vec_id",
            counts,
        )
        is_canonical = F.col("vec_id").eqNullSafe(F.col("component_id"))
        return materialize(
            clustered.select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                "component_id",
                is_canonical.alias("kept"),
            )
        )


def compute_principal_axes(points: DataFrame, n_axes: int = N_AXES) -> np.ndarray:
    """Return the top ``n_axes`` principal axes of the L2-normalized ``values`` as orthonormal columns."""
    n_dims = int(
        np.clip(
            points.agg(F.max(F.size("values"))).first()[0] or 0, n_axes, MAX_AXIS_WIDTH
        )
    )

    def compute_moments(batches: Batches) -> np.ndarray:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.pad(
                _truncate_or_pad(_l2_normalize(batch["values"]), n_dims),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        return moments.ravel()

    moments = sum_partition_vectors(
        points.select("values"), compute_moments, (n_dims + 1) ** 2
    ).reshape(n_dims + 1, -1)
    sums = moments[-1, :-1]
    count = max(moments[-1, -1], 1)
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count)[1][:, ::-1][
        :, :n_axes
    ].copy()


def find_candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Return same-group block pairs (``left_file``, ``right_file``) whose bounding boxes are within ``epsilon``.

    Starts by pairing each group's full block sequence with itself, then splits only the pairs within range.
    """
    blocks = materialize(running_total(blocks, ["group"], ["position"], "place"))
    max_blocks = blocks.agg(F.max("place")).first()[0] or 0
    span = 1
    while span * FAN_OUT < max_blocks:
        span *= FAN_OUT

    def aggregate_bound(agg_func, name: str) -> Column:
        return F.array(*(agg_func(F.col(name)[axis]) for axis in range(N_AXES))).alias(
            name
        )

    def axis_gap(axis: int) -> Column:
        low, high = (
            {side: F.col(f"{side}_{end}")[axis] for side in ("left", "right")}
            for end in ("low", "high")
        )
        return F.greatest(
            low["left"] - high["right"], low["right"] - high["left"], F.lit(0.0)
        )

    is_close = (F.col("left") <= F.col("right")) & (
        sum(axis_gap(axis) ** 2 for axis in range(N_AXES)) <= epsilon**2
    )
    pairs = blocks.filter(F.col("place") == 1).select(
        "group", F.lit(0).alias("left"), F.lit(0).alias("right")
    )
    while span:
        intervals = blocks.groupBy(
            "group", F.floor((F.col("place") - 1) / span).alias("part")
        ).agg(
            aggregate_bound(F.min, "low"),
            aggregate_bound(F.max, "high"),
            F.min("file").alias("file"),
        )
        pairs = pairs.select("group", "left", "right")
        for side in ("left", "right"):
            children = intervals.withColumnsRenamed(
                {name: f"{side}_{name}" for name in ("low", "high", "file")}
            )
            children = children.withColumn(side, F.floor(F.col("part") / FAN_OUT))
            pairs = (
                pairs.join(children, ["group", side])
                .drop(side)
                .withColumnRenamed("part", side)
            )
        pairs = pairs.filter(is_close)
        span = span // FAN_OUT
    return pairs.select("left_file", "right_file")


def iter_candidate_interval_pairs(
    coords: np.ndarray, left: range, right: range, epsilon: float, leaf_size: int
) -> Iterator[tuple[slice, slice]]:
    """Recursively split two equal or disjoint intervals of ``coords`` and yield the leaf pairs that are not pruned."""

    @cache
    def bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        points = coords[interval.start : interval.stop]
        return points.min(axis=0), points.max(axis=0)

    def split(left: range, right: range) -> Iterator[tuple[slice, slice]]:
        (left_low, left_high), (right_low, right_high) = bounding_box(
            left
        ), bounding_box(right)
        gaps = np.maximum(left_low - right_high, right_low - left_high).clip(0)
        if gaps @ gaps > epsilon**2:
            return
        left, right = sorted((left, right), key=len)
        if len(right) <= leaf_size:
            yield slice(left.start, left.stop), slice(right.start, right.stop)
            return
        lower = right[: len(right) // 2]
        upper = right[len(right) // 2 :]
        self_pairs = [(lower, lower), (lower, upper), (upper, upper)]
        cross_pairs = [(left, lower), (left, upper)]
        for pair in self_pairs if left == right else cross_pairs:
            yield from split(*pair)

    return split(left, right)


def iter_neighbor_points(
    coords: np.ndarray, left: range, right: range, epsilon: float, leaf_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each candidate interval pair, yield the point indices on each side with a neighbor within ``epsilon``."""
    sq_norms = np.square(coords).sum(axis=1, keepdims=True)
    ones = np.ones_like(coords[:, :1])
    # Append two columns so that a single matrix product gives the squared distances.
    left_matrix = np.hstack([-2 * coords, sq_norms, ones])
    right_matrix = np.hstack([coords, ones, sq_norms])
    for left_slice, right_slice in iter_candidate_interval_pairs(
        np.asfortranarray(coords[:, :N_AXES]), left, right, epsilon, leaf_size
    ):
        sq_distances = left_matrix[left_slice] @ right_matrix[right_slice].T
        if left_slice == right_slice:
            np.fill_diagonal(sq_distances, np.inf)
        if sq_distances.min() <= epsilon**2:
            rows, columns = (
                np.flatnonzero(sq_distances.min(axis) <= epsilon**2) for axis in (1, 0)
            )
            yield left_slice.start + rows, right_slice.start + columns


def _write_grid_ordered_blocks(
    points: DataFrame, axes: np.ndarray, epsilon: float, block_size: int, block_dir: str
) -> DataFrame:
    """Write the points as blocks in grid order; return each block's group, file, bounding box and sort ``position``."""

    @F.arrow_udf("array<int>")
    def grid_cell(values: pa.Array) -> pa.Array:
        return to_list_array(
            np.floor(
                _truncate_or_pad(_l2_normalize(values), len(axes))
                @ axes[:, :N_AXES]
                / epsilon
            ).astype(np.int32)
        )

    def write_partition(batches: Batches) -> Batches:
        for group in iter_sorted_groups(batches, "group", MAX_HELD_BYTES):
            for block in group.combine_chunks().to_batches(block_size):
                coords = (
                    _truncate_or_pad(_l2_normalize(block["values"]), len(axes)) @ axes
                )
                table = pa.table(block.select(["node", "weight", "values"]))
                file_name = write_block(
                    block_dir,
                    table.append_column(
                        "place", to_list_array(coords.astype(np.float32))
                    ),
                )
                bbox = {
                    "low": [coords.min(axis=0)[:N_AXES]],
                    "high": [coords.max(axis=0)[:N_AXES]],
                }
                yield pa.record_batch(
                    {"group": block["group"][:1], "file": [file_name], **bbox}
                )

    sort_keys = ["group", "cell", "node"]
    ordered = (
        points.withColumn("cell", grid_cell("values"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = ordered.mapInArrow(
        write_partition,
        "group long, file string, low array<double>, high array<double>",
    )
    return blocks.withColumn("position", F.monotonically_increasing_id())


def _join_blocks(
    block_pairs: DataFrame,
    block_dir: str,
    min_cosine: float,
    epsilon: float,
    leaf_size: int,
) -> DataFrame:
    """Return spanning forest edges (``node``, ``root``, ``n_links``); ``n_links`` sums to each node's match count."""

    def join_pair(left_file: str, right_file: str) -> pa.RecordBatch:
        blocks = [
            read_block(block_dir, file_name)
            for file_name in dict.fromkeys([left_file, right_file])
        ]
        points = pa.concat_tables(blocks)
        normalized = _LazyNormalizedRows(points["values"])
        nodes = points["node"].to_numpy()
        weights = points["weight"].to_numpy()
        left = range(len(blocks[0]))
        right = range(len(points) - len(blocks[-1]), len(points))
        n_links = np.zeros(len(points), np.int64)
        roots = np.arange(len(points))
        for left_idx, right_idx in iter_neighbor_points(
            to_matrix(points["place"]), left, right, epsilon, leaf_size
        ):
            is_match = normalized[left_idx] @ normalized[right_idx].T >= min_cosine
            # A self-joined interval produces each match in both directions, so keep only one.
            is_match &= (left_idx[:, None] < right_idx) | (left_idx[0] > right_idx[-1])
            rows, columns = np.nonzero(is_match)
            src, dst = left_idx[rows], right_idx[columns]
            np.add.at(n_links, src, weights[dst])
            np.add.at(n_links, dst, weights[src])
            roots = union_roots(roots, src, dst)
        return pa.record_batch(
            {"node": nodes, "root": nodes[roots], "n_links": n_links}
        ).filter(n_links > 0)

    def join_partition(batches: Batches) -> Batches:
        return (join_pair(**pair) for batch in batches for pair in batch.to_pylist())

    matches = block_pairs.mapInArrow(
        join_partition, "node long, root long, n_links long"
    )
    return matches.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))


class _LazyNormalizedRows:
    """A matrix of equal-dimension vectors whose rows are L2-normalized on first access and cached."""

    def __init__(self, vectors: pa.ChunkedArray) -> None:
        self._vectors = vectors.combine_chunks()
        self._matrix = np.empty((len(vectors), len(vectors[0])))
        self._is_known = np.zeros(len(vectors), bool)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        if len(uncached := rows[~self._is_known[rows]]):
            self._matrix[uncached], self._is_known[uncached] = (
                to_matrix(_l2_normalize(self._vectors.take(uncached))),
                True,
            )
        return self._matrix[rows]


def _l2_normalize(vectors: pa.ListArray) -> pa.ListArray:
    """Scale vectors to unit length in double precision. Dividing by the largest magnitude first avoids overflow."""
    offsets = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    values = vectors.flatten().to_numpy().astype(float)
    row_indices = offsets_to_row_indices(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    return pa.ListArray.from_arrays(
        offsets, values / np.sqrt(row_sums(values**2, offsets, float))[row_indices]
    )


def _truncate_or_pad(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    """Return a matrix of the vectors, each truncated or zero-padded to ``n_dims`` elements."""
    matrix = to_matrix(pc.list_slice(vectors, 0, n_dims))
    return np.pad(matrix, ((0, 0), (0, n_dims - matrix.shape[1])))
