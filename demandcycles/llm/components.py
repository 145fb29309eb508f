"""Connected components over an edge table, using the same distributed algorithm regardless of graph size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.llm.batches import Batches
from demandcycles.operators.components import union_roots
from demandcycles.runtime import ScratchDir, materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_STEP = 500_000


def find_component_roots(
    edges: DataFrame, edges_per_step: int = EDGES_PER_STEP
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with the smallest node in its component as ``root``.

    Root nodes have no row of their own. In each iteration, tasks contract their local edges into star
    graphs, then pointer jumping redirects each edge to its root's root, halving path lengths. A component's
    members are never grouped by root, so large components do not cause skew.
    """

    def contract_to_stars(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_step:
                yield build_star_edges(
                    *map(np.asarray, pa.Table.from_batches(buffer).columns)
                )
                buffer = []
        if buffer:
            yield build_star_edges(
                *map(np.asarray, pa.Table.from_batches(buffer).columns)
            )

    with ScratchDir(edges.sparkSession, "components") as scratch:
        while True:
            partitioned_edges = (
                edges.select("node", "root")
                .distinct()
                .repartition("node")
                .sortWithinPartitions("node")
            )
            edges = scratch.keep(
                partitioned_edges.mapInArrow(contract_to_stars, EDGE_SCHEMA)
            )
            if _is_star_forest(edges):
                return materialize(edges)
            parents = edges.groupBy(F.col("node").alias("root")).agg(
                F.min("root").alias("above")
            )
            # Materialize this side first: Spark only splits a skewed key if both sides are shuffled for the join.
            edges_with_parents = edges.join(materialize(parents), "root", "left")
            edges = edges_with_parents.select(
                "node", F.coalesce("above", "root").alias("root")
            )


def build_star_edges(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    roots = nodes[union_roots(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def with_component_ids(
    df: DataFrame,
    roots: DataFrame,
    id_column: str,
    node_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest ID in the component, based on each row's ``node``.

    A row with a null node forms a singleton component. ``node_attributes`` supplies extra columns to join on ``node``.
    """
    nodes = (
        df.filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min(id_column).alias("component_id"))
    )
    nodes = materialize(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = materialize(
        nodes.groupBy("root").agg(F.min("component_id").alias("component_id"))
    )
    node_components = (
        (nodes if node_attributes is None else nodes.join(node_attributes, "node"))
        .drop("component_id")
        .join(component_ids, "root")
    )
    return df.join(node_components, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root and no root has a parent."""
    as_node = edges.select("node", F.lit(1).alias("n_roots"))
    as_root = edges.select("root", F.lit(0))
    degrees = (
        as_node.union(as_root)
        .groupBy("node")
        .agg(F.sum("n_roots").alias("n_roots"), F.count("*").alias("n_links"))
    )
    return degrees.filter("n_roots > 0 and n_links > 1").count() == 0
