"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcycles.operators.arrays import Columns, get_column_ddl, map_groups
from demandcycles.runtime import ScratchDir, materialize

# Maximum number of edges per group to process in a single task.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame,
    group_cols: Sequence[str] = (),
    max_task_links: int = MAX_EDGES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``other``) with its smallest reachable node as ``component``.

    A graph too large for one task is contracted first: each node merges into the neighbour with the
    lowest hash. This removes a constant fraction of the nodes regardless of topology (Bögeholz, Brand
    and Todor 2020), so even a long path needs only O(log n) iterations.
    """
    links = materialize(links.select(*group_cols, "node", "other").distinct())
    if (
        links.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    ) <= max_task_links:
        return map_groups(
            links,
            group_cols,
            _find_local_components,
            get_column_ddl(links, "node", component="node"),
        )

    with ScratchDir(links.sparkSession, "components") as scratch:
        endpoints = F.explode(F.array("node", "other"))
        neighbours = links.select(
            *group_cols, "node", "other", endpoints.alias("end")
        ).select(*group_cols, "end", endpoints.alias("near"))
        leader = F.min_by("near", F.xxhash64(F.lit(seed), "near")).alias("leader")
        leaders = scratch.keep(
            neighbours.groupBy(*group_cols, F.col("end").alias("member")).agg(leader)
        )
        contracted = links
        for endpoint_col in ("node", "other"):
            relabelled = contracted.withColumnRenamed(endpoint_col, "member").join(
                leaders, [*group_cols, "member"]
            )
            contracted = relabelled.drop("member").withColumnRenamed(
                "leader", endpoint_col
            )
        leader_components = connected_components(
            contracted.filter("node != other"), group_cols, max_task_links, seed + 1
        )

        labelled = scratch.keep(
            leaders.join(
                leader_components.withColumnRenamed("node", "leader"),
                [*group_cols, "leader"],
                "left",
            ).select(
                *group_cols,
                F.col("member").alias("node"),
                F.coalesce("component", "leader").alias("label"),
            )
        )
        component_ids = scratch.keep(
            labelled.groupBy(*group_cols, "label").agg(F.min("node").alias("component"))
        )
        return materialize(
            labelled.join(component_ids, [*group_cols, "label"]).drop("label")
        )


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which ``roots[i]`` is the lowest index connected to index ``i``."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_local_components(links: pa.Table) -> Columns:
    nodes = pc.unique(
        pa.chunked_array(links["node"].chunks + links["other"].chunks)
    ).sort()
    endpoints = [
        pc.index_in(links[endpoint_col], nodes).to_numpy()
        for endpoint_col in ("node", "other")
    ]
    return {
        "node": nodes,
        "component": nodes.take(union_roots(np.arange(len(nodes)), *endpoints)),
    }
