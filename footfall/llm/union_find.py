"""Distributed connected components using union-find, with parallelism based on the edge count."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.frames import Store
from footfall.operators.skew import salted_join

LINKS_PER_TASK = 1_000_000
LINK_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, store: Store, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``edges`` is a materialized DataFrame with two node columns. Each task reduces about
    ``task_links`` edges to parent pointers to the smallest locally reachable nodes. Until
    convergence, each iteration then applies pointer jumping and partitions by node, so that one task
    can union all of a node's parents. A node has at most one pointer per task, so neither a
    high-degree node nor a giant component overloads a task.
    """
    num_tasks = max(1, math.ceil(edges.count() / task_links))
    forest = store(
        _components_per_task(
            edges.toDF("node", "component"), "node, component", num_tasks
        )
    )
    while num_tasks > 1 and not _is_flat(forest):
        parents = store(
            forest.groupBy("node").agg(F.min("component")).toDF("component", "above")
        )
        compressed = salted_join(forest, parents, "component")
        compressed = compressed.selectExpr(
            "node", "coalesce(above, component) AS component"
        )
        forest = store(_components_per_task(compressed, "node", num_tasks))
    return forest


def local_components(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Compute ``connected_components`` in memory for a single task's edges."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[parent] != nodes
    return {"node": nodes[is_child], "component": nodes[parent[is_child]]}


def _components_per_task(
    edges: DataFrame, partition_by: str, num_tasks: int
) -> DataFrame:
    def find_components(group: pa.Table) -> pa.Table:
        return pa.table(
            local_components(group["node"].to_numpy(), group["component"].to_numpy())
        )

    bucketed = edges.selectExpr(
        "*", f"pmod(xxhash64({partition_by}), {num_tasks}) AS task"
    )
    return bucketed.groupBy("task").applyInArrow(find_components, LINK_SCHEMA)


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent pointer."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (node, points, is_target)"
    )
    nodes = endpoints.groupBy("node").agg(
        *named_columns(roles="sum(points) + max(is_target)")
    )
    return not nodes.filter("roles > 1").count()
