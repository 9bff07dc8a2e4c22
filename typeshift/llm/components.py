"""Distributed connected components using repeated partition-local graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, sort_array

from typeshift.llm.arrays import mix64
from typeshift.llm.execution import Batches, Columns, map_batches, store
from typeshift.operators.joins import lookup_join

# Maximum number of edges that a task holds in memory at once.
MAX_EDGES_PER_TASK = 500_000

_ROOTS_SCHEMA = "node long, root long"


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the minimum member id in each member's connected component.

    Any number of members can share a graph node, and each edge connects ``node`` to ``other``.
    A member with a null ``node`` forms its own component.
    """
    with_roots = lookup_join(members, find_roots(edges), "node", row_id=id_column)
    with_roots = store(
        with_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    min_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("smallest"), expr("count(*) n")
    )
    min_ids = store(min_ids.filter("n > 1").drop("n"), "smallest")
    labelled = lookup_join(with_roots, min_ids, "root", row_id=id_column)
    component_id = coalesce("smallest", id_column).alias("component_id")
    return labelled.select(*members.drop("node").columns, component_id)


def find_roots(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each connected ``node`` to a ``root`` shared by its entire component.

    Each task contracts the edges in its partition. When tasks assign different roots to a node,
    those roots are connected in a smaller graph, which is solved recursively until it fits in one
    task. Edges are range-partitioned, so high-degree nodes do not cause skew.
    """
    edges = store(edges.select("node", "other").filter("node != other"), "links")
    n_edges = edges.count()

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        if edge_batches := list(batches):
            endpoints = np.stack(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(edge_batches).columns
                ]
            )
            # Randomizing the node order at each level eliminates about half the nodes of a path.
            _, first_indices, ranks = np.unique(
                mix64(endpoints + level), return_index=True, return_inverse=True
            )
            nodes = endpoints.ravel()[first_indices]
            yield nodes, nodes[
                merge_labels(np.arange(len(nodes)), *ranks.reshape(endpoints.shape))
            ]

    if n_edges <= task_links:
        return store(
            map_batches(edges.coalesce(1), contract_partition, _ROOTS_SCHEMA), "roots"
        )
    symmetric_edges = edges.union(edges.select("other", "node"))
    partitioned = symmetric_edges.repartitionByRange(
        -(-2 * n_edges // task_links), "node", "other"
    )
    local_roots = store(
        map_batches(partitioned, contract_partition, _ROOTS_SCHEMA), "proposals"
    )
    candidate_roots = local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )
    candidate_roots = store(candidate_roots, "roots")
    roots = candidate_roots.selectExpr("node", "roots[0] AS root")
    conflicts = candidate_roots.filter("size(roots) > 1")
    if conflicts.isEmpty():
        return roots
    contracted_edges = conflicts.selectExpr(
        "roots[0] AS node", "explode(roots) AS other"
    ).distinct()
    merged_roots = find_roots(contracted_edges, task_links, level + 1).toDF(
        "root", "merged"
    )
    roots = lookup_join(roots, merged_roots, "root", row_id="node")
    return store(roots.selectExpr("node", "coalesce(merged, root) AS root"), "roots")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``/``right`` pair, labelling each set by its minimum index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
