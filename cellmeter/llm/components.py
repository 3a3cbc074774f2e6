"""Connected components of a graph with 64-bit integer node ids, computed by iterative task-local contraction."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.folders import Workspace
from cellmeter.llm.arrays import mix64
from cellmeter.llm.tasks import chunk_by_size, map_partitions
from cellmeter.operators.graph import contract_edges
from cellmeter.operators.joins import lookup

EDGES_PER_TASK = 1 << 20


def min_component_labels(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[sources] != roots[targets]
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
    return roots


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``source`` or ``target`` to a ``group``, the representative node of its component.

    In each iteration, tasks compute components over a bounded number of edges, and every node is assigned to the
    lowest-ranked node that any task connects it to. These groups become the next iteration's nodes. Ranks are
    re-randomized every time, so even a chain shrinks by a constant fraction per iteration. Each iteration is saved to
    the workspace, and there is no limit on component size.
    """
    edges = workspace.save(edges)
    num_edges, labels = edges.count(), None
    for step in count(1):
        partitioned = edges.repartition(max(1, math.ceil(num_edges / edges_per_task)))
        candidates = map_partitions(
            partitioned,
            partial(_propose_component_labels, step, edges_per_task),
            "node long, group long, rank long",
        )
        groups = workspace.save(
            candidates.groupBy("node").agg(F.min_by("group", "rank").alias("group"))
        )
        labels = (
            groups
            if labels is None
            else workspace.save(_propagate_labels(labels, groups))
        )
        if num_edges <= edges_per_task:
            break
        edges = workspace.save(contract_edges(edges, groups).distinct())
        num_edges = edges.count()
    return labels


def _propagate_labels(labels: DataFrame, groups: DataFrame) -> DataFrame:
    updates = groups.select(F.col("node").alias("group"), F.col("group").alias("later"))
    return lookup(labels, updates, ["group"], "left").select(
        "node", F.coalesce("later", "group").alias("group")
    )


def _propose_component_labels(
    step: int, edges_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(batches, edges_per_task):
        edges = pa.concat_batches(chunk)
        endpoints = np.concatenate(
            [edges["source"].to_numpy(), edges["target"].to_numpy()]
        )
        endpoint_ranks = mix64(mix64(endpoints.view(np.uint64)) + step).view(np.int64)
        ranks, first_indices, inverse = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = min_component_labels(*inverse.reshape(2, -1), len(ranks))
        yield pa.record_batch(
            {"node": nodes, "group": nodes[roots], "rank": ranks[roots]}
        )
