"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import map_batches
from holdfast.llm.scratch import ScratchDirectory

EDGES_PER_TASK = 1 << 20


def _contract_local_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Replace a partition's edges with edges from each node to the smallest node in its local component."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = nodes != nodes[roots]
    yield nodes[non_root], nodes[roots][non_root]


def connected_components(
    edges: DataFrame, scratch: ScratchDirectory, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has two integer columns. Each iteration first contracts the edges within size-bounded partitions.
    Every node then takes its smallest neighbour as its parent and shortcuts to its grandparent, and its other
    edges are reassigned to the parents (Liu and Tarjan, 2019). Path lengths halve in each iteration, and the
    neighbours of a high-degree node are never collected in one place.
    """
    edges = scratch.store(edges.toDF("node", "root"))
    while True:
        num_partitions = math.ceil(edges.count() / links_per_task)
        if not num_partitions:
            return edges
        edges = scratch.store(
            map_batches(
                edges.repartition(num_partitions),
                _contract_local_edges,
                "node long, root long",
            )
        )
        if num_partitions == 1:
            return edges
        parents = scratch.store(edges.groupBy("node").agg(F.min("root").alias("root")))
        with_parents = scratch.store(
            edges.distinct()
            .join(parents.toDF("node", "parent"), "node")
            .join(parents.toDF("root", "above"), "root", "left")
        )
        if with_parents.filter("parent != root OR above IS NOT NULL").isEmpty():
            return parents
        next_edges = with_parents.selectExpr(
            "IF(parent = root, node, parent) AS node", "coalesce(above, root) AS root"
        )
        edges = next_edges.filter("node != root")
