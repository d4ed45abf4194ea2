"""Cluster near duplicates by computing connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, least

from pitlake.operators.components import group_linked_nodes
from pitlake.sources.workspace import materialize, release

EDGES_PER_TASK = 250_000


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the minimum node ID in each node's component.

    Tasks use this to emit one edge per node instead of every matching pair.
    """
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    return nodes, nodes[parent]


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the minimum ID in its connected component as ``least_node``.

    Edges are read from the ``one`` and ``other`` columns, ignoring self-loops. Small graphs (a few
    megabytes by default) run in a single task; larger ones use distributed graph contraction.
    """
    edges = materialize(edges.select("one", "other").where("one != other").distinct())
    if edges.count() > edges_per_task:
        endpoints = explode(array("one", "other")).alias("node")
        components = group_linked_nodes(
            edges.select(endpoints, least("one", "other").alias("link"))
        )
    else:
        components = edges.coalesce(1).mapInArrow(
            _find_partition_components, "node long, least_node long"
        )
    components = materialize(components.select("node", "least_node"))
    release(edges)
    return components


def _find_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(
            list(find_local_components(*endpoints)), ["node", "least_node"]
        )
