"""Connected components by iterative graph contraction, without enumerating all pairs in a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pitlake.operators.frames import explode_records
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize, release, materialize_step


def group_linked_nodes(holdings: DataFrame) -> DataFrame:
    """Group nodes that are connected by shared links, directly or transitively.

    ``holdings`` has the non-null columns ``node`` and ``link``. The result has one row for each
    node that is linked to another: ``node``, the group's ``least_node`` and its ``group_size``.
    """
    labelled = materialize_step(_label_components, holdings)
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("least_node"), count("*").alias("group_size")
    )
    return skew_aware_join(labelled, groups, ["label"]).drop("label")


def _label_components(holdings: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    Nodes that choose the same neighbour are merged, which shrinks the graph by a constant factor
    per level (after Bögeholz, Brand and Todor, 2020). Labels are then propagated back through the
    levels to the original nodes.
    """
    levels = []
    edges = materialize_step(_build_star_edges, holdings)
    while not edges.isEmpty():
        levels.append(
            materialize_step(_choose_labels, _symmetrize_edges(edges), len(levels))
        )
        prev_edges = edges
        edges = materialize_step(_contract_graph, edges, levels[-1])
        release(prev_edges)
    labels = levels.pop() if levels else edges.toDF("node", "label")
    for level in reversed(levels):
        parent_labels = materialize(labels).toDF("label", "final")
        # A node with no parent label belongs to a component fully contracted at this level.
        labels = skew_aware_join(level, parent_labels, ["label"], "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _build_star_edges(holdings: DataFrame) -> DataFrame:
    """Build edges from each link's minimum node to the other nodes that share the link."""
    hubs = (
        holdings.groupBy("link")
        .agg(F.min("node").alias("low"), F.max("node").alias("last"))
        .where(col("low") != col("last"))
        .select("link", "low")
    )
    return _simplify_graph(
        skew_aware_join(holdings, hubs, ["link"]).withColumnRenamed("node", "high")
    )


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _simplify_graph(
        skew_aware_join(_symmetrize_edges(edges), labels, ["node"])
        .groupBy(least("node", "other"), greatest("node", "other"))
        .agg(F.min("label").alias("low"), F.max("label").alias("high"))
    )


def _simplify_graph(edges: DataFrame) -> DataFrame:
    return edges.select("low", "high").where("low != high").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    low, high = col("low"), col("high")
    return edges.select(
        explode_records([{"node": low, "other": high}, {"node": high, "other": low}])
    )


def _choose_labels(ends: DataFrame, seed: int) -> DataFrame:
    """Label each node with the highest-degree node among itself and its neighbours.

    Ties, which are common along paths, are broken by a hash that is reseeded at each level.
    """
    degrees = ends.groupBy("node").agg(count("*").alias("degree"))
    candidates = skew_aware_join(ends, degrees, ["node"]).unionByName(
        degrees.withColumn("other", col("node"))
    )
    priority = struct("degree", xxhash64("node", lit(seed)), "node")
    return (
        candidates.groupBy("other").agg(F.max(priority)["node"]).toDF("node", "label")
    )
