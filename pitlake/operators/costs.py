"""Cost-based decisions that use a DataFrame's optimized plan and statistics."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from pitlake.sources.workspace import materialize

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate"}


def get_broadcast_threshold(df: DataFrame) -> int:
    """The ``autoBroadcastJoinThreshold`` of the rows' session in bytes; negative if it is off."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size for the rows is within ``autoBroadcastJoinThreshold``."""
    size_bytes = int(str(_get_optimized_plan(df).stats().sizeInBytes()))
    return size_bytes <= get_broadcast_threshold(df)


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is cheap to recompute.

    Plain table scans, such as reads of the processed layer, are cheaper to repeat. Plans that need
    a shuffle, such as raw tables cleaned on read, are computed once and materialized.
    """
    return df if _get_source_node(df).children().isEmpty() else materialize(df)


def is_large_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a deterministic batch file scan above the broadcast threshold."""
    return (
        not df.isStreaming
        and _get_source_node(df).nodeName() == "LogicalRelation"
        and _get_optimized_plan(df).deterministic()
        and not fits_broadcast(df)
    )


def _get_source_node(df: DataFrame) -> JavaObject:
    node = _get_optimized_plan(df)
    while node.nodeName() in _NARROW_PLAN_NODES:
        node = node.child()
    return node


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
