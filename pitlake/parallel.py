"""Run independent Spark actions concurrently so that small jobs do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Mapping[str, Item]
) -> dict[str, Outcome]:
    """Call ``func`` on each named item concurrently. A failure is raised after all calls finish."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), item)
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}
