"""Refresh the whole lake: raw to processed to results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from pitlake.jobs.clean import clean_lake
from pitlake.jobs.publish import publish_results
from pitlake.sources.locations import require_disjoint_paths


def refresh_lake(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    results_path: str,
    by_month: bool = False,
    on_layer_done: Callable[
        [str, dict[str, int]], None
    ] = lambda layer, row_counts: None,
    split_files: bool = False,
) -> dict[str, int]:
    """Rebuild all ten outputs and return their row counts, also reporting them after each layer.

    The refresh is idempotent: each output is fully overwritten and depends only on the raw layer,
    so rerunning after a failure at any point gives the same result as an uninterrupted run.
    """
    require_disjoint_paths(
        spark, raw=raw_path, processed=processed_path, results=results_path
    )
    entity_counts = clean_lake(spark, raw_path, processed_path, by_month, split_files)
    processed_counts = {
        name: counts.rows_written for name, counts in entity_counts.items()
    }
    on_layer_done("processed", processed_counts)
    result_counts = publish_results(spark, processed_path, results_path)
    on_layer_done("results", result_counts)
    return processed_counts | result_counts
