"""Spark session setup for the CLI, and temporary configuration overrides for individual steps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Combined with shuffle reuse, this Spark 4.1 optimization can incorrectly split a group in two.
    "spark.sql.unionOutputPartitioning": "false",
    # Recording the Python call site of every column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run many plans concurrently, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "pitlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def settings_held(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action in the block. Use for steps that persist results."""
    return settings_held(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
