"""The processed layer: one folder of typed Parquet files per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import Entity
from pitlake.sources.counting import write_and_count
from pitlake.sources.locations import child
from pitlake.sources.parquet import (
    cluster_by_month,
    overwrite,
    overwrite_by_month,
    read_parquet,
)


def write_processed(
    df: DataFrame, base_path: str, entity: Entity, by_month: bool = False
) -> int:
    """Overwrite the entity's folder and return the number of rows written.

    With ``by_month``, orders and movements are partitioned by ``ano`` and ``mes``. This adds a
    shuffle on write but enables partition pruning for queries that filter by period.
    """
    folder = child(base_path, entity.name)
    if by_month and entity.has_months:
        return write_and_count(cluster_by_month(df), folder, overwrite_by_month)
    return write_and_count(df, folder, overwrite)


def read_processed(spark: SparkSession, base_path: str, entity: Entity) -> DataFrame:
    """Read the entity's processed table, whether or not it is partitioned by month."""
    return read_parquet(spark, entity.processed_schema, child(base_path, entity.name))
