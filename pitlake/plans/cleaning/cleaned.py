"""Load a folder's cleaned entity tables, which are the inputs to every report.

A processed layer (``<folder>/ordens/``) is read directly, so predicate pushdown and column pruning
apply to the Parquet scan. Raw tables (``<folder>/ordens.parquet``) are cleaned on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning.cleaners import (
    CUSTOMERS,
    MOVEMENTS,
    ORDERS,
    SPARES,
    Cleaner,
)
from pitlake.sources.locations import exists
from pitlake.sources.processed import read_processed
from pitlake.sources.tables import read_entity, get_table_path


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned ``clientes`` table."""
    return _load_cleaned(spark, folder, CUSTOMERS)


def spares(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned ``pecas`` table."""
    return _load_cleaned(spark, folder, SPARES)


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned ``ordens`` table."""
    return _load_cleaned(spark, folder, ORDERS)


def movements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned ``estoque`` table."""
    return _load_cleaned(spark, folder, MOVEMENTS)


def _load_cleaned(spark: SparkSession, folder: str, cleaner: Cleaner) -> DataFrame:
    entity = cleaner.entity
    if exists(spark, get_table_path(folder, entity.name)):
        return cleaner.clean(read_entity(spark, folder, entity))
    return read_processed(spark, folder, entity)
