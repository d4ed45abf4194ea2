"""Queries that deduplicate or fully clean the raw tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import CLIENTES, ESTOQUE, ORDENS, PECAS
from pitlake.plans.cleaning.cleaners import CUSTOMERS, MOVEMENTS, ORDERS, SPARES
from pitlake.sources.tables import read_entity


def clean_clientes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per customer with a non-null name and a valid vehicle year."""
    return CUSTOMERS.clean(read_entity(spark, folder, CLIENTES))


def clean_pecas(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per spare part with price >= cost > 0, including its margin."""
    return SPARES.clean(read_entity(spark, folder, PECAS))


def clean_ordens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per valid order, with its total, duration, year and month."""
    return ORDERS.clean(read_entity(spark, folder, ORDENS))


def clean_estoque(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per valid stock movement; outbound signed quantities are negative."""
    return MOVEMENTS.clean(read_entity(spark, folder, ESTOQUE))


def dedup_clientes(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated raw customers, before validation."""
    return CUSTOMERS.deduplicate(read_entity(spark, folder, CLIENTES))


def dedup_pecas(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated raw spare parts, before validation."""
    return SPARES.deduplicate(read_entity(spark, folder, PECAS))


def dedup_ordens(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated raw orders, before validation."""
    return ORDERS.deduplicate(read_entity(spark, folder, ORDENS))


def dedup_estoque(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated raw stock movements, before validation."""
    return MOVEMENTS.deduplicate(read_entity(spark, folder, ESTOQUE))
