"""Approximate queries over a folder of raw tables or a processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning import cleaned
from pitlake.plans.sketches import audiences, distributions
from pitlake.sources.parquet import overwrite_table
from pitlake.sources.workspace import new_folder


def approx_active_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a sketch per service and month, then estimate distinct customers for each period."""
    sketches = audiences.build_monthly_service_sketches(cleaned.orders(spark, folder))
    return audiences.active_customers(
        overwrite_table(sketches, target or new_folder(spark, "sketches"))
    )


def approx_returning_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a sketch per quarter, then estimate the customer overlap of each pair of quarters."""
    sketches = audiences.build_quarterly_sketches(cleaned.orders(spark, folder))
    return audiences.estimate_returning_customers(
        overwrite_table(sketches, target or new_folder(spark, "sketches"))
    )


def approx_ticket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value and duration percentiles per service and year."""
    return distributions.estimate_ticket_quantiles(cleaned.orders(spark, folder))


def approx_frequent_spares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which spares appear in at least 0.5 percent of each year's orders with a spare."""
    return distributions.estimate_frequent_spares(cleaned.orders(spark, folder))
