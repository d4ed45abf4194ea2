"""Workshop reports over a folder of raw tables or a processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning import cleaned
from pitlake.plans.workshop import mechanics, status_history, workload
from pitlake.sources.tables import read_messages


def mechanic_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each mechanic's order value and duration against peers on the same service."""
    return mechanics.benchmark_mechanics(cleaned.orders(spark, folder))


def mechanic_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each mechanic's monthly completion and revenue rank, for performance reviews."""
    return mechanics.build_monthly_scorecard(cleaned.orders(spark, folder))


def mechanic_adjusted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Report each mechanic's mean service duration, adjusted for service mix."""
    return mechanics.adjusted_days(cleaned.orders(spark, folder))


def mechanic_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report each mechanic's peak concurrent orders and number of days with active orders."""
    return workload.compute_peak_load(cleaned.orders(spark, folder))


def open_order_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize open orders by age bucket, with pending revenue and customer counts."""
    return workload.summarize_backlog_by_age(cleaned.orders(spark, folder))


def comeback_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """List likely rework: repairs that the same customer ordered again within 30 days."""
    return workload.find_repeat_repairs(cleaned.orders(spark, folder))


def order_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize status transitions in the messages, with hours elapsed, to show bottlenecks."""
    return status_history.summarize_status_transitions(read_messages(spark, folder))
