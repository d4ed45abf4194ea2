"""Stock reports over a folder of raw tables or a processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning import cleaned
from pitlake.plans.stock import balances, fifo, purchasing, traceability


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the recorded stock of each known spare part against its movements."""
    return balances.reconcile_stock(
        cleaned.spares(spark, folder), cleaned.movements(spark, folder)
    )


def stock_daily_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Report receipts, issues and closing balance per spare part for each day with movements."""
    return balances.build_daily_ledger(cleaned.movements(spark, folder))


def stock_monthly_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the month-end stock value per category."""
    return balances.compute_monthly_valuation(
        cleaned.spares(spark, folder), cleaned.movements(spark, folder)
    )


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Report the start, end and largest shortfall of each spare part's stockout periods."""
    return balances.find_stockout_periods(cleaned.movements(spark, folder))


def stock_fifo_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Report days in stock and remaining units per receipt, assuming FIFO consumption."""
    return fifo.compute_fifo_aging(cleaned.movements(spark, folder))


def critical_spares(spark: SparkSession, folder: str) -> DataFrame:
    """List spare parts to reorder (under 30 days of cover) with their waiting order counts."""
    return purchasing.find_critical_spares(
        cleaned.spares(spark, folder),
        cleaned.movements(spark, folder),
        cleaned.orders(spark, folder),
    )


def dead_stock(spark: SparkSession, folder: str) -> DataFrame:
    """List spare parts to return (in stock but not issued for a year) with their stock value."""
    return purchasing.find_dead_stock(
        cleaned.spares(spark, folder), cleaned.movements(spark, folder)
    )


def spares_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify spare parts by revenue contribution: high (A), medium (B) or long tail (C)."""
    return purchasing.assign_abc_classes(cleaned.orders(spark, folder))


def supplier_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchases and sole-source dependency per supplier and year."""
    return purchasing.summarize_supplier_purchases(
        cleaned.spares(spark, folder), cleaned.movements(spark, folder)
    )


def orders_without_stock_issue(spark: SparkSession, folder: str) -> DataFrame:
    """List completed orders whose spare part has no stock issue during the service period."""
    return traceability.find_orders_without_issue(
        cleaned.orders(spark, folder), cleaned.movements(spark, folder)
    )


def order_supplier_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each order's spare part to its most likely delivery and supplier, for recalls."""
    return traceability.trace_suppliers(
        cleaned.orders(spark, folder), cleaned.movements(spark, folder)
    )
