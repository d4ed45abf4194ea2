"""The six business reports over a folder of raw tables or a processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning import cleaned
from pitlake.plans.results import reports


def receita_por_servico(spark: SparkSession, folder: str) -> DataFrame:
    """Rank services by revenue, with order count, average order value and average duration."""
    return reports.revenue_by_service(cleaned.orders(spark, folder))


def receita_mensal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly count, revenue and average value of completed orders."""
    return reports.monthly_revenue(cleaned.orders(spark, folder))


def top_mecanicos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 mechanics by revenue from completed orders."""
    return reports.top_mechanics(cleaned.orders(spark, folder))


def clientes_recorrentes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 registered customers by visit count, with location and vehicle."""
    return reports.recurring_customers(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder)
    )


def pecas_mais_utilizadas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 catalogued spares by order count, with prices and margin."""
    return reports.most_used_spares(
        cleaned.orders(spark, folder), cleaned.spares(spark, folder)
    )


def formas_pagamento(spark: SparkSession, folder: str) -> DataFrame:
    """Rank payment methods by order count, with revenue and average order value."""
    return reports.payment_methods(cleaned.orders(spark, folder))
