"""Dashboard queries over a folder of raw tables or a processed layer."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitlake.functions.status import CANCELLED, COMPLETED
from pitlake.plans.cleaning import cleaned
from pitlake.plans.dashboard import cards, headline
from pitlake.plans.dashboard.filters import NO_FILTERS, Filters, get_filter_choices
from pitlake.sources.parquet import overwrite_table
from pitlake.sources.workspace import new_folder

FEATURED_MECHANIC = "Zefirão Quintalvo"
_FEATURED_YEAR = (date(2024, 3, 15), date(2025, 3, 14))
# One saved view per filter type, plus one that combines them.
SAVED_VIEWS = {
    "period": Filters(*_FEATURED_YEAR),
    "since": Filters(since=date(2025, 7, 1)),
    "until": Filters(until=date(1999, 12, 31)),
    "mechanic": Filters(mechanic=FEATURED_MECHANIC),
    "status": Filters(status=CANCELLED),
    "all": Filters(*_FEATURED_YEAR, mechanic=FEATURED_MECHANIC, status=COMPLETED),
}


def card_kpis(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the four KPIs: completed orders, completion rate, revenue and average order value."""
    return cards.kpis(cleaned.orders(spark, folder), filters)


def card_receita_mensal(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return monthly revenue, order count and average order value for completed orders."""
    return cards.monthly_revenue(cleaned.orders(spark, folder), filters)


def card_composicao_mensal(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return monthly revenue from completed orders, split into labor and parts."""
    return cards.monthly_mix(cleaned.orders(spark, folder), filters)


def card_receita_por_servico(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top 20 services by revenue."""
    return cards.top_services(cleaned.orders(spark, folder), filters)


def card_top_mecanicos(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the top 10 mechanics by revenue."""
    return cards.top_mechanics(cleaned.orders(spark, folder), filters)


def card_formas_pagamento(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return completed order count and revenue by payment method."""
    return cards.payment_methods(cleaned.orders(spark, folder), filters)


def card_clientes_recorrentes(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the 20 most frequent customers, including unregistered ones."""
    return cards.top_customers(cleaned.orders(spark, folder), filters)


def card_pecas_mais_utilizadas(
    spark: SparkSession, folder: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return the 20 most used parts in completed orders, including those not in the catalog."""
    return cards.top_spares(cleaned.orders(spark, folder), filters)


def cards_filtered(
    spark: SparkSession, folder: str, views: Mapping[str, Filters] = SAVED_VIEWS
) -> DataFrame:
    """Compare the KPIs across saved dashboard views."""
    return headline.compare_filters(cleaned.orders(spark, folder), views)


def dashboard_cube(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write KPIs pre-aggregated by month, mechanic and status so the dashboard avoids a scan."""
    return overwrite_table(
        headline.cube(cleaned.orders(spark, folder)),
        target or new_folder(spark, "cube"),
    )


def dashboard_filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the options for the dashboard's mechanic and status filters."""
    return get_filter_choices(cleaned.orders(spark, folder))
