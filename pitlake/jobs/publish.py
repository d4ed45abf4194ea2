"""Jobs that publish result reports and dashboard cards as CSV from the processed layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import CLIENTES, ORDENS, PECAS
from pitlake.parallel import run_in_parallel
from pitlake.plans.dashboard.cards import CARDS
from pitlake.plans.dashboard.filters import NO_FILTERS, Filters
from pitlake.plans.results import reports
from pitlake.sources.locations import child, require_disjoint_paths
from pitlake.sources.processed import read_processed
from pitlake.sources.results import write_report


def plan_results(spark: SparkSession, processed_path: str) -> dict[str, DataFrame]:
    """Return lazy DataFrames for the six results, keyed by folder name."""
    orders, customers, parts = (
        read_processed(spark, processed_path, entity)
        for entity in (ORDENS, CLIENTES, PECAS)
    )
    return {
        "receita_por_servico": reports.revenue_by_service(orders),
        "receita_mensal": reports.monthly_revenue(orders),
        "top_mecanicos": reports.top_mechanics(orders),
        "clientes_recorrentes": reports.recurring_customers(orders, customers),
        "pecas_mais_utilizadas": reports.most_used_spares(orders, parts),
        "formas_pagamento": reports.payment_methods(orders),
    }


def plan_cards(
    spark: SparkSession, processed_path: str, filters: Filters = NO_FILTERS
) -> dict[str, DataFrame]:
    """Return a lazy DataFrame per dashboard card with ``filters`` applied, keyed by folder name."""
    orders = read_processed(spark, processed_path, ORDENS)
    return {name: build_card(orders, filters) for name, build_card in CARDS.items()}


def publish_results(
    spark: SparkSession, processed_path: str, results_path: str
) -> dict[str, int]:
    """Overwrite each result's folder with a single sorted CSV file and return the row counts."""
    require_disjoint_paths(spark, processed=processed_path, results=results_path)
    return _publish(spark, plan_results(spark, processed_path), results_path)


def publish_dashboard(
    spark: SparkSession,
    processed_path: str,
    exports_path: str,
    filters: Filters = NO_FILTERS,
) -> dict[str, int]:
    """Overwrite each card's export with a single sorted CSV file and return the row counts."""
    require_disjoint_paths(spark, processed=processed_path, exports=exports_path)
    return _publish(spark, plan_cards(spark, processed_path, filters), exports_path)


def export_card(
    spark: SparkSession,
    processed_path: str,
    exports_path: str,
    card: str,
    filters: Filters = NO_FILTERS,
) -> dict[str, int]:
    """Export one card like ``publish_dashboard``, without computing or modifying the others."""
    if card not in CARDS:
        raise ValueError(f"there is no card {card}; choose from {', '.join(CARDS)}")
    require_disjoint_paths(spark, processed=processed_path, exports=exports_path)
    orders = read_processed(spark, processed_path, ORDENS)
    return _publish(spark, {card: CARDS[card](orders, filters)}, exports_path)


def _publish(
    spark: SparkSession, plans: Mapping[str, DataFrame], target_path: str
) -> dict[str, int]:
    # Column pruning limits each scan to a few columns, which is cheaper than caching the orders.
    def write(name: str) -> int:
        return write_report(plans[name], child(target_path, name))

    return run_in_parallel(spark, write, {name: name for name in plans})
