"""The eleven dashboard cards: four KPIs in one row, two monthly series and five tables.

Cards aggregate the processed orders because the published results lack the date, mechanic and
status columns that the filters need. They do not join to the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from pitlake.functions import money
from pitlake.functions.status import has_completed_prefix
from pitlake.operators.frames import alias_columns
from pitlake.plans.dashboard import headline
from pitlake.plans.dashboard.filters import NO_FILTERS, Filters
from pitlake.plans.results import summaries


def kpis(orders: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return exactly one row of KPIs. The completion rate is relative to the filtered orders."""
    with_counters = orders.where(filters.condition()).withColumns(
        headline.build_order_counters()
    )
    return with_counters.agg(*alias_columns(headline.sum_counters())).select(
        *headline.figures()
    )


def monthly_revenue(orders: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return revenue, order count and average order value for each month with completed orders."""
    monthly_totals = summaries.by_month(_filter_concluded_orders(orders, filters))
    return monthly_totals.select(
        "ano", "mes", "receita_total", "total_ordens", "ticket_medio"
    )


def monthly_mix(orders: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return monthly labour and spare parts revenue, including charges with no part name."""
    labour_revenue = money.rounded_total(col("valor_servico")).alias("receita_servicos")
    spares_revenue = money.rounded_total(zeroifnull("valor_peca")).alias(
        "receita_pecas"
    )
    monthly_totals = (
        _filter_concluded_orders(orders, filters)
        .groupBy("ano", "mes")
        .agg(labour_revenue, spares_revenue)
    )
    return monthly_totals.orderBy("ano", "mes")


def top_services(
    orders: DataFrame, filters: Filters = NO_FILTERS, places: int = 20
) -> DataFrame:
    """Return the top services by revenue from completed orders."""
    ranking = summaries.rank_by_revenue(
        _filter_concluded_orders(orders, filters), "servico"
    )
    return ranking.limit(places).drop("media_dias")


def top_mechanics(
    orders: DataFrame, filters: Filters = NO_FILTERS, places: int = 10
) -> DataFrame:
    """Return the top mechanics by revenue from completed orders."""
    ranking = summaries.rank_by_revenue(
        _filter_concluded_orders(orders, filters), "mecanico"
    )
    return ranking.limit(places).drop("media_dias")


def payment_methods(orders: DataFrame, filters: Filters = NO_FILTERS) -> DataFrame:
    """Return completed order count and revenue per payment method, most used first."""
    ranking = summaries.rank_by_volume(
        _filter_concluded_orders(orders, filters), "pagamento"
    )
    return ranking.select("pagamento", "total_ordens", "receita_total")


def top_customers(
    orders: DataFrame, filters: Filters = NO_FILTERS, places: int = 20
) -> DataFrame:
    """Return the top customers by completed visits, breaking ties by spend."""
    visits = summaries.aggregate_customer_visits(
        _filter_concluded_orders(orders, filters)
    )
    return summaries.get_top_customers(visits.drop("ticket_medio"), places)


def top_spares(
    orders: DataFrame, filters: Filters = NO_FILTERS, places: int = 20
) -> DataFrame:
    """Return the most used spares. Unlike the published result, only completed orders count."""
    spare_usage = summaries.aggregate_spare_usage(
        _filter_concluded_orders(orders, filters)
    )
    return summaries.get_top_spares(spare_usage, places).withColumnRenamed(
        "peca_utilizada", "peca"
    )


def _filter_concluded_orders(orders: DataFrame, filters: Filters) -> DataFrame:
    return orders.where(filters.condition() & has_completed_prefix())


# Cards in dashboard order, keyed by export name.
CARDS = {
    "card_kpis": kpis,
    "card_receita_mensal": monthly_revenue,
    "card_composicao_mensal": monthly_mix,
    "card_receita_por_servico": top_services,
    "card_top_mecanicos": top_mechanics,
    "card_formas_pagamento": payment_methods,
    "card_clientes_recorrentes": top_customers,
    "card_pecas_mais_utilizadas": top_spares,
}
