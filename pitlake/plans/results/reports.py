"""The six business reports, built from cleaned entities.

All reports except the spares ranking include only completed orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitlake.functions.status import is_completed
from pitlake.plans.results import summaries

_CUSTOMER_DETAIL_COLUMNS = [
    "nome",
    "cidade",
    "estado",
    "marca_veiculo",
    "modelo_veiculo",
]
_SPARE_DETAIL_COLUMNS = [
    "peca_id",
    "nome",
    "categoria",
    "preco_custo",
    "preco_venda",
    "margem_pct",
]


def revenue_by_service(orders: DataFrame) -> DataFrame:
    """Rank services by revenue, with order count, average order value and average duration."""
    return summaries.rank_by_revenue(orders.where(is_completed()), "servico")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value by entry month, omitting empty months."""
    return summaries.by_month(orders.where(is_completed())).drop("media_dias")


def top_mechanics(orders: DataFrame, places: int = 10) -> DataFrame:
    """Return the top mechanics by revenue. Orders with a null mechanic are ranked as one group."""
    return summaries.rank_by_revenue(orders.where(is_completed()), "mecanico").limit(
        places
    )


def payment_methods(orders: DataFrame) -> DataFrame:
    """Rank payment methods by order count, with revenue and average order value."""
    return summaries.rank_by_volume(orders.where(is_completed()), "pagamento").drop(
        "media_dias"
    )


def recurring_customers(
    orders: DataFrame, customers: DataFrame, places: int = 20
) -> DataFrame:
    """Return the top registered customers by visit count.

    Orders are aggregated to one row per customer before the join, which avoids skew.
    """
    visits = summaries.aggregate_customer_visits(orders.where(is_completed()))
    enriched_visits = visits.join(customers, "cliente_id").select(
        *visits.columns, *_CUSTOMER_DETAIL_COLUMNS
    )
    return summaries.get_top_customers(enriched_visits, places)


def most_used_spares(
    orders: DataFrame, spares: DataFrame, places: int = 20
) -> DataFrame:
    """Return the top catalogued spares by order count, including orders of any status."""
    usage = summaries.aggregate_spare_usage(orders)
    enriched_usage = usage.join(spares, usage.peca_utilizada == spares.peca_id)
    return summaries.get_top_spares(
        enriched_usage.select(*usage.columns, *_SPARE_DETAIL_COLUMNS), places
    )
