"""Order aggregations and rankings shared by the batch reports and the dashboard cards.

Callers are responsible for filtering orders. Every sort uses the grouping key as its final
tiebreaker, so rankings are deterministic. Applying a limit to a ranking turns the global sort
into a per-task top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last

from pitlake.functions import money


def aggregate_revenue(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute order count, revenue, average order value and average duration per group."""
    totals = orders.groupBy(*keys).agg(
        count("*").alias("total_ordens"),
        money.total_cents("valor_total").alias("cents"),
        F.sum("dias_servico").alias("days"),
    )
    return totals.select(
        *keys,
        "total_ordens",
        money.cents_to_reais("cents").alias("receita_total"),
        money.mean_of_cents(totals.cents, totals.total_ordens).alias("ticket_medio"),
        money.rounded_ratio(totals.days, totals.total_ordens, places=1).alias(
            "media_dias"
        ),
    )


def aggregate_customer_visits(orders: DataFrame) -> DataFrame:
    """Compute each customer's visit count, total and average spend, and first and last visit."""
    return orders.groupBy("cliente_id").agg(
        count("*").alias("total_visitas"),
        money.total("valor_total").alias("gasto_total"),
        money.mean("valor_total").alias("ticket_medio"),
        F.min("data_entrada").alias("primeira_visita"),
        F.max("data_entrada").alias("ultima_visita"),
    )


def aggregate_spare_usage(orders: DataFrame) -> DataFrame:
    """Compute the order count and total amount charged for each spare."""
    return (
        orders.dropna(subset="peca_utilizada")
        .groupBy("peca_utilizada")
        .agg(
            count("*").alias("total_uso"),
            money.rounded_total(col("valor_peca")).alias("receita_pecas"),
        )
    )


def rank_by_revenue(orders: DataFrame, key: str) -> DataFrame:
    """Aggregate orders by ``key`` and sort by revenue, descending."""
    return aggregate_revenue(orders, key).orderBy(desc("receita_total"), key)


def rank_by_volume(orders: DataFrame, key: str) -> DataFrame:
    """Aggregate orders by ``key`` and sort by order count, descending."""
    return aggregate_revenue(orders, key).orderBy(desc("total_ordens"), key)


def by_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders by month and sort chronologically."""
    return aggregate_revenue(orders, "ano", "mes").orderBy("ano", "mes")


def get_top_customers(visits: DataFrame, top_n: int) -> DataFrame:
    """Return the top rows of ``aggregate_customer_visits`` by visit count, then spend."""
    sort_keys = [desc("total_visitas"), desc("gasto_total"), "cliente_id"]
    return visits.orderBy(*sort_keys).limit(top_n)


def get_top_spares(usage: DataFrame, top_n: int) -> DataFrame:
    """Return the top rows of ``aggregate_spare_usage`` by order count, then revenue."""
    sort_keys = [desc("total_uso"), desc_nulls_last("receita_pecas"), "peca_utilizada"]
    return usage.orderBy(*sort_keys).limit(top_n)
