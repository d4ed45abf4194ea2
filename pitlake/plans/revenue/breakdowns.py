"""Revenue from completed orders by payment method, region and vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number, trunc, when

from pitlake.functions import money
from pitlake.functions.status import is_completed
from pitlake.operators.skew import skew_aware_join

# Maps each cash flow output column to its ordens.pagamento value.
PAYMENT_COLUMNS = {
    "dinheiro": "Dinheiro",
    "debito": "Cartão débito",
    "credito": "Cartão crédito",
    "pix": "Pix",
}


def compute_cash_flow(orders: DataFrame) -> DataFrame:
    """Sum revenue by the month the vehicle left the shop, pivoted by payment method."""
    method = col("pagamento")
    method_filters = {
        column: method == name for column, name in PAYMENT_COLUMNS.items()
    }
    method_filters["outros"] = method.isNull() | ~method.isin(*PAYMENT_COLUMNS.values())
    return (
        orders.where(is_completed())
        .groupBy(trunc("data_saida", "month").alias("month_start"))
        .agg(
            *(
                money.sum_amount_where(condition, "valor_total").alias(name)
                for name, condition in method_filters.items()
            ),
            money.total("valor_total").alias("receita_total"),
        )
    )


def roll_up_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up customer count, order count and revenue to city, state and grand total.

    Each customer belongs to one city, so after aggregating to one row per customer the distinct
    counts are additive.
    """
    customer_totals = (
        orders.where(is_completed())
        .groupBy("cliente_id")
        .agg(
            count("*").alias("orders"), money.total_cents("valor_total").alias("cents")
        )
    )
    scope = (
        when(grouping("estado") == 1, "total")
        .when(grouping("cidade") == 1, "state")
        .otherwise("city")
    )
    return (
        customer_totals.join(customers, "cliente_id")
        .rollup(col("estado"), col("cidade"))
        .agg(
            scope.alias("scope"),
            count("*").alias("customers"),
            F.sum("orders").alias("total_ordens"),
            money.cents_to_reais(money.sum_cents("cents")).alias("receita_total"),
        )
        .select(
            "scope", "estado", "cidade", "customers", "total_ordens", "receita_total"
        )
    )


def rank_services_by_vehicle(
    orders: DataFrame, customers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each make and model's most frequent services, with average value and vehicle age."""
    vehicle_keys = ["marca_veiculo", "modelo_veiculo"]
    customer_service_totals = (
        orders.where(is_completed())
        .dropna(subset="servico")
        .groupBy("cliente_id", "servico")
        .agg(
            count("*").alias("orders"),
            money.total_cents("valor_total").alias("cents"),
            F.sum("ano").alias("years"),
        )
    )
    vehicles = customers.select("cliente_id", *vehicle_keys, "ano_veiculo").dropna(
        subset=vehicle_keys
    )
    vehicle_age_sum = col("years") - col("orders") * col("ano_veiculo")
    rank_window = Window.partitionBy(*vehicle_keys).orderBy(
        desc("total_ordens"), "servico"
    )
    return (
        skew_aware_join(customer_service_totals, vehicles, ["cliente_id"])
        .groupBy(*vehicle_keys, "servico")
        .agg(
            F.sum("orders").alias("total_ordens"),
            (money.sum_cents("cents") / F.sum("orders") / 100).alias("mean_ticket"),
            (F.sum(vehicle_age_sum) / F.sum("orders")).alias("mean_vehicle_age"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            *vehicle_keys,
            "place",
            "servico",
            "total_ordens",
            "mean_ticket",
            "mean_vehicle_age",
        )
    )
