"""Pricing anomalies: mistyped labour prices and spares sold below cost."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from pitlake.functions import money
from pitlake.functions.status import is_completed
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.ranks import exact_quantiles
from pitlake.operators.skew import skew_aware_join

_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def find_price_outliers(orders: DataFrame, factor: int = 3) -> DataFrame:
    """Find orders whose labour price is an outlier for their service and year.

    Outliers are prices above ``q3 * factor`` or below ``q1 / factor``.
    """
    group_keys = ["servico", "ano"]
    price = col("valor_servico")
    prices = materialize_if_expensive(
        orders.select("ordem_id", *group_keys, price).dropna(subset="servico")
    )
    quartiles = exact_quantiles(prices, group_keys, "valor_servico", _QUARTILES)
    q1, q3 = col("q1"), col("q3")
    is_high_outlier = (price > q3) & money.exceeds_multiple(price, factor, q3)
    is_low_outlier = (price < q1) & money.exceeds_multiple(q1, factor, price)
    return (
        skew_aware_join(prices, quartiles, group_keys)
        .where(is_high_outlier | is_low_outlier)
        .select(
            *prices.columns,
            q1,
            q3,
            when(price > q3, "high").otherwise("low").alias("side"),
        )
    )


def summarize_undercharged_spares(orders: DataFrame, spares: DataFrame) -> DataFrame:
    """Summarize completed orders that billed a spare below cost, per mechanic and year.

    Orders have no quantity, so the charge is compared with the cost of one unit and ``shortfall``
    is a lower bound on the loss. Missing or unparseable charges are counted in ``unknown_charges``
    and not treated as losses. Spares missing from the catalogue are excluded.
    """
    charges = (
        orders.where(is_completed())
        .select("mecanico", "ano", col("peca_utilizada").alias("peca_id"), "valor_peca")
        .dropna(subset="peca_id")
    )
    charge = col("valor_peca")
    cost = col("preco_custo")
    shortfall = money.rounded_total(when(charge < cost, cost), -charge)
    return (
        skew_aware_join(charges, spares.select("peca_id", cost), ["peca_id"])
        .groupBy("mecanico", "ano")
        .agg(
            count("*").alias("orders_with_spare"),
            count_if(charge.isNull()).alias("unknown_charges"),
            count_if(charge < cost).alias("undercharged_orders"),
            zeroifnull(shortfall).alias("shortfall"),
        )
    )
