"""Market basket and purchase sequence analysis for services."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    size,
    struct,
)

from pitlake.functions.status import is_completed
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.ordered import Lead, OrderedGroups
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize

_SERVICES_PER_SALT = 100
_BUNDLE_SCHEMA = "services string, bundle_size int, baskets bigint, support double"


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null service."""
    return orders.where(is_completed() & col("servico").isNotNull())


def count_shared_customers(customer_services: DataFrame) -> DataFrame:
    """Count shared customers per ordered service pair, given distinct (customer, service) rows.

    The cost per customer scales with distinct services rather than orders, and every counted pair
    is a row of the result. Pairs are partially aggregated in the join task before any shuffle,
    and customers with many services are salted across several tasks.
    """
    left, right = (
        customer_services.select("cliente_id", col("servico").alias(name))
        for name in ("service_a", "service_b")
    )
    return (
        skew_aware_join(left, right, ["cliente_id"], rows_per_salt=_SERVICES_PER_SALT)
        .where(col("service_a") != col("service_b"))
        .groupBy("service_a", "service_b")
        .agg(count("*").alias("customers_both"))
    )


def compute_cross_sell_metrics(orders: DataFrame) -> DataFrame:
    """Compute confidence and lift for each association rule "service A -> service B"."""
    customer_services = materialize(
        filter_purchases(orders).select("cliente_id", "servico").distinct()
    )
    buyer_counts = customer_services.groupBy("servico").count()
    total_customers = customer_services.agg(count_distinct("cliente_id")).scalar()
    pairs = count_shared_customers(customer_services)
    for side in ("a", "b"):
        service_col = f"service_{side}"
        pairs = pairs.join(
            buyer_counts.toDF(service_col, f"buyers_{side}"), service_col
        )
    confidence = col("customers_both") / col("buyers_a")
    return pairs.select(
        "service_a",
        "service_b",
        "customers_both",
        confidence.alias("confidence"),
        (confidence / (col("buyers_b") / total_customers)).alias("lift"),
    )


def transitions(orders: DataFrame) -> DataFrame:
    """Compute transition count, probability and mean gap for customers' consecutive services."""
    visits = filter_purchases(orders).select(
        "cliente_id", "data_entrada", "ordem_id", "servico"
    )
    histories = OrderedGroups.of(
        materialize_if_expensive(visits), ["cliente_id"], ["data_entrada", "ordem_id"]
    )
    transition_stats = materialize(
        histories.measure(next=Lead(struct("servico", "data_entrada")))
        .rows.where(col("next").isNotNull())
        .groupBy(
            col("servico").alias("from_service"),
            col("next.servico").alias("to_service"),
        )
        .agg(
            count("*").alias("transitions"),
            avg(datediff("next.data_entrada", "data_entrada")).alias("mean_days"),
        )
    )
    outgoing_totals = transition_stats.groupBy("from_service").agg(
        F.sum("transitions").alias("leaving")
    )
    probability = col("transitions") / col("leaving")
    return skew_aware_join(transition_stats, outgoing_totals, ["from_service"]).select(
        "from_service",
        "to_service",
        "transitions",
        probability.alias("probability"),
        "mean_days",
    )


def find_frequent_bundles(
    orders: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or more services, with one basket per customer and year."""
    spark = orders.sparkSession
    basket_keys = ["cliente_id", "ano"]
    items = materialize(
        filter_purchases(orders).select(*basket_keys, "servico").distinct()
    )
    total_baskets = items.select(*basket_keys).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    # Infrequent services cannot be in a frequent itemset. Pruning them caps basket size at the mean
    # size divided by the minimum support, even for a fleet customer with many service spellings.
    frequent_services = (
        items.groupBy("servico").count().where(col("count") >= min_count)
    )
    baskets = materialize(
        skew_aware_join(items, frequent_services, ["servico"], "semi")
        .groupBy(*basket_keys)
        .agg(collect_list("servico").alias("items"))
        .where(size("items") > 1)
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        return spark.createDataFrame([], _BUNDLE_SCHEMA)

    # FP-growth rounds its count threshold up, so subtract 0.5 to get exactly min_count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.where(size("items") > 1).select(
        array_join(array_sort("items"), " + ").alias("services"),
        size("items").alias("bundle_size"),
        col("freq").alias("baskets"),
        (col("freq") / total_baskets).alias("support"),
    )
