"""Distinct customer counts estimated from stored sketches, without rescanning orders.

HyperLogLog and theta sketches both have a standard error of about 0.8 percent and are exact at low
cardinalities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from pitlake.functions.months import month_label
from pitlake.functions.status import is_completed
from pitlake.operators.series import latest
from pitlake.plans.customers.baskets import filter_purchases

_LOG2_SKETCH_SIZE = 14


def build_monthly_service_sketches(orders: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of customers per service and month."""
    return (
        filter_purchases(orders)
        .groupBy("servico", "ano", "mes")
        .agg(
            count("*").alias("total_ordens"),
            hll_sketch_agg("cliente_id", _LOG2_SKETCH_SIZE).alias("sketch"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers per service by month, year and all time."""
    periods = array(month_label(), format_string("%04d", "ano"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("servico", "period")
        .agg(
            F.sum("total_ordens").alias("total_ordens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def build_quarterly_sketches(orders: DataFrame) -> DataFrame:
    """Build a theta sketch of customers per quarter.

    Unlike HyperLogLog, theta sketches support intersection.
    """
    return (
        orders.where(is_completed())
        .groupBy(trunc("data_entrada", "quarter").alias("quarter"))
        .agg(theta_sketch_agg("cliente_id", _LOG2_SKETCH_SIZE).alias("sketch"))
    )


def estimate_returning_customers(sketches: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of quarters."""
    months_to_latest = months_between(latest(sketches, "quarter"), "quarter_a").cast(
        "int"
    )
    return (
        sketches.toDF("quarter_a", "sketch_a")
        .withColumn("months_left", months_to_latest)
        .withColumn("ahead", explode(sequence(lit(0), "months_left", lit(3))))
        .where(col("ahead") > 0)
        .withColumn("quarter_b", add_months("quarter_a", "ahead"))
        .join(sketches.toDF("quarter_b", "sketch_b"), "quarter_b")
        .select(
            "quarter_a",
            "quarter_b",
            theta_sketch_estimate(
                theta_union("sketch_a", "sketch_b", _LOG2_SKETCH_SIZE)
            ),
            theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")),
        )
        .toDF("quarter_a", "quarter_b", "customers_either", "customers_both")
    )
