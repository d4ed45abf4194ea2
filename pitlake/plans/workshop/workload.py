"""Workload metrics: concurrent orders, backlog aging and rework."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from pitlake.functions import money
from pitlake.functions.status import CANCELLED, is_completed, is_open
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.frames import explode_records
from pitlake.operators.series import latest
from pitlake.operators.skew import asof_join

# Inclusive upper bounds of the backlog age buckets, in days. Older orders go in a final bucket.
AGE_BUCKET_UPPER_BOUNDS = (7, 30, 90, 365)


def compute_peak_load(orders: DataFrame) -> DataFrame:
    """Compute each mechanic's peak concurrent orders and number of days with active orders.

    Uses a sweep line: each order emits +1 at check-in and -1 the day after check-out. The load is
    the running sum of daily net changes, so the cost does not depend on order duration.
    """
    start_event = {"day": col("data_entrada"), "change": lit(1)}
    end_event = {"day": date_add("data_saida", 1), "change": lit(-1)}
    window = Window.partitionBy("mecanico").orderBy("day")
    load = col("load")
    return (
        orders.where(col("mecanico").isNotNull() & ~col("status").eqNullSafe(CANCELLED))
        .select("mecanico", explode_records([start_event, end_event]))
        .groupBy("mecanico", "day")
        .agg(
            F.sum("change").alias("net"), count_if(col("change") > 0).alias("arrivals")
        )
        .withColumn("load", F.sum("net").over(window))
        .withColumn("lasts", datediff(lead("day").over(window), "day"))
        .groupBy("mecanico")
        .agg(
            F.sum("arrivals").alias("total_ordens"),
            F.max(load).alias("peak_orders"),
            min_by("day", struct(-load, "day")).alias("first_peak_day"),
            F.sum(when(load > 0, col("lasts"))).alias("busy_days"),
        )
    )


def summarize_backlog_by_age(orders: DataFrame) -> DataFrame:
    """Aggregate open orders by status and age bucket, as of the latest check-in of any order."""
    order_facts = materialize_if_expensive(
        orders.select(
            "status", "cliente_id", "data_entrada", "data_saida", "valor_total"
        )
    )
    return (
        order_facts.where(is_open())
        .withColumn("today", latest(order_facts, "data_entrada"))
        .groupBy(
            "status",
            _assign_age_bucket(datediff("today", "data_entrada")).alias("age_band"),
        )
        .agg(
            count("*").alias("total_ordens"),
            count_if(col("data_saida") < col("today")).alias("overdue_orders"),
            count_distinct("cliente_id").alias("customers"),
            money.total("valor_total").alias("open_value"),
        )
    )


def _assign_age_bucket(age: Column) -> Column:
    lower_bounds = [0, *(upper + 1 for upper in AGE_BUCKET_UPPER_BOUNDS)]
    buckets = (
        when(age <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, AGE_BUCKET_UPPER_BOUNDS)
    )
    return coalesce(*buckets, lit(f"{lower_bounds[-1]}+"))


def find_repeat_repairs(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Match completed orders to the customer's next same-service order within ``within_days``."""
    join_keys = ["cliente_id", "servico"]
    order_cols = [
        "ordem_id",
        *join_keys,
        "mecanico",
        "status",
        "data_entrada",
        "data_saida",
    ]
    service_orders = materialize_if_expensive(
        orders.dropna(subset="servico").select(*order_cols)
    )
    check_ins = service_orders.groupBy(
        *join_keys, col("data_entrada").alias("back_on")
    ).agg(F.min("ordem_id").alias("comeback_id"))
    completed_orders = service_orders.where(is_completed()).select(
        "ordem_id", *join_keys, "mecanico", date_add("data_saida", 1).alias("day_after")
    )
    return (
        asof_join(
            completed_orders, check_ins, join_keys, "day_after", "back_on", "forward"
        )
        .withColumn("days_between", datediff("back_on", "day_after") + 1)
        .where(col("days_between") <= within_days)
        .drop("day_after", "back_on")
    )
