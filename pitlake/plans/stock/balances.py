"""Stock balances over time.

Movements are first aggregated per spare and day or month, so each window partition is bounded by
the number of periods, regardless of how many movements a spare has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from pitlake.functions.months import month_number, year_and_month
from pitlake.sources.workspace import materialize


def units_in() -> Column:
    """Return a movement's inbound quantity, or 0 if it is outbound."""
    return greatest("quantidade_signed", lit(0))


def units_out() -> Column:
    """Return a movement's outbound quantity as a positive number, or 0 if it is inbound."""
    return greatest(-col("quantidade_signed"), lit(0))


def issues(movements: DataFrame) -> DataFrame:
    """Return outbound stock movements with a non-null date."""
    return movements.where(col("data").isNotNull() & (col("quantidade_signed") < 0))


def build_daily_ledger(movements: DataFrame) -> DataFrame:
    """Compute units in, units out and closing balance per spare and non-null movement date."""
    net_units = col("units_in") - col("units_out")
    return (
        movements.dropna(subset="data")
        .groupBy("peca_id", "data")
        .agg(F.sum(units_in()).alias("units_in"), F.sum(units_out()).alias("units_out"))
        .withColumn(
            "balance",
            F.sum(net_units).over(Window.partitionBy("peca_id").orderBy("data")),
        )
    )


def find_stockout_periods(movements: DataFrame) -> DataFrame:
    """Find runs of consecutive movement dates on which a spare's closing balance was <= 0."""
    in_stock = col("balance") > 0
    prior_days_window = (
        Window.partitionBy("peca_id")
        .orderBy("data")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Gaps and islands: a stockout's days and its restock day share a count of prior in-stock days.
    period_id = count_if(in_stock).over(prior_days_window)
    return (
        build_daily_ledger(movements)
        .withColumn("spell", period_id)
        .groupBy("peca_id", "spell")
        .agg(
            F.min("data").alias("out_from"),
            F.max(when(in_stock, col("data"))).alias("restocked_on"),
            F.min("balance").alias("lowest_balance"),
        )
        .where(col("lowest_balance") <= 0)
        .withColumn("days_out", datediff("restocked_on", "out_from"))
        .select("peca_id", "out_from", "restocked_on", "days_out", "lowest_balance")
    )


def reconcile_stock(spares: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile catalogue stock levels with the sum of all movements, including undated ones."""
    catalogue_stock = spares.select(
        "peca_id", "estoque_atual", lit(True).alias("catalogued")
    )
    balances = movements.groupBy("peca_id").agg(
        F.sum("quantidade_signed").alias("balance")
    )
    difference = col("estoque_atual") - col("balance")
    status = (
        when(col("catalogued").isNull(), "not_in_catalogue")
        .when(difference.isNull(), "no_figure")
        .when(difference == 0, "match")
        .when(difference > 0, "surplus")
        .otherwise("shortage")
    )
    return (
        catalogue_stock.join(balances, "peca_id", "full")
        .fillna(0, "balance")
        .withColumns({"difference": difference, "verdict": status})
        .drop("catalogued")
    )


def compute_monthly_valuation(spares: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the month-end value of catalogued stock at cost, per category.

    Each balance is forward-filled until the spare's next month with a movement. Balances with the
    same validity interval are aggregated before being exploded to one row per month.
    """
    monthly = (
        movements.dropna(subset="data")
        .groupBy("peca_id", month_number().alias("month"))
        .agg(F.sum("quantidade_signed").alias("net"))
        .join(spares.select("peca_id", "categoria", "preco_custo"), "peca_id")
    )
    spare_window = Window.partitionBy("peca_id").orderBy("month")
    balance = col("balance")
    intervals = materialize(
        monthly.withColumn("balance", greatest(F.sum("net").over(spare_window), lit(0)))
        .withColumn("until", lead("month").over(spare_window) - 1)
        .groupBy("categoria", col("month").alias("since"), "until")
        .agg(
            count_if(balance > 0).alias("spares_in_stock"),
            F.sum(balance).alias("units"),
            F.sum(balance * col("preco_custo")).alias("stock_value"),
        )
    )
    all_months = intervals.agg(sequence(F.min("since"), F.max("since"))).scalar()
    # Every category has an open-ended interval. Expand it to all months so the output has no gaps.
    months = coalesce(sequence("since", "until"), all_months)
    in_interval = col("month") >= col("since")
    return (
        intervals.withColumn("months", months)
        .withColumn("month", explode("months"))
        .groupBy("categoria", *year_and_month(col("month")))
        .agg(
            *(
                F.sum(when(in_interval, col(name)).otherwise(0)).alias(name)
                for name in ("spares_in_stock", "units", "stock_value")
            )
        )
    )
