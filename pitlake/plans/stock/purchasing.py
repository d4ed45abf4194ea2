"""Purchasing analysis: reorder quantities, dead stock, ABC classes and supplier spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lit,
    when,
    zeroifnull,
)

from pitlake.functions import money
from pitlake.functions.status import STOCK_IN, WAITING_FOR_PART, is_completed
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.ordered import GroupSum, OrderedGroups, RunningSum
from pitlake.operators.series import latest
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.results.summaries import aggregate_spare_usage
from pitlake.plans.stock.balances import issues, units_out
from pitlake.sources.workspace import materialize

# A part gets the first class whose threshold exceeds the revenue share of all higher-ranked parts.
ABC_PERCENT = {"A": 80, "B": 95}


def find_critical_spares(
    spares: DataFrame,
    movements: DataFrame,
    orders: DataFrame,
    lookback_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Find spare parts with less than ``cover_days`` of stock at the recent rate of demand."""
    demand_col = f"units_{lookback_days}d"
    movement_facts = materialize_if_expensive(
        movements.select("peca_id", "data", "quantidade_signed")
    )
    demand = (
        issues(movement_facts)
        .where(col("data") > date_sub(latest(movement_facts, "data"), lookback_days))
        .groupBy("peca_id")
        .agg(F.sum(units_out()).alias(demand_col))
    )
    waiting_counts = (
        orders.where(col("status") == WAITING_FOR_PART)
        .groupBy(col("peca_utilizada").alias("peca_id"))
        .count()
    )
    on_hand = greatest("estoque_atual", lit(0))
    demand_units = col(demand_col)
    required_units = ceil(demand_units * cover_days / lookback_days)
    return (
        spares.join(demand, "peca_id")
        .where(on_hand < required_units)
        .join(waiting_counts, "peca_id", "left")
        .select(
            "peca_id",
            "fornecedor",
            on_hand.alias("on_hand"),
            demand_units,
            (on_hand.cast("bigint") * lookback_days / demand_units).alias(
                "days_of_cover"
            ),
            (required_units - on_hand).alias("reorder_units"),
            zeroifnull("count").alias("waiting_orders"),
        )
    )


def find_dead_stock(
    spares: DataFrame, movements: DataFrame, idle_days: int = 365
) -> DataFrame:
    """Find in-stock parts that were not issued in the ``idle_days`` up to the latest movement."""
    last_activity = materialize(
        movements.groupBy("peca_id").agg(
            F.max("data").alias("last_movement"),
            F.max(when(units_out() > 0, col("data"))).alias("last_issue"),
        )
    )
    on_hand = col("estoque_atual")
    days_since_issue = col("idle_days")
    return (
        spares.where(on_hand > 0)
        .join(last_activity, "peca_id", "left")
        .select(
            "peca_id",
            "categoria",
            "fornecedor",
            on_hand.alias("on_hand"),
            (on_hand * col("preco_custo")).alias("stock_value"),
            "last_issue",
            datediff(latest(last_activity, "last_movement"), "last_issue").alias(
                "idle_days"
            ),
        )
        .where(days_since_issue.isNull() | (days_since_issue >= idle_days))
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Rank spare parts with positive revenue and assign ABC classes by cumulative revenue share."""
    cents = money.cents("receita_pecas")
    spare_revenue = (
        aggregate_spare_usage(orders.where(is_completed()))
        .where(col("receita_pecas") > 0)
        .select(
            col("peca_utilizada").alias("peca_id"),
            "receita_pecas",
            (-cents).alias("behind"),
        )
    )
    exact, overflow = money.split_cents(cents)
    ranked = OrderedGroups.of(spare_revenue, [], ["behind", "peca_id"]).measure(
        place=RunningSum(lit(1)),
        so_far=RunningSum(exact),
        overall=GroupSum(exact),
        outsized_so_far=RunningSum(overflow),
        outsized_overall=GroupSum(overflow),
    )
    cumulative, totals = (
        (col(name), col(f"outsized_{name}")) for name in ("so_far", "overall")
    )

    def is_prior_share_below(percent: int) -> Column:
        components = zip(cumulative, (exact, overflow), totals)
        excess = (
            (running - value) * 100 - total * percent
            for running, value, total in components
        )
        return money.combine_cents(*excess) < 0

    class_cases = (
        when(is_prior_share_below(percent), name)
        for name, percent in ABC_PERCENT.items()
    )
    return ranked.rows.select(
        "peca_id",
        "receita_pecas",
        "place",
        (money.combine_cents(*cumulative) / money.combine_cents(*totals)).alias(
            "cumulative_share"
        ),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )


def summarize_supplier_purchases(spares: DataFrame, movements: DataFrame) -> DataFrame:
    """Aggregate yearly purchases per supplier at catalogue prices and count sole-source parts."""
    deliveries = materialize(
        movements.where(col("tipo") == STOCK_IN)
        .dropna(subset=["fornecedor", "data"])
        .groupBy("peca_id", "ano", "fornecedor")
        .agg(count("*").alias("receipts"), F.sum("quantidade").alias("units"))
    )
    spares_by_year = (
        deliveries.groupBy("peca_id", "ano")
        .agg(count("*").alias("suppliers"))
        .join(spares.select("peca_id", "preco_custo", "preco_venda"), "peca_id")
    )
    units = col("units")
    unit_cost = col("preco_custo")
    return (
        skew_aware_join(deliveries, spares_by_year, ["peca_id", "ano"])
        .groupBy("fornecedor", "ano")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.sum(units).alias("units"),
            F.sum(units * unit_cost).alias("cost"),
            F.sum(units * (col("preco_venda") - unit_cost)).alias("list_margin"),
            count("*").alias("spares"),
            count_if(col("suppliers") == 1).alias("sole_source_spares"),
        )
    )
