"""Mechanic performance metrics and peer benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from pitlake.functions import money
from pitlake.functions.months import month_number
from pitlake.functions.status import is_completed
from pitlake.operators.effects import fit_ridge_effects
from pitlake.operators.frames import alias_columns
from pitlake.operators.ranks import with_rank
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.dashboard import headline
from pitlake.sources.workspace import materialize

HEALTHY_COMPLETION_PERCENT = 75
_MECHANIC_SERVICE_KEYS = ["mecanico", "servico"]


def benchmark_mechanics(orders: DataFrame) -> DataFrame:
    """Compare each mechanic's mean order value and turnaround with peers on the same service."""
    sum_cols, (exact, overflow) = [
        "orders",
        "days",
        "exact",
        "outsized",
    ], money.split_cents("cents")
    mechanic_stats = materialize(
        _aggregate_mechanic_stats(
            orders.where(is_completed()).dropna(subset=_MECHANIC_SERVICE_KEYS)
        )
    )
    mechanic_stats = mechanic_stats.withColumns({"exact": exact, "outsized": overflow})
    service_totals = mechanic_stats.groupBy("servico").agg(
        *(F.sum(name).alias(f"all_{name}") for name in sum_cols)
    )
    peer_orders, peer_days, *peer_cents = (
        col(f"all_{name}") - col(name) for name in sum_cols
    )
    return skew_aware_join(mechanic_stats, service_totals, ["servico"]).select(
        *_MECHANIC_SERVICE_KEYS,
        col("orders").alias("total_ordens"),
        (col("cents") / col("orders") / 100).alias("mean_ticket"),
        (col("days") / col("orders")).alias("mean_days"),
        "median_days",
        (try_divide(money.combine_cents(*peer_cents), peer_orders) / 100).alias(
            "peer_ticket"
        ),
        try_divide(peer_days, peer_orders).alias("peer_days"),
    )


def _aggregate_mechanic_stats(orders: DataFrame) -> DataFrame:
    """Compute totals and exact median days per mechanic and service from a whole-day histogram."""
    histogram = orders.groupBy(*_MECHANIC_SERVICE_KEYS, "dias_servico").agg(
        count("*").alias("orders"), money.total_cents("valor_total").alias("cents")
    )
    window = Window.partitionBy(*_MECHANIC_SERVICE_KEYS)
    days = col("dias_servico")
    midpoint_offset = 2 * F.sum("orders").over(window.orderBy(days)) - F.sum(
        "orders"
    ).over(window)
    lower_median = F.min(when(col("past_half") >= 0, days))
    upper_median = F.min(when(col("past_half") > 0, days))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*_MECHANIC_SERVICE_KEYS)
        .agg(
            F.sum("orders").alias("orders"),
            money.sum_cents("cents").alias("cents"),
            F.sum(days * col("orders")).alias("days"),
            ((lower_median + upper_median) / 2).alias("median_days"),
        )
    )


def build_monthly_scorecard(orders: DataFrame) -> DataFrame:
    """Compute each mechanic's monthly completion, revenue, revenue rank and prior-month rank."""
    monthly_totals = materialize(
        orders.dropna(subset="mecanico")
        .withColumns(headline.build_order_counters())
        .groupBy("mecanico", "ano", "mes")
        .agg(*alias_columns(headline.sum_counters()))
    )
    rank = col("rank").cast("int")
    prior_month_window = (
        Window.partitionBy("mecanico").orderBy(month_number()).rangeBetween(-1, -1)
    )
    return with_rank(monthly_totals, ["ano", "mes"], "concluded_cents", "rank").select(
        "mecanico",
        "ano",
        "mes",
        "total_ordens",
        "ordens_concluidas",
        _has_healthy_completion_rate().alias("healthy"),
        money.cents_to_reais("concluded_cents").alias("receita_concluida"),
        rank.alias("revenue_rank"),
        F.max(rank).over(prior_month_window).alias("previous_rank"),
    )


def _has_healthy_completion_rate() -> Column:
    return (
        col("ordens_concluidas") * 100
        > col("total_ordens") * HEALTHY_COMPLETION_PERCENT
    )


def adjusted_days(orders: DataFrame, shrinkage: float = 10) -> DataFrame:
    """Estimate each mechanic's turnaround time, adjusted for service mix.

    ``shrinkage`` regularizes the estimate as if that many average orders were added for each
    mechanic, so that a few unusually fast or slow orders do not dominate the rating.
    """
    stratum_stats = materialize(
        orders.where(is_completed())
        .dropna(subset=_MECHANIC_SERVICE_KEYS)
        .groupBy(col("mecanico").alias("subject"), col("servico").alias("stratum"))
        .agg(count("*").alias("count"), F.sum("dias_servico").alias("total"))
    )
    mean_days = F.sum("total") / F.sum("count")
    unadjusted = stratum_stats.groupBy("subject").agg(
        F.sum("count").alias("total_ordens"), mean_days.alias("mean_days")
    )
    return unadjusted.join(
        fit_ridge_effects(stratum_stats, shrinkage), "subject"
    ).select(
        col("subject").alias("mecanico"),
        "total_ordens",
        "mean_days",
        (stratum_stats.agg(mean_days).scalar() + col("effect")).alias("adjusted_days"),
    )
