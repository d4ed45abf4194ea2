"""The four headline KPIs and the three additive counters they are derived from."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    grouping,
    lit,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from pitlake.functions import money
from pitlake.functions.status import has_completed_prefix
from pitlake.operators.frames import alias_columns, explode_records
from pitlake.plans.dashboard.filters import NO_FILTERS, Filters

COUNTERS = ["total_ordens", "ordens_concluidas", "concluded_cents"]


def build_order_counters() -> dict[str, Column]:
    """Build expressions for a single order's contribution to each counter."""
    is_completed = has_completed_prefix()
    return {
        "total_ordens": lit(1),
        "ordens_concluidas": when(is_completed, 1).otherwise(0),
        "concluded_cents": when(is_completed, money.cents("valor_total")).otherwise(
            0.0
        ),
    }


def sum_counters(condition: Column | None = None) -> dict[str, Column]:
    """Build a sum expression for each counter, optionally limited to rows matching a condition."""
    predicate = lit(True) if condition is None else condition
    sum_funcs = zip(COUNTERS, [F.sum, F.sum, money.sum_cents])
    return {
        name: zeroifnull(sum_func(when(predicate, col(name))))
        for name, sum_func in sum_funcs
    }


def figures() -> list[Column]:
    """Derive completed order count, completion rate, completed revenue and average order value."""
    order_count, completed_count, revenue_cents = (col(name) for name in COUNTERS)
    return [
        completed_count,
        money.rounded_ratio(completed_count * 100, order_count, places=2).alias(
            "taxa_conclusao"
        ),
        when(completed_count > 0, money.cents_to_reais(revenue_cents)).alias(
            "receita_concluida"
        ),
        money.mean_of_cents(revenue_cents, completed_count).alias("ticket_medio"),
    ]


def compare_filters(orders: DataFrame, filter_sets: Mapping[str, Filters]) -> DataFrame:
    """Compute the KPIs for each named filter set in a single pass over the orders."""
    agg_exprs = {
        f"set_{index}": struct(*alias_columns(sum_counters(filters.condition())))
        for index, filters in enumerate(filter_sets.values())
    }
    unpivot_expr = explode_records(
        {"filter_set": lit(name), "sums": col(column)}
        for name, column in zip(filter_sets, agg_exprs)
    )
    return (
        orders.withColumns(build_order_counters())
        .agg(*alias_columns(agg_exprs))
        .select(unpivot_expr)
        .select("filter_set", "sums.*")
        .select("filter_set", *figures())
    )


def cube(orders: DataFrame) -> DataFrame:
    """Compute the KPIs for every grouping set of month, mechanic and status.

    The ``by_`` flags distinguish subtotals from actual nulls. Orders are pre-aggregated to the
    finest grain, so the cube's eightfold expansion applies to the aggregates instead of the orders.
    """
    flags = {
        "by_month": "month_start",
        "by_mechanic": "mecanico",
        "by_status": "status",
    }
    dimensions = list(flags.values())
    flag_exprs = {flag: grouping(dimension) == 0 for flag, dimension in flags.items()}
    return (
        orders.withColumns(
            {"month_start": trunc("data_entrada", "month"), **build_order_counters()}
        )
        .groupBy(*dimensions)
        .agg(*alias_columns(sum_counters()))
        .cube(*dimensions)
        .agg(*alias_columns({**flag_exprs, **sum_counters()}))
        .select(*flags, *dimensions, "total_ordens", *figures())
    )


def compute_kpis_from_cube(
    cube_df: DataFrame, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Compute filtered KPIs from a stored ``cube``. The date range must cover whole months."""
    date_bounds = [filters.since, filters.until and filters.until + timedelta(days=1)]
    if any(bound and bound.day != 1 for bound in date_bounds):
        raise ValueError("the cube answers only for periods of whole months")
    month = col("month_start")
    return (
        cube_df.where(col("by_month") == any(date_bounds))
        .where(col("by_mechanic") == (filters.mechanic is not None))
        .where(col("by_status") == (filters.status is not None))
        .withColumns({"data_entrada": month, "ano": year(month), "mes": F.month(month)})
        .where(filters.condition())
        .withColumn("concluded_cents", money.cents("receita_concluida"))
        .agg(*alias_columns(sum_counters()))
        .select(*figures())
    )
