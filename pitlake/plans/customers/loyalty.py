"""Customer visit histories, RFM scores and cohort retention.

Orders are aggregated to one row per customer and day or month before any window function. This
bounds window partition size by the date range, even for a fleet with a third of all orders.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lag,
    lead,
    lit,
    map_from_entries,
    min_by,
    months_between,
    product,
    struct,
    trunc,
    year,
    zeroifnull,
)

from pitlake.functions import money
from pitlake.functions.status import is_completed
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.frames import explode_records
from pitlake.operators.ranks import exact_quantiles
from pitlake.operators.series import latest
from pitlake.plans.results.summaries import aggregate_customer_visits
from pitlake.sources.workspace import materialize

_QUINTILES = {f"fifth_{k}": Fraction(k, 5) for k in range(1, 5)}


def build_customer_profiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one profile per registered customer, including those with no completed orders."""
    facts = materialize_if_expensive(
        orders.select("cliente_id", "servico", "status", "data_entrada", "valor_total")
    )
    visits = facts.where(is_completed())
    previous_visit_date = lag("data_entrada").over(_visit_history_window())
    visit_stats = (
        visits.groupBy("cliente_id", "data_entrada")
        .agg(
            count("*").alias("visits"), money.total_cents("valor_total").alias("cents")
        )
        .withColumn("gap", datediff("data_entrada", previous_visit_date))
        .groupBy("cliente_id")
        .agg(
            F.sum("visits").alias("visits"),
            money.sum_cents("cents").alias("cents"),
            F.min("data_entrada").alias("primeira_visita"),
            F.max("data_entrada").alias("ultima_visita"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    favourite_services = (
        visits.dropna(subset="servico")
        .groupBy("cliente_id", "servico")
        .count()
        .groupBy("cliente_id")
        .agg(
            min_by("servico", struct(-col("count"), "servico")).alias(
                "favourite_service"
            )
        )
    )
    return (
        customers.join(visit_stats, "cliente_id", "left")
        .join(favourite_services, "cliente_id", "left")
        .select(
            "cliente_id",
            "nome",
            zeroifnull("visits").alias("total_visitas"),
            money.cents_to_reais("cents").alias("gasto_total"),
            "primeira_visita",
            "ultima_visita",
            datediff(latest(facts, "data_entrada"), "ultima_visita").alias(
                "days_since_visit"
            ),
            "longest_gap_days",
            "favourite_service",
        )
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency (days), frequency and spend from completed orders."""
    visits = materialize(aggregate_customer_visits(orders.where(is_completed())))
    recency = datediff(latest(visits, "ultima_visita"), "ultima_visita").alias(
        "recency_days"
    )
    return visits.select("cliente_id", recency, "total_visitas", "gasto_total")


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute RFM quintile scores from 1 to 5, based on the share of strictly lower customers.

    A customer outranks k fifths of all customers if and only if their value exceeds the k-th
    quintile. Twelve cut points therefore determine all scores without a global sort of customers.
    """
    customers = compute_rfm_metrics(orders)
    metrics = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("total_visitas").cast("double"),
        "m_score": col("gasto_total"),
    }
    unpivoted = customers.select(
        explode_records(
            {"score": lit(name), "merit": metric} for name, metric in metrics.items()
        )
    )
    cut_points_entry = struct("score", struct(*_QUINTILES))
    cut_points = exact_quantiles(unpivoted, ["score"], "merit", _QUINTILES).agg(
        map_from_entries(collect_list(cut_points_entry))
    )

    def compute_score(name: str) -> Column:
        comparisons = (
            metrics[name] > col("cuts")[name][quintile] for quintile in _QUINTILES
        )
        return sum((is_above.cast("int") for is_above in comparisons), lit(1)).alias(
            name
        )

    with_cut_points = customers.withColumn("cuts", cut_points.scalar())
    return with_cut_points.select(*customers.columns, *map(compute_score, metrics))


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each monthly acquisition cohort."""
    months_since = months_between("month", "cohort_month").cast("int")
    # The whole cohort is active in its first month, so its maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.where(is_completed())
        .groupBy("cliente_id", trunc("data_entrada", "month").alias("month"))
        .agg(money.total_cents("valor_total").alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cliente_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            money.sum_cents("cents").alias("cents"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            money.cents_to_reais("cents").alias("receita_total"),
        )
    )


def compute_return_curve(orders: DataFrame) -> DataFrame:
    """Estimate, per year, the share of visit days followed by another visit within N weeks.

    Customers who have not yet returned are right-censored (Kaplan and Meier, 1958), so recent
    years are not understated. Weeks with no return or censoring event are omitted.
    """
    visit_date = col("data_entrada")
    facts = materialize_if_expensive(orders.select("cliente_id", "status", visit_date))
    next_visit_date = lead(visit_date).over(_visit_history_window())
    duration_days = datediff(
        coalesce("next_day", latest(facts, "data_entrada")), visit_date
    )
    week_window = Window.partitionBy("ano").orderBy("week")
    at_risk = F.sum("ended").over(
        week_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival = product(1 - col("returned") / col("waiting")).over(week_window)
    return (
        facts.where(is_completed())
        .select("cliente_id", visit_date)
        .distinct()
        .withColumn("next_day", next_visit_date)
        .withColumn("week", ceil(duration_days / 7).cast("int"))
        .groupBy(year(visit_date).alias("ano"), "week")
        .agg(count("*").alias("ended"), count("next_day").alias("returned"))
        .withColumn("waiting", at_risk)
        .select(
            "ano", "week", "waiting", "returned", (1 - survival).alias("returned_share")
        )
    )


def _visit_history_window() -> WindowSpec:
    """Return a per-customer window ordered by date. Expects one row per customer and day."""
    return Window.partitionBy("cliente_id").orderBy("data_entrada")
