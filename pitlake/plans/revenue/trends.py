"""Revenue by day, week and month.

Orders are first aggregated to one row per period, so downstream operations, including windows and
broadcasts, scale with the number of periods rather than the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    dayofweek,
    explode,
    lit,
    map_from_entries,
    max_by,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from pitlake.functions import money
from pitlake.functions.months import month_number
from pitlake.functions.status import is_completed
from pitlake.operators.frames import alias_columns, explode_records
from pitlake.operators.series import fill_missing_dates, latest, with_lagged_values
from pitlake.plans.dashboard import headline
from pitlake.sources.workspace import materialize


def compute_daily_kpis(orders: DataFrame) -> DataFrame:
    """Compute daily orders, completed orders and revenue, with rolling 7-day and 28-day revenue.

    Each day with orders is exploded to the dates whose rolling windows include it. Missing dates
    are filled afterwards, so a centuries-long gap caused by a mistyped year appears in the output
    but is never aggregated.
    """
    daily = materialize(
        orders.withColumns(headline.build_order_counters())
        .groupBy("data_entrada")
        .agg(*alias_columns(headline.sum_counters()))
    )

    def sum_current_day(counter: str) -> Column:
        return F.sum(when(col("lag") == 0, col(counter))).alias(counter)

    def sum_rolling_revenue(days: int) -> Column:
        return money.cents_to_reais(
            money.sum_cents(when(col("lag") < days, col("concluded_cents")))
        )

    kpis = (
        daily.withColumn("lag", explode(sequence(lit(0), lit(27))))
        .groupBy(date_add("data_entrada", "lag").alias("data_entrada"))
        .agg(
            sum_current_day("total_ordens"),
            sum_current_day("ordens_concluidas"),
            sum_rolling_revenue(1).alias("receita_concluida"),
            sum_rolling_revenue(7).alias("revenue_7d"),
            sum_rolling_revenue(28).alias("revenue_28d"),
        )
        .where(col("data_entrada") <= latest(daily, "data_entrada"))
    )
    return fill_missing_dates(kpis, "data_entrada")


def compute_daily_revenue_cents(orders: DataFrame) -> DataFrame:
    """Sum daily revenue from completed orders in cents, omitting days that have none."""
    return (
        orders.where(is_completed()).groupBy("data_entrada").agg(_sum_revenue_cents())
    )


def detect_anomalies(
    orders: DataFrame, lookback_weeks: int = 8, z_threshold: float = 3.0
) -> DataFrame:
    """Flag daily revenue anomalies against the same weekday in the preceding weeks.

    ``z_threshold`` is in standard deviations. Days without a full lookback window are omitted.
    """
    daily = fill_missing_dates(
        materialize(compute_daily_revenue_cents(orders)), "data_entrada"
    )
    weekday_window = Window.partitionBy(dayofweek("data_entrada")).orderBy(
        "data_entrada"
    )
    lookback_window = weekday_window.rowsBetween(-lookback_weeks, -1)
    mean = avg("cents").over(lookback_window)
    stddev = stddev_samp("cents").over(lookback_window)
    deviation = col("cents") - mean
    anomaly_label = (
        when(count("*").over(lookback_window) < lookback_weeks, None)
        .when(deviation > z_threshold * stddev, "high")
        .when(-deviation > z_threshold * stddev, "low")
        .otherwise("none")
    )
    classified = daily.select(
        "data_entrada",
        money.cents_to_reais("cents").alias("receita_total"),
        (mean / 100).alias("expected"),
        (stddev / 100).alias("spread"),
        anomaly_label.alias("anomaly"),
    )
    return classified.dropna(subset="anomaly")


def compute_weekly_trend(orders: DataFrame) -> DataFrame:
    """Compute weekly revenue per service, with prior-week revenue and share of the weekly total."""
    weekly = materialize(
        orders.where(is_completed())
        .groupBy("servico", trunc("data_entrada", "week").alias("week_start"))
        .agg(count("*").alias("total_ordens"), _sum_revenue_cents())
    )
    weekly_totals = weekly.groupBy("week_start").agg(
        money.sum_cents("cents").alias("week_cents")
    )
    service_window = Window.partitionBy("servico").orderBy(unix_date("week_start"))
    return weekly.join(broadcast(weekly_totals), "week_start").select(
        "servico",
        "week_start",
        "total_ordens",
        money.cents_to_reais("cents").alias("receita_total"),
        money.cents_to_reais(
            F.sum("cents").over(service_window.rangeBetween(-7, -7))
        ).alias("previous_revenue"),
        try_divide("cents", "week_cents").alias("week_share"),
    )


def compute_monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue, with month-over-month and year-over-year ratios."""
    monthly = (
        orders.where(is_completed()).groupBy("ano", "mes").agg(_sum_revenue_cents())
    )
    ytd_window = Window.partitionBy("ano").orderBy("mes")
    ytd_cents = money.combine_cents(
        *(F.sum(part).over(ytd_window) for part in money.split_cents("cents"))
    )
    indexed = monthly.withColumn("month", month_number())
    lagged_cents = col("earlier")
    return with_lagged_values(indexed, "month", "cents", [1, 12]).select(
        "ano",
        "mes",
        money.cents_to_reais("cents").alias("receita_total"),
        money.cents_to_reais(ytd_cents).alias("year_to_date"),
        try_divide("cents", lagged_cents[1]).alias("month_ratio"),
        try_divide("cents", lagged_cents[12]).alias("year_ratio"),
    )


def compute_yearly_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each service's year-over-year revenue change into volume and price effects.

    The volume effect is the change in order count times the prior year's average order value; the
    price effect is the remainder. For new or discontinued services, the entire change is attributed
    to volume. A year is included only if both it and the prior year have completed orders for any
    service.
    """
    grouped = orders.where(is_completed()).groupBy("servico", "ano")
    yearly = materialize(
        grouped.agg(
            struct(count("*").alias("n"), _sum_revenue_cents()).alias("figures")
        )
    )
    year = col("ano")
    active_years = yearly.agg(collect_set("ano")).scalar()
    this_and_next_year = explode_records(
        {"ano": year + offset, "back": lit(offset)} for offset in (0, 1)
    )
    current, previous = col("now"), col("then")
    revenue_change = zeroifnull(current["cents"]) - zeroifnull(previous["cents"])
    volume_effect = coalesce(
        (current["n"] - previous["n"]) * previous["cents"] / previous["n"],
        revenue_change,
    )
    return (
        yearly.select("servico", "figures", this_and_next_year)
        .where(
            array_contains(active_years, year) & array_contains(active_years, year - 1)
        )
        .groupBy("servico", "ano")
        .agg(
            F.max(when(col("back") == 0, col("figures"))).alias("now"),
            F.max(when(col("back") == 1, col("figures"))).alias("then"),
        )
        .select(
            "servico",
            "ano",
            money.cents_to_reais(previous["cents"]).alias("previous_revenue"),
            (volume_effect / 100).alias("volume_effect"),
            ((revenue_change - volume_effect) / 100).alias("price_effect"),
            money.cents_to_reais(current["cents"]).alias("receita_total"),
        )
    )


def compute_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the monthly revenue report and compute each month's change."""

    def label_snapshot(snapshot: DataFrame, suffix: str) -> DataFrame:
        metrics = snapshot.select("ano", "mes", "total_ordens", "receita_total")
        return metrics.toDF("ano", "mes", f"orders_{suffix}", f"revenue_{suffix}")

    revenue_change = money.cents_to_reais(
        money.cents("revenue_after") - money.cents("revenue_before")
    )
    return (
        label_snapshot(before, "before")
        .join(label_snapshot(after, "after"), ["ano", "mes"], "full")
        .fillna(0)
        .select(
            "ano",
            "mes",
            "orders_before",
            "orders_after",
            "revenue_before",
            "revenue_after",
        )
        .withColumn("revenue_change", revenue_change)
    )


def compute_seasonality(orders: DataFrame) -> DataFrame:
    """Compute each service's seasonal index for all 12 calendar months, pooling all years.

    An index of 1 means that the month's order count equals the service's monthly average.
    """
    month_entry = struct("mes", struct("orders", "cents"))
    service_totals = (
        orders.where(is_completed())
        .dropna(subset="servico")
        .groupBy("servico", "mes")
        .agg(count("*").alias("orders"), _sum_revenue_cents())
        .groupBy("servico")
        .agg(
            map_from_entries(collect_list(month_entry)).alias("months"),
            F.sum("orders").alias("all_orders"),
            max_by("mes", struct("orders", -col("mes"))).alias("peak"),
        )
    )
    month_metrics = col("months")[col("mes")]
    month_orders = zeroifnull(month_metrics["orders"])
    return service_totals.withColumn("mes", explode(sequence(lit(1), lit(12)))).select(
        "servico",
        "mes",
        month_orders.alias("total_ordens"),
        money.cents_to_reais(month_metrics["cents"]).alias("receita_total"),
        (12 * month_orders / col("all_orders")).alias("seasonal_index"),
        (col("mes") == col("peak")).alias("is_peak"),
    )


def _sum_revenue_cents() -> Column:
    return money.total_cents("valor_total").alias("cents")
