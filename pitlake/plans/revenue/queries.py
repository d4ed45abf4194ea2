"""Revenue reports over a folder of raw tables or a processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning import cleaned
from pitlake.plans.revenue import breakdowns, prices, trends


def kpis_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily order counts and revenue, with rolling 7-day and 28-day revenue."""
    return trends.compute_daily_kpis(cleaned.orders(spark, folder))


def revenue_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly revenue per service, with prior-week revenue and share of the weekly total."""
    return trends.compute_weekly_trend(cleaned.orders(spark, folder))


def revenue_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly and year-to-date revenue, with month-over-month and year-over-year ratios."""
    return trends.compute_monthly_growth(cleaned.orders(spark, folder))


def service_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's seasonal demand by calendar month."""
    return trends.compute_seasonality(cleaned.orders(spark, folder))


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, flagging anomalies against the same weekday in the prior 8 weeks."""
    return trends.detect_anomalies(cleaned.orders(spark, folder))


def payment_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per payment method, recognized when the vehicle leaves the shop."""
    return breakdowns.compute_cash_flow(cleaned.orders(spark, folder))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up paying customers, orders and revenue to city, state and grand total."""
    return breakdowns.roll_up_by_region(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder)
    )


def vehicle_top_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's 3 most frequent services, with average order value and vehicle age."""
    return breakdowns.rank_services_by_vehicle(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder)
    )


def service_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with a labour price above 3 * Q3 or below Q1 / 3 for their service and year."""
    return prices.find_price_outliers(cleaned.orders(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each service's year-over-year revenue change into volume and price effects."""
    return trends.compute_yearly_bridge(cleaned.orders(spark, folder))


def undercharged_spares(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders with a spare billed below cost and sum the losses, per mechanic and year."""
    return prices.summarize_undercharged_spares(
        cleaned.orders(spark, folder), cleaned.spares(spark, folder)
    )
