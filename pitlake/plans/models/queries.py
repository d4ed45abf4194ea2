"""Model queries over a folder of raw tables or a processed layer.

The default cutoffs hold out the end of 2025, so each result includes both predictions and
actuals. Pass a later cutoff to train on all available data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitlake.plans.cleaning import cleaned
from pitlake.plans.models import (
    forecasts,
    intake,
    lifetime_value,
    recommendations,
    retention,
)

YEAR_START = date(2025, 1, 1)
MID_YEAR = date(2025, 7, 1)
LAST_QUARTER = date(2025, 10, 1)
YEAR_END = date(2025, 12, 31)


def revenue_forecast(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR, until: date | None = None
) -> DataFrame:
    """Return forecast and actual daily revenue from completed orders, for six months by default."""
    until = until or cutoff + (YEAR_END - MID_YEAR)
    return forecasts.forecast_revenue(cleaned.orders(spark, folder), cutoff, until)


def spares_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Forecast demand per part for the quarter from the cutoff, with actual and prior demand."""
    return forecasts.forecast_demand(cleaned.movements(spark, folder), cutoff)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, frequency and spend, and assign one of five segments."""
    return retention.segment_customers(cleaned.orders(spark, folder))


def customer_return_model(
    spark: SparkSession, folder: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Predict each customer's six-month return probability, alongside the actual outcome."""
    return retention.predict_returns(cleaned.orders(spark, folder), cutoff)


def turnaround_model(
    spark: SparkSession, folder: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Predict each repair's turnaround days at intake, alongside the actual duration."""
    return intake.predict_turnaround(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder), cutoff
    )


def cancellation_risk(
    spark: SparkSession, folder: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Predict each order's cancellation probability, alongside the actual outcome."""
    return intake.score_cancellation(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder), cutoff
    )


def open_order_outlook(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Predict the remaining days and cancellation probability of each open order."""
    return intake.predict_open_order_outcomes(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder), as_of
    )


def service_recommendations(
    spark: SparkSession, folder: str, cutoff: date = YEAR_START
) -> DataFrame:
    """Recommend three new services per customer, based on customers with similar purchases."""
    return recommendations.recommend_services(cleaned.orders(spark, folder), cutoff)


def customer_lifetime_value(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Predict each buyer's future spend with a prediction interval, to cap retention offers."""
    return lifetime_value.predict_lifetime_values(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder), as_of
    )
