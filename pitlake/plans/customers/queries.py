"""Customer reports over a folder of raw tables or a processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.operators.costs import materialize_if_expensive
from pitlake.plans.cleaning import cleaned
from pitlake.plans.customers import baskets, identity, lookalikes, loyalty


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered customer's loyalty profile: visits, spend, gaps, favourite service."""
    return loyalty.build_customer_profiles(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder)
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) quintile scores per customer."""
    return loyalty.compute_rfm_scores(cleaned.orders(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for each monthly acquisition cohort."""
    return loyalty.compute_cohort_retention(cleaned.orders(spark, folder))


def service_cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    """Return service pairs with shared customers; a lift above 1 suggests a cross-sell offer."""
    return baskets.compute_cross_sell_metrics(cleaned.orders(spark, folder))


def service_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-service probabilities and mean gaps in days, for scheduling reminders."""
    return baskets.transitions(cleaned.orders(spark, folder))


def service_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return maintenance package candidates: sets of services often bought in the same year."""
    return baskets.find_frequent_bundles(cleaned.orders(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each customer record to a person using shared contact details."""
    return identity.resolve_identities(cleaned.customers(spark, folder))


def customer_fuzzy_match(
    spark: SparkSession, folder: str, min_score: float = 0.5
) -> DataFrame:
    """Find likely duplicates not linked by contact details: similar name, same city or vehicle."""
    customers = materialize_if_expensive(cleaned.customers(spark, folder))
    matches = lookalikes.find_fuzzy_matches(
        customers, identity.resolve_identities(customers)
    )
    return matches.where(matches.score >= min_score)


def recurring_people(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 people by visit count after identity resolution."""
    identities = identity.resolve_identities(cleaned.customers(spark, folder))
    return identity.rank_recurring_people(cleaned.orders(spark, folder), identities)


def customer_return_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how soon customers return after a visit, to help choose a churn threshold."""
    return loyalty.compute_return_curve(cleaned.orders(spark, folder))
