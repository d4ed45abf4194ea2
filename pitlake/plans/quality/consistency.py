"""Referential integrity and reconciliation checks across the cleaned tables and their reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pitlake.entities import Entity
from pitlake.functions import money
from pitlake.functions.status import is_completed, has_completed_prefix
from pitlake.operators.frames import explode_records
from pitlake.plans.cleaning.cleaners import Cleaner


def count_references(
    df: DataFrame, entity: Entity, foreign_keys: Mapping[str, Entity]
) -> DataFrame:
    """Count the rows referencing each ``id``, per foreign key column."""
    references = (
        {
            "relation": lit(f"{entity.name}.{name}"),
            "register": lit(dimension.name),
            "id": col(name),
        }
        for name, dimension in foreign_keys.items()
    )
    return (
        df.select(explode_records(references))
        .dropna(subset="id")
        .groupBy("relation", "register", "id")
        .agg(count("*").alias("referring_rows"))
    )


def get_dimension_ids(raw_df: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return each ``id`` in a raw dimension table and whether it passes validation (``kept``)."""
    return cleaner.typed(cleaner.deduplicate(raw_df)).select(
        lit(cleaner.entity.name).alias("register"),
        col(cleaner.entity.key).alias("id"),
        cleaner.broken_rule().isNull().alias("kept"),
    )


def find_orphan_references(
    references: DataFrame, dimension_ids: DataFrame
) -> DataFrame:
    """Return referenced IDs that are missing from the cleaned dimension tables.

    The ``cause`` is ``rejected`` if cleaning dropped the ID, or ``unknown`` if it is not in the
    raw table.
    """
    cause = when(col("kept").isNull(), "unknown").when(~col("kept"), "rejected")
    return (
        references.join(dimension_ids, ["register", "id"], "left")
        .select(
            "relation",
            col("id").alias("missing_id"),
            "referring_rows",
            cause.alias("cause"),
        )
        .dropna(subset="cause")
    )


def reconcile_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Reconcile monthly revenue across the dashboard, the reports and the customer ranking."""
    has_misspelled_status = has_completed_prefix() & ~is_completed()
    cents = money.cents("valor_total")
    customer_revenue = orders.groupBy("cliente_id", "ano", "mes").agg(
        money.sum_cents(when(is_completed(), cents).otherwise(0)).alias("strict"),
        money.sum_cents(when(has_misspelled_status, cents).otherwise(0)).alias("gap"),
        count_if(has_misspelled_status).alias("misspelt"),
    )
    registered_customers = customers.select("cliente_id", lit(True).alias("registered"))
    unregistered_cents = when(col("registered").isNull(), col("strict"))
    return (
        customer_revenue.join(registered_customers, "cliente_id", "left")
        .groupBy("ano", "mes")
        .agg(
            money.cents_to_reais(money.sum_cents(col("strict") + col("gap"))).alias(
                "dashboard_revenue"
            ),
            money.cents_to_reais(money.sum_cents("strict")).alias("report_revenue"),
            money.cents_to_reais(money.sum_cents("gap")).alias("spelling_gap"),
            F.sum("misspelt").alias("spelling_orders"),
            money.cents_to_reais(money.sum_cents(unregistered_cents)).alias(
                "unregistered_revenue"
            ),
        )
    )
