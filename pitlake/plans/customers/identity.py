"""Identity resolution: link customer records that share a tax ID, phone number or email."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from pitlake.functions import money
from pitlake.functions.status import is_completed
from pitlake.operators.components import group_linked_nodes
from pitlake.plans.results.summaries import get_top_customers, aggregate_customer_visits
from pitlake.sources.workspace import materialize


def normalize_contact_details() -> Column:
    """Return an array of normalized identifiers prefixed by type, excluding placeholders."""
    email = lower(trim("email"))
    identifiers = {
        "c": _extract_digits("cpf"),
        "t": _extract_digits("telefone"),
        "e": when(email.contains("@"), email),
    }
    return array_compact(
        array(*(concat(lit(prefix), value) for prefix, value in identifiers.items()))
    )


def _extract_digits(column: str) -> Column:
    return when(col(column).rlike("[1-9]"), regexp_replace(column, "[^0-9]", ""))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each record a ``person_id``: the minimum customer ID in its connected component."""
    records = materialize(
        customers.select("cliente_id", normalize_contact_details().alias("details"))
    )
    edges = records.select(
        col("cliente_id").alias("node"), explode("details").alias("link")
    )
    components = group_linked_nodes(edges).withColumnRenamed("node", "cliente_id")
    return records.join(components, "cliente_id", "left").select(
        "cliente_id",
        coalesce("least_node", "cliente_id").alias("person_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def rank_recurring_people(
    orders: DataFrame, identities: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top people by completed visits, aggregated across their customer records."""
    person_visits = (
        aggregate_customer_visits(orders.where(is_completed()))
        .join(identities, "cliente_id")
        .groupBy(col("person_id").alias("cliente_id"))
        .agg(
            count("*").alias("records_used"),
            F.sum("total_visitas").alias("total_visitas"),
            money.total("gasto_total").alias("gasto_total"),
            F.min("primeira_visita").alias("primeira_visita"),
            F.max("ultima_visita").alias("ultima_visita"),
        )
    )
    return get_top_customers(person_visits, top_n).withColumnRenamed(
        "cliente_id", "person_id"
    )
