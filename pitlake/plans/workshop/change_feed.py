"""Change data feed for orders: an audit trail of the changes made by each message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from pitlake.entities import ORDENS
from pitlake.functions import money
from pitlake.functions.status import COMPLETED
from pitlake.operators.ordered import OrderedGroups, Lag
from pitlake.plans.cleaning.messages import (
    VERSION_COLUMNS,
    as_initial_versions,
    clean_messages,
)
from pitlake.sources.workspace import materialize, release


def build_change_feed(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` images per valid message that inserts or updates an order.

    Each message is compared with the previous one by send time, regardless of arrival order, or
    with the exported order if there is no earlier message. Only orders with messages are sorted.
    """
    referenced_orders = orders.join(
        messages.select("ordem_id").distinct(), "ordem_id", "semi"
    )
    versions = materialize(
        as_initial_versions(referenced_orders)
        .unionByName(clean_messages(messages.distinct()))
        .select(*VERSION_COLUMNS, "ordem_id", struct(*orders.columns).alias("after"))
    )
    before, after = col("before"), col("after")
    ordered_versions = OrderedGroups.of(versions, ["ordem_id"], VERSION_COLUMNS)
    release(versions)
    changed_cols = (
        when(~before[name].eqNullSafe(after[name]), name) for name in ORDENS.columns
    )
    return (
        ordered_versions.measure(before=Lag(after))
        .rows.select(
            "envio_id",
            "ordem_id",
            "enviado_em",
            when(before.isNull(), "insert").otherwise("update").alias("change_type"),
            when(before.isNotNull(), concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            before["status"].eqNullSafe(COMPLETED).alias("was_concluded"),
            money.cents_to_reais(_revenue_cents(after) - _revenue_cents(before)).alias(
                "revenue_change"
            ),
            before,
            after,
        )
        .where("envio_id IS NOT NULL AND changed_columns IS DISTINCT FROM ''")
    )


def _revenue_cents(version: Column) -> Column:
    return when(
        version["status"] == COMPLETED, money.cents(version["valor_total"])
    ).otherwise(0)
