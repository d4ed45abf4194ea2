"""Order messages, each a full snapshot of the order at the time the shop sent it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pitlake.operators.dedup import max_row_per_key
from pitlake.plans.cleaning.cleaners import ORDERS

VERSION_COLUMNS = ["enviado_em", "envio_id"]


def clean_messages(messages: DataFrame) -> DataFrame:
    """Return valid messages as versioned, processed orders, without deduplicating."""
    return ORDERS.valid_rows(ORDERS.keyed_rows(messages))


def as_initial_versions(orders: DataFrame) -> DataFrame:
    """Add null version columns to exported orders so that any message supersedes them."""
    return orders.withColumns(
        {
            "envio_id": lit(None).cast("bigint"),
            "enviado_em": lit(None).cast("timestamp_ntz"),
        }
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order by send time, regardless of arrival order."""
    payload_cols = [name for name in versions.columns if name not in VERSION_COLUMNS]
    latest_versions = max_row_per_key(
        versions.select(*VERSION_COLUMNS, *payload_cols), ["ordem_id"]
    )
    return latest_versions.select(*versions.columns)


def newer_version(one: Column, other: Column) -> Column:
    """Return the more recently sent of two order version structs."""
    one_version, other_version = (
        struct(*(row[name] for name in VERSION_COLUMNS)) for row in (one, other)
    )
    return when(one_version > other_version, one).otherwise(other)


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours between two send timestamps in the shops' local time."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)").cast("double") / 3600
