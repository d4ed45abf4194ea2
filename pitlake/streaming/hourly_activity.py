"""Hourly health metrics for the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    day,
    explode,
    hour,
    isnotnull,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    trim,
    year,
)

from pitlake.functions.status import has_completed_prefix
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.sources.locations import child
from pitlake.sources.parquet import overwrite_table
from pitlake.streaming.live_table import LiveTable
from pitlake.streaming.snapshots import NO_BATCH_ID

_MESSAGE_COUNTS = ["messages", "invalid_messages", "concluded_messages"]


class LiveHourlyActivity(LiveTable):
    """Counts of deliveries and of distinct, invalid and completion messages per hour sent.

    A single streaming aggregation keeps one row per message and one per hour, and pre-aggregates
    bursts of redeliveries before the shuffle. Each batch adds only its newly seen messages to the
    hourly table.
    """

    output_mode = "update"

    def transform(self, source: DataFrame) -> DataFrame:
        sent_at = col("enviado_em")
        is_valid = isnotnull("ordem_id") & ORDERS.broken_rule().isNull()
        # Build from timestamp components, since date_trunc depends on the session time zone.
        hour_start = make_timestamp_ntz(
            year(sent_at), month(sent_at), day(sent_at), hour(sent_at), lit(0), lit(0)
        )
        is_completed = has_completed_prefix().alias("concluded")
        message = struct("envio_id", is_valid.alias("valid"), is_completed)
        # In a streaming query this is the batch timestamp, which is stable across retries.
        batch_time = current_timestamp()
        return (
            ORDERS.typed(ORDERS.blanks_as_null(source))
            .withColumns(
                {"status": trim("status"), "hour_start": hour_start, "seen": batch_time}
            )
            .select(
                "hour_start",
                "seen",
                explode(array(message, lit(None))).alias("message"),
            )
            .groupBy("hour_start", "message")
            .agg(
                count("*").alias("deliveries"),
                (F.min("seen") == F.max("seen")).alias("is_new"),
            )
        )

    def initialize(self, empty_df: DataFrame) -> None:
        self.summary.commit(_aggregate_by_hour(empty_df), NO_BATCH_ID)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it is already published, or Spark's state will not advance.
        updates = overwrite_table(_aggregate_by_hour(batch), child(self.folder, "news"))
        by_hour = (
            self.summary.before(batch_id).unionByName(updates).groupBy("hour_start")
        )
        sums = (F.sum(name).alias(name) for name in _MESSAGE_COUNTS)
        self.summary.commit(
            by_hour.agg(F.max("deliveries").alias("deliveries"), *sums), batch_id
        )


def _aggregate_by_hour(updates: DataFrame) -> DataFrame:
    """Return each hour's cumulative deliveries (from its rollup row) and new message counts."""
    is_new = col("is_new")
    is_valid = col("message.valid")
    return updates.groupBy("hour_start").agg(
        F.max("deliveries").alias("deliveries"),
        count_if(is_new & isnotnull("message")).alias("messages"),
        count_if(is_new & ~is_valid).alias("invalid_messages"),
        count_if(is_new & is_valid & col("message.concluded")).alias(
            "concluded_messages"
        ),
    )
