"""Inactivity alerts for open orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    least,
    lit,
    month,
    trim,
    when,
    year,
)

from pitlake.functions.months import MONTH_COLUMNS
from pitlake.functions.status import is_open
from pitlake.operators.dedup import max_row_per_key
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.plans.cleaning.messages import VERSION_COLUMNS, newer_version
from pitlake.sources.keyed_batch import KeyedBatch
from pitlake.sources.locations import child
from pitlake.sources.parquet import overwrite_table
from pitlake.streaming.live_table import LiveTable
from pitlake.streaming.snapshots import NO_BATCH_ID, SnapshotStore

_ALERT_SCHEMA = (
    "envio_id bigint, ordem_id string, status string, "
    "silent_since timestamp_ntz, resumed_at timestamp_ntz, day date, ano int, mes int"
)


class LiveStalledOrders(LiveTable):
    """Messages that left an order open and were followed by a gap longer than ``timeout``.

    A gap of a day or more spans one day's last message and a later day's first, so only those
    bounds are stored per order and day. The event-time clock is the latest send time seen. A batch
    re-evaluates only the orders it contains and those that time out as the clock advances.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(hours=72)
    ) -> None:
        if timeout < timedelta(days=1):
            raise ValueError("patience must be at least one day")
        super().__init__(spark, folder)
        self._patience = timeout
        self._days = self.keyed_table("days", "ordem_id", "day")
        self._clock = SnapshotStore(spark, child(folder, "clock"))
        self._alerts = self.keyed_table(
            "result", "ordem_id", "day", partition_by=MONTH_COLUMNS
        )

    def transform(self, source: DataFrame) -> DataFrame:
        # Invalid messages get a null order ID but still advance the event-time clock.
        order_id = when(ORDERS.broken_rule().isNull(), col("ordem_id"))
        return ORDERS.typed(ORDERS.blanks_as_null(source)).select(
            order_id.alias("ordem_id"),
            col("enviado_em").cast("date").alias("day"),
            *VERSION_COLUMNS,
            trim("status").alias("status"),
            col("enviado_em").alias("first_sent"),
        )

    def initialize(self, empty_df: DataFrame) -> None:
        self._days.create(empty_df)
        self._clock.commit(empty_df.select("enviado_em"), NO_BATCH_ID)
        self._alerts.create(self.spark.createDataFrame([], _ALERT_SCHEMA).limit(0))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = overwrite_table(
            _aggregate_daily_bounds(batch), child(self.folder, "added")
        )
        self._days.merge(updates.dropna(subset="ordem_id"), _merge_daily_bounds)
        daily_bounds = self._days.read()
        previous_time, now = self._advance_clock(updates, batch_id)
        sent_at = col("enviado_em")
        start = previous_time - self._patience
        end = now - self._patience
        # The day filter is logically redundant, but enables data skipping in the Parquet scan.
        expiring = daily_bounds.where(
            col("day").between(start.cast("date"), end.cast("date"))
        )
        expiring = expiring.where(is_open() & (sent_at >= start) & (sent_at < end))
        affected = updates.unionByName(expiring).select("ordem_id").dropna().distinct()
        affected = KeyedBatch.stored(
            affected, "ordem_id", child(self.folder, "affected")
        )
        self._alerts.merge(self._silences(affected.matches(daily_bounds), now))

    def read(self) -> DataFrame:
        return self._alerts.read().drop("day", *MONTH_COLUMNS)

    def _advance_clock(
        self, updates: DataFrame, batch_id: int
    ) -> tuple[Column, Column]:
        """Advance the event-time clock and return its previous and new values as literals."""
        previous_clock = self._clock.before(batch_id).withColumn(
            "then", col("enviado_em")
        )
        combined = previous_clock.unionByName(updates, allowMissingColumns=True)
        clock = combined.agg(
            F.max("then").alias("then"), F.max("enviado_em").alias("enviado_em")
        )
        times = self._clock.commit(clock, batch_id).first()
        # Pass strings, since Spark would interpret a Python datetime in the system time zone.
        previous_time, now = (
            lit(ts and ts.isoformat()).cast("timestamp_ntz") for ts in times
        )
        return previous_time, now

    def _silences(self, daily_bounds: DataFrame, now: Column) -> DataFrame:
        """Build alert rows. Days with no alert get a null ``ano``, deleting any existing alert."""
        resumed_at = lead("first_sent").over(
            Window.partitionBy("ordem_id").orderBy("day")
        )
        is_overdue = coalesce("resumed_at", now) > col("enviado_em") + self._patience
        year_if_alert = when(is_open() & is_overdue, year("day"))
        return (
            daily_bounds.withColumn("resumed_at", resumed_at)
            .withColumns({"ano": year_if_alert, "mes": month("day")})
            .withColumnRenamed("enviado_em", "silent_since")
        )


def _aggregate_daily_bounds(messages: DataFrame) -> DataFrame:
    daily_bounds = max_row_per_key(
        messages, ["ordem_id", "day"], earliest=F.min("first_sent")
    )
    return daily_bounds.drop("first_sent").withColumnRenamed("earliest", "first_sent")


def _merge_daily_bounds(new: Column, old: Column) -> Column:
    first_sent = least(new["first_sent"], old["first_sent"])
    return newer_version(new, old).withField("first_sent", first_sent)
