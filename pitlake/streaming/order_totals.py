"""Streaming metrics over the current version of every order."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitlake.functions import money
from pitlake.operators.frames import alias_columns
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.cleaning.messages import (
    VERSION_COLUMNS,
    as_initial_versions,
    get_latest_versions,
    newer_version,
    clean_messages,
)
from pitlake.plans.dashboard import headline
from pitlake.sources.keyed_batch import KeyedBatch
from pitlake.sources.locations import child
from pitlake.sources.parquet import overwrite_table
from pitlake.sources.workspace import materialize, release
from pitlake.streaming.live_table import LiveTable, to_weighted_changelog
from pitlake.streaming.snapshots import NO_BATCH_ID, SnapshotStore

_CENTS_COLUMN = "concluded_cents"


class OrderTotals(LiveTable):
    """Maintains the headline counters per group; a message may move its order to another group.

    Each batch is upserted into a table of current order versions. New versions are added to the
    counters and superseded versions are subtracted.
    """

    groups: list[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._versions = self.keyed_table("versions", "ordem_id")
        self._totals = SnapshotStore(spark, child(folder, "totals"))

    def transform(self, source: DataFrame) -> DataFrame:
        return clean_messages(source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates = get_latest_versions(batch.select(*self._tracked()))
        changes = self._versions.compare(updates, newer_version)
        weighted = (
            (col(name) * col("weight")).alias(name) for name in headline.COUNTERS
        )
        deltas = to_weighted_changelog(changes).select(*self.groups, *weighted)
        # Commit the versions last, so a batch that fails before publishing gets the same deltas.
        self._publish(self._totals.before(batch_id).unionByName(deltas), batch_id)
        self._versions.commit(changes)

    @abstractmethod
    def report(self, totals: DataFrame) -> DataFrame:
        """Build the published table from the per-group counters."""

    def _start_from(self, versions: DataFrame) -> None:
        # Materialize first, since range partitioning by key reads the input twice.
        materialized_df = materialize(versions.select(*self._tracked()))
        self._versions.create(materialized_df)
        self._publish(materialized_df, NO_BATCH_ID)
        release(materialized_df)

    def _publish(self, counters: DataFrame, batch_id: int) -> None:
        sums = counters.groupBy(*self.groups).agg(
            *(F.sum(c).alias(c) for c in headline.COUNTERS)
        )
        totals = self._totals.commit(sums.where("total_ordens > 0"), batch_id)
        metrics = self.report(
            totals.withColumn(_CENTS_COLUMN, col(_CENTS_COLUMN).cast("double"))
        )
        self.summary.commit(metrics, batch_id)

    def _tracked(self) -> list[Column | str]:
        counters = headline.build_order_counters()
        # Use decimals: with doubles, retracting a huge mistyped amount would leave rounding error.
        counters[_CENTS_COLUMN] = money.to_decimal_cents(counters[_CENTS_COLUMN])
        return ["ordem_id", *VERSION_COLUMNS, *self.groups, *alias_columns(counters)]


class LiveKpis(OrderTotals):
    """The four headline KPIs, overall and per mechanic, initialized from the cleaned export."""

    groups = ["mecanico"]

    def __init__(self, spark: SparkSession, folder: str, orders: DataFrame) -> None:
        super().__init__(spark, folder)
        self._orders = orders

    def initialize(self, empty_df: DataFrame) -> None:
        self._start_from(as_initial_versions(self._orders))

    def report(self, totals: DataFrame) -> DataFrame:
        overall = totals.agg(
            lit("total").alias("scope"), *alias_columns(headline.sum_counters())
        )
        scoped_totals = totals.withColumn("scope", lit("mechanic")).unionByName(
            overall, allowMissingColumns=True
        )
        return scoped_totals.select(
            "scope", "mecanico", "total_ordens", *headline.figures()
        )


class LiveRevenueByState(OrderTotals):
    """Completed-order revenue by entry date and customer state, computed from messages only.

    The state is looked up when a message arrives and stored with it, so a later correction
    retracts the order from the right total even if the customer table has since changed.
    """

    groups = ["data_entrada", "estado"]

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(spark, folder)
        self._states = customers.select("cliente_id", "estado")

    def initialize(self, empty_df: DataFrame) -> None:
        self._start_from(empty_df.join(self._states, "cliente_id"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(self._with_state(batch), batch_id)

    def report(self, totals: DataFrame) -> DataFrame:
        return totals.where(col("ordens_concluidas") > 0).select(
            *self.groups,
            col("ordens_concluidas").alias("total_ordens"),
            money.cents_to_reais("concluded_cents").alias("receita_total"),
        )

    def _with_state(self, messages: DataFrame) -> DataFrame:
        # Filter customers to the batch's keys first to avoid shuffling the full table every batch.
        batch = KeyedBatch.stored(
            messages, "cliente_id", child(self.folder, "messages")
        )
        states = overwrite_table(
            batch.matches(self._states), child(self.folder, "states")
        )
        return skew_aware_join(batch.rows, states, ["cliente_id"], "left")
