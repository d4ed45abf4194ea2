"""Live stock balances from a stream of raw movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    isnotnull,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_zip_with,
    struct,
    when,
    zeroifnull,
)

from pitlake.plans.cleaning.cleaners import MOVEMENTS
from pitlake.plans.stock.balances import units_in, units_out
from pitlake.streaming.live_table import LiveTable, to_weighted_changelog
from pitlake.streaming.snapshots import NO_BATCH_ID

_SUM_COLUMNS = ["movements", "units_in", "units_out", "balance"]


class LiveStockBalance(LiveTable):
    """Movement count, units and balance per part, matching a batch run on all movements so far.

    Each batch is merged into a deduplicated table of each movement's minimum record by sort order,
    and the net deltas are applied to the affected parts. Movements are also counted per part and
    day, so the last movement date stays correct when a movement is retracted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._copies = self.keyed_table("copies", "mov_id")
        self._spares = self.keyed_table("result", "peca_id")

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select(*MOVEMENTS.entity.columns)

    def initialize(self, empty_df: DataFrame) -> None:
        self._copies.create(empty_df)
        self._spares.create(
            _compute_net_deltas(empty_df.withColumn("weight", lit(1)), NO_BATCH_ID)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._copies.compare(MOVEMENTS.deduplicate(batch), least)
        # Commit the movements last, so a retried batch computes either the same deltas or none.
        self._spares.merge(
            _compute_net_deltas(to_weighted_changelog(changes), batch_id),
            _apply_delta_once,
        )
        self._copies.commit(changes)

    def read(self) -> DataFrame:
        last_movement = array_max("days.key").alias("last_movement")
        return (
            self._spares.read()
            .where("movements > 0")
            .select("peca_id", *_SUM_COLUMNS, last_movement)
        )


def _compute_net_deltas(changelog: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate weighted raw movements into net deltas for each part's totals and daily counts."""
    weight = col("weight")
    amounts = [lit(1), units_in(), units_out(), col("quantidade_signed")]
    day_entry = struct(col("data").alias("key"), col("movements").alias("value"))
    return (
        MOVEMENTS.valid_rows(changelog)
        .groupBy("peca_id", "data")
        .agg(
            *(
                F.sum(weight * amount).alias(name)
                for name, amount in zip(_SUM_COLUMNS, amounts)
            )
        )
        .groupBy("peca_id")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            collect_list(when(isnotnull("data"), day_entry)).alias("days"),
            lit(batch_id).cast("long").alias("batch_id"),
        )
    )


def _apply_delta_once(effect: Column, spare: Column) -> Column:
    daily_counts = map_zip_with(
        map_from_entries(spare["days"]),
        map_from_entries(effect["days"]),
        lambda _, count, delta: zeroifnull(count) + zeroifnull(delta),
    )
    updated_row = struct(
        spare["peca_id"].alias("peca_id"),
        *((spare[name] + effect[name]).alias(name) for name in _SUM_COLUMNS),
        map_entries(map_filter(daily_counts, lambda _, count: count > 0)).alias("days"),
        effect["batch_id"].alias("batch_id"),
    )
    return when(effect["batch_id"] > spare["batch_id"], updated_row).otherwise(spare)
