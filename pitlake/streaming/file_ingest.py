"""Clean delivered order files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pitlake.entities import ORDENS
from pitlake.functions.months import MONTH_COLUMNS
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.sources.deliveries import parse_delivered_rows
from pitlake.streaming.live_table import LiveTable


class LiveOrders(LiveTable):
    """Processed orders from all files delivered so far.

    The batch job's deduplication runs as a streaming aggregation, so the state store holds each
    order's minimum record by sort order. A batch rewrites only the files containing changed rows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = self.keyed_table("result", ORDENS.key, partition_by=MONTH_COLUMNS)

    def transform(self, source: DataFrame) -> DataFrame:
        deduplicated_df = ORDERS.typed(
            ORDERS.deduplicate(parse_delivered_rows(source, ORDENS))
        )
        # An invalid record gets a null partition value, which deletes the valid one it supersedes.
        year_if_valid = when(ORDERS.broken_rule().isNull(), col("ano"))
        return deduplicated_df.withColumns(ORDERS.finish()).withColumn(
            "ano", year_if_valid
        )

    def initialize(self, empty_df: DataFrame) -> None:
        self._table.create(empty_df)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch)

    def read(self) -> DataFrame:
        return self._table.read()
