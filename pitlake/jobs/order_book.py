"""Incrementally update the processed orders and monthly revenue from the shops' messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import ORDENS
from pitlake.functions.months import MONTH_COLUMNS, month_number
from pitlake.plans.cleaning.messages import (
    as_initial_versions,
    get_latest_versions,
    newer_version,
    clean_messages,
)
from pitlake.plans.results.reports import monthly_revenue
from pitlake.sources.keyed_table import ROWS_PER_FILE, KeyedTable
from pitlake.sources.locations import child
from pitlake.sources.parquet import (
    overwrite_by_month,
    read_parquet,
    overwrite_month_partitions,
)


class OrdersTable:
    """The processed orders in ``<folder>/ordens``, partitioned by month.

    Each order stores the version of the message that last updated it, so late, duplicate and
    replayed messages are safe to apply.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE
    ):
        table_path = child(folder, ORDENS.name)
        journal_path = child(folder, "journal")
        self._table = KeyedTable(
            spark,
            table_path,
            journal_path,
            [ORDENS.key],
            MONTH_COLUMNS,
            rows_per_file=rows_per_file,
        )

    def load(self, orders: DataFrame) -> None:
        """Recreate the table from the cleaned export."""
        self._table.create(as_initial_versions(orders))

    def apply(self, messages: DataFrame) -> list[int]:
        """Upsert a batch of raw messages and return the affected month numbers."""
        changes = self._table.merge(
            get_latest_versions(clean_messages(messages)), newer_version
        )
        return _month_numbers(changes.partitions)

    def orders(self) -> DataFrame:
        """Return the current orders. Version columns are null until a message updates the order."""
        return self._table.read()


class OrdersTableWithRevenue(OrdersTable):
    """An orders table that also recomputes ``<folder>/receita_mensal`` for each affected month."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int = ROWS_PER_FILE
    ):
        super().__init__(spark, folder, rows_per_file)
        self._table = replace(self._table, after_merge=self._restate)
        self._revenue_folder = child(folder, "receita_mensal")

    def load(self, orders: DataFrame) -> None:
        super().load(orders)
        overwrite_by_month(monthly_revenue(self.orders()), self._revenue_folder)

    def revenue(self) -> DataFrame:
        """Return the stored monthly revenue, which matches a full recompute from the orders."""
        schema = monthly_revenue(self.orders()).schema
        return read_parquet(self._table.spark, schema, self._revenue_folder).select(
            *schema.names
        )

    def _restate(self, partitions: list[list[int]]) -> None:
        months = _month_numbers(partitions)
        orders = self.orders().where(month_number().isin(months))
        overwrite_month_partitions(
            monthly_revenue(orders), self._revenue_folder, months
        )


def _month_numbers(partitions: list[list[int]]) -> list[int]:
    return [year * 12 + month - 1 for year, month in partitions]
