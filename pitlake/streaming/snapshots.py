"""Summary tables that are fully overwritten by each micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitlake.sources.locations import child, read_control_file, write_control_file
from pitlake.sources.parquet import overwrite, read_parquet

NO_BATCH_ID = -1


@dataclass(frozen=True)
class SnapshotStore:
    """A double-buffered table that alternates between the ``even`` and ``odd`` subfolders.

    The ``latest`` file holds the ID of the last fully written batch. A batch never overwrites the
    snapshot that readers and its own retries depend on.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> DataFrame:
        return self.before(int(self._latest_batch()) + 1)

    def before(self, batch_id: int) -> DataFrame:
        """Return the snapshot committed by the previous batch."""
        return self.spark.read.parquet(self._location(batch_id - 1))

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's snapshot, unless already committed, and return the stored table."""
        if self._latest_batch() != str(batch_id) or batch_id == NO_BATCH_ID:
            overwrite(df, self._location(batch_id))
            write_control_file(self.spark, child(self.folder, "latest"), str(batch_id))
        return read_parquet(self.spark, df.schema, self._location(batch_id))

    def _latest_batch(self) -> str:
        return read_control_file(self.spark, child(self.folder, "latest"))

    def _location(self, batch_id: int) -> str:
        return child(self.folder, "odd" if batch_id % 2 else "even")
