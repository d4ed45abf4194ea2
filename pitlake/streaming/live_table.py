"""Base class for live tables: storage folder, checkpointing and lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pitlake.operators.frames import explode_records
from pitlake.session import settings_held
from pitlake.sources.keyed_table import ChangeSet, KeyedTable
from pitlake.sources.locations import child, exists
from pitlake.streaming.feeds import start_foreach_batch
from pitlake.streaming.snapshots import SnapshotStore

# Late data is never dropped, so the state must be able to grow beyond the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Streams starting concurrently would mistake each other's overrides for the session's settings.
_START_LOCK = Lock()


class LiveTable(ABC):
    """A Parquet table in ``<folder>/result`` maintained by a streaming query.

    The checkpoint and all state are stored alongside it, so the folder is enough to resume.
    Summaries are published in full through ``SnapshotStore``; larger tables are upserted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.summary = SnapshotStore(spark, child(folder, "result"))

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query; see ``start_foreach_batch`` for ``interval``."""
        checkpoint = child(self.folder, "checkpoint")
        stream = self.transform(source)
        if not exists(self.spark, checkpoint):
            self.initialize(self.spark.createDataFrame([], stream.schema).limit(0))
        with _START_LOCK, settings_held(stream.sparkSession, _ROCKSDB_SETTINGS):
            return start_foreach_batch(
                stream, self.apply, checkpoint, self.output_mode, interval
            )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all currently available data and return the table."""
        self.start(source).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""
        return self.summary.latest()

    def keyed_table(
        self, name: str, *keys: str, partition_by: tuple[str, ...] = ()
    ) -> KeyedTable:
        """Return a keyed table in the ``name`` subfolder to merge batches into."""
        folder = child(self.folder, name)
        journal = child(self.folder, "journal", name)
        return KeyedTable(self.spark, folder, journal, list(keys), partition_by)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def initialize(self, empty_df: DataFrame) -> None:
        """Write the initial state, given an empty DataFrame with the batch schema."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent when retried after a failure at any point."""


def to_weighted_changelog(changes: ChangeSet) -> DataFrame:
    """Return each changed key's new row with ``weight`` 1 and its old row with ``weight`` -1."""
    weights = {"new": 1, "old": -1}
    versions = explode_records(
        {"row": col(name), "weight": lit(w)} for name, w in weights.items()
    )
    return (
        changes.rows.select(versions).where("row IS NOT NULL").select("row.*", "weight")
    )
