"""Write-ahead journal for crash-safe, in-place table updates."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitlake.sources.locations import (
    child,
    exists,
    read_control_file,
    write_control_file,
)
from pitlake.sources.parquet import overwrite


@dataclass(frozen=True)
class Journal:
    """A staging folder for new rows, with a commit marker that records a pending publish.

    ``publish`` must be idempotent, since crash recovery calls it again.
    """

    spark: SparkSession
    folder: str
    publish: Callable[..., None]

    def commit(self, **publish_kwargs: object) -> None:
        """Mark the staged rows as committed and publish them. Kwargs must be JSON-serializable."""
        write_control_file(self.spark, self._note, json.dumps(publish_kwargs))
        self.recover()

    def recover(self) -> None:
        """Publish any pending commit that may not have been applied to the table."""
        if pending_commit := read_control_file(self.spark, self._note):
            self.publish(**json.loads(pending_commit))
            write_control_file(self.spark, self._note, "")

    def empty(self) -> None:
        """Clear the staged ``rows`` after publishing, so that the journal retains no copy."""
        if exists(self.spark, self.rows):
            overwrite(self.spark.range(0), self.rows)

    @property
    def rows(self) -> str:
        """The staging path for new rows."""
        return child(self.folder, "rows")

    @property
    def _note(self) -> str:
        return child(self.folder, "unpublished.json")
