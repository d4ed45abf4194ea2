"""Clean raw CSV into typed, validated Parquet tables, and quarantine rejected rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pitlake.entities import Entity
from pitlake.parallel import run_in_parallel
from pitlake.plans.cleaning.cleaners import CLEANERS, Cleaner
from pitlake.plans.quality.rejects import find_rejected_rows
from pitlake.sources.counting import write_and_count
from pitlake.sources.locations import child, require_disjoint_paths
from pitlake.sources.parquet import overwrite
from pitlake.sources.processed import write_processed
from pitlake.sources.raw import read_raw
from pitlake.sources.workspace import materialize, release

_CLEANERS_BY_NAME = {cleaner.entity.name: cleaner for cleaner in CLEANERS}


class RowCounts(NamedTuple):
    """An entity's raw row count, including duplicates, and its row count after cleaning."""

    rows_read: int
    rows_written: int


def clean_lake(
    spark: SparkSession,
    raw: str,
    processed: str,
    by_month: bool = False,
    split_files: bool = False,
) -> dict[str, RowCounts]:
    """Overwrite each entity's processed table. Row counts need no extra scan of the raw files.

    An entity's previous output is deleted only after all its files have been read successfully.
    See ``write_processed`` for ``by_month`` and ``read_raw`` for ``split_files``.
    """
    require_disjoint_paths(spark, raw=raw, processed=processed)

    def clean_entity(cleaner: Cleaner) -> RowCounts:
        entity = cleaner.entity
        observation = Observation()
        # Count in the write stage so that the metric stays exact if the read stage is retried.
        deduped_df = cleaner.tally(read_raw(spark, raw, entity, split_files)).observe(
            observation, zeroifnull(F.sum("copies")).alias("rows")
        )
        valid_df = cleaner.valid_rows(
            deduped_df.drop("copies").dropna(subset=entity.key)
        )
        # Adaptive query execution completes the shuffle before the write begins. Without it,
        # materialize the rows to get the same guarantee.
        if spark.conf.get("spark.sql.adaptive.enabled").lower() != "true":
            valid_df = materialize(valid_df)
        rows_written = write_processed(valid_df, processed, entity, by_month)
        release(valid_df)
        return RowCounts(observation.get["rows"], rows_written)

    return run_in_parallel(spark, clean_entity, _CLEANERS_BY_NAME)


def quarantine(
    spark: SparkSession, reader: Callable[[Entity], DataFrame], target: str
) -> dict[str, int]:
    """Write rejected raw rows, with the rejection reason, to one Parquet directory per entity."""

    def quarantine_entity(cleaner: Cleaner) -> int:
        rejected_df = find_rejected_rows(reader(cleaner.entity), cleaner)
        return write_and_count(
            rejected_df, child(target, cleaner.entity.name), overwrite
        )

    return run_in_parallel(spark, quarantine_entity, _CLEANERS_BY_NAME)
