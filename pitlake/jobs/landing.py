"""Ingest the four entities into the lake, from the chain's source tables or delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import ENTITIES, Entity
from pitlake.operators.dedup import min_row_per_key
from pitlake.parallel import run_in_parallel
from pitlake.plans.cleaning.cleaners import CLEANERS, Cleaner
from pitlake.sources.counting import write_and_count
from pitlake.sources.deliveries import parse_delivered_rows, read_deliveries, set_aside
from pitlake.sources.layouts import recover_rows, find_unrecognized_files
from pitlake.sources.locations import child, require_disjoint_paths
from pitlake.sources.parquet import overwrite
from pitlake.sources.processed import write_processed
from pitlake.sources.raw import write_raw
from pitlake.sources.tables import read_entity, require_columns

QUARANTINE_DIR = "set_aside"
_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def land_tables(
    spark: SparkSession, tables: str, raw: str, compressed: bool = False
) -> dict[str, int]:
    """Copy the source tables to the raw layer as CSV, and return the row count per entity.

    See ``write_raw`` for ``compressed``.
    """
    require_disjoint_paths(spark, tables=tables, raw=raw)

    def land_entity(entity: Entity) -> int:
        require_columns(spark, tables, entity)
        return write_raw(read_entity(spark, tables, entity), raw, entity, compressed)

    return run_in_parallel(spark, land_entity, _ENTITIES_BY_NAME)


def land_deliveries(spark: SparkSession, deliveries: str, raw: str) -> dict[str, int]:
    """Ingest files from external shops into a raw layer that the cleaning job can read.

    Unparseable files are quarantined intact in the Parquet directory ``<raw>/set_aside``. Returns
    the row count per entity and the number of quarantined files.
    """
    require_disjoint_paths(spark, deliveries=deliveries, raw=raw)
    files = read_deliveries(spark, deliveries)

    def land_entity(entity: Entity) -> int:
        return write_raw(parse_delivered_rows(files, entity), raw, entity)

    row_counts = run_in_parallel(spark, land_entity, _ENTITIES_BY_NAME)
    return row_counts | {
        QUARANTINE_DIR: write_and_count(
            set_aside(files), child(raw, QUARANTINE_DIR), overwrite
        )
    }


def load_deliveries(files: DataFrame, processed: str) -> dict[str, int]:
    """Clean delivered files in any recognized layout and load them directly into a processed layer.

    The ``caminho`` column holds the path of the first file that contained the row. Unrecognized
    files are quarantined intact in ``<processed>/set_aside``. Returns the row count per directory.
    """

    def load_entity(cleaner: Cleaner) -> int:
        entity = cleaner.entity
        deduped_df = min_row_per_key(
            cleaner.keyed_rows(recover_rows(files, entity)), [entity.key]
        )
        valid_df = cleaner.valid_rows(deduped_df).select(
            *entity.processed_schema.names, "caminho"
        )
        return write_processed(valid_df, processed, entity)

    cleaners = {cleaner.entity.name: cleaner for cleaner in CLEANERS}
    row_counts = run_in_parallel(files.sparkSession, load_entity, cleaners)
    quarantined_count = write_and_count(
        find_unrecognized_files(files), child(processed, QUARANTINE_DIR), overwrite
    )
    return row_counts | {QUARANTINE_DIR: quarantined_count}
