"""Ingest external shops' CSV files, one row per file: ``caminho``, ``recebido_em``, ``conteudo``.

Unlike the chain's internal exports, a malformed delivery must not fail the run. Files with an
invalid header are quarantined, and lines with the wrong field count are parsed permissively and
flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode_outer,
    get,
    lit,
    make_valid_utf8,
    size,
    substr,
)

from pitlake.entities import ENTITIES, Entity
from pitlake.functions import csv_text, parsing
from pitlake.sources.locations import qualify_path

_BINARY_FILE_SOURCE = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder with one subfolder per entity. Spark skips zero-byte files."""
    return _as_deliveries(spark.read.load(folder, **_BINARY_FILE_SOURCE), folder)


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive, with the same schema as ``read_deliveries``."""
    files = spark.readStream.load(
        folder, **_BINARY_FILE_SOURCE, maxFilesPerTrigger=files_per_batch
    )
    return _as_deliveries(files, folder)


def _as_deliveries(files: DataFrame, folder: str) -> DataFrame:
    relative_path_start = lit(len(qualify_path(files.sparkSession, folder)) + 1)
    return files.select(
        substr("path", relative_path_start).alias("caminho"),
        col("modificationTime").cast("timestamp_ntz").alias("recebido_em"),
        make_valid_utf8(col("content").cast("string")).alias("conteudo"),
    )


def parse_delivered_rows(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's files with a valid header into raw string columns. Supports streaming.

    Missing trailing fields are null and extra fields are dropped; both mark a row ``malformed``.
    """
    content = col("conteudo")
    line = col("line")
    header = lit(entity.header)
    field_cols = (
        parsing.empty_as_null(get("fields", index)).alias(name)
        for index, name in enumerate(entity.columns)
    )
    is_malformed = size("fields") != len(entity.columns)
    return (
        files.where(_matches_entity(entity))
        .select("caminho", explode_outer(csv_text.lines(content)).alias("line"))
        .where(csv_text.holds_data(line, header))
        .select("caminho", csv_text.fields(line).alias("fields"))
        .select("caminho", *field_cols, is_malformed.alias("malformed"))
    )


def set_aside(files: DataFrame) -> DataFrame:
    """Return the files to quarantine: empty files and those with an invalid header or folder."""
    matches_any_entity = array_contains(array(*map(_matches_entity, ENTITIES)), True)
    return files.where(~matches_any_entity.eqNullSafe(True))


def _matches_entity(entity: Entity) -> Column:
    in_entity_folder = col("caminho").startswith(f"{entity.name}/")
    return in_entity_folder & (csv_text.first_line(col("conteudo")) == entity.header)
