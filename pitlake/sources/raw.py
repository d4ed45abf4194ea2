"""The raw layer: one folder of UTF-8 CSV files per entity, each file with a header."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import Entity
from pitlake.sources.counting import write_and_count
from pitlake.sources.locations import child

# Quotes are doubled, backslashes are literal, whitespace is preserved and empty fields are null.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROWS_PER_FILE = 1_000_000


def write_raw(
    rows: DataFrame, raw: str, entity: Entity, compressed: bool = False
) -> int:
    """Overwrite the entity's folder with the unmodified values and return the row count.

    With ``compressed``, files are written as ``.csv.gz``, which ``read_raw`` also supports.
    """
    write = partial(_overwrite_csv, compression="gzip" if compressed else None)
    return write_and_count(rows.select(*entity.columns), child(raw, entity.name), write)


def read_raw(
    spark: SparkSession, raw: str, entity: Entity, split_files: bool = False
) -> DataFrame:
    """Read the entity's rows as strings. The read fails if a header does not match the schema.

    An explicit schema avoids an inference pass and keeps a malformed value from changing a
    column's type. Quoted values may span lines, so each file is read by one task. Set
    ``split_files`` to split large files across tasks, but only if there are no multiline values.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=not split_files
    )
    return reader.schema(entity.raw_schema).csv(child(raw, entity.name))


def _overwrite_csv(rows: DataFrame, folder: str, compression: str | None) -> None:
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.csv(folder, "overwrite", compression=compression)
