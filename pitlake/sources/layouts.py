"""Parse delivered CSV files, detecting the layout of each file.

In addition to the files that ``deliveries`` accepts, this recovers files with reordered or extra
columns, semicolon delimiters, or no header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from pitlake.entities import ENTITIES, Entity
from pitlake.functions import csv_text, parsing
from pitlake.operators.frames import with_columns_once


def recover_rows(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's files into raw string columns plus ``recebido_em`` and ``caminho``."""
    entity_files = _with_layout(files.where(_is_in_entity_folder(entity)))
    line = col("line")
    metadata_columns = ["recebido_em", "caminho"]
    values = (
        parsing.empty_as_null(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(entity.columns)
    )
    return (
        entity_files.dropna(subset="places")
        .withColumn("line", explode(csv_text.lines(col("conteudo"))))
        .where(csv_text.holds_data(line, col("header")))
        .select(*metadata_columns, "places", _split_fields(line).alias("fields"))
        .select(*values, *metadata_columns)
    )


def find_unrecognized_files(files: DataFrame) -> DataFrame:
    """Return files that are empty, are outside every entity folder, or have an unknown layout."""
    return _with_layout(files).where(isnull("places")).select(*files.columns)


def _with_layout(files: DataFrame) -> DataFrame:
    """Add the ``semicolons`` flag, ``header`` (empty if absent) and column indexes (``places``)."""
    first_line = col("first_line")
    first_fields = col("heading")
    expected = col("expected")
    columns = (
        when(_is_in_entity_folder(entity), lit(entity.columns)) for entity in ENTITIES
    )
    matched = F.filter(first_fields, lambda field: array_contains(expected, field))
    is_header = sort_array(matched) == sort_array(expected)
    is_data = (size(matched) == 0) & (size(first_fields) == size(expected))
    by_name = transform(
        expected, lambda name: (array_position(first_fields, name) - 1).cast("int")
    )
    by_position = transform(expected, lambda _, index: index)
    inspected_files = (
        files.withColumn("first_line", csv_text.first_line(col("conteudo")))
        .withColumn("semicolons", first_line.contains(";") & ~first_line.contains(","))
        .withColumns(
            {"heading": _split_fields(first_line), "expected": coalesce(*columns)}
        )
    )
    layout = {
        "header": when(is_header, first_line).otherwise(""),
        "places": when(is_header, by_name).when(is_data, by_position),
    }
    return with_columns_once(inspected_files, layout)


def _is_in_entity_folder(entity: Entity) -> Column:
    return col("caminho").startswith(f"{entity.name}/")


def _split_fields(line: Column) -> Column:
    return when(col("semicolons"), csv_text.fields(line, ";")).otherwise(
        csv_text.fields(line)
    )
