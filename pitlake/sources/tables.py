"""Readers for a folder of raw Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pitlake.entities import ORDENS, Entity
from pitlake.sources.locations import child
from pitlake.sources.parquet import read_parquet

MESSAGE_SCHEMA = StructType(
    [
        StructField("envio_id", LongType()),
        StructField("enviado_em", TimestampNTZType()),
        *ORDENS.raw_schema,
    ]
)
FILE_SCHEMA = StructType(
    [
        StructField("caminho", StringType()),
        StructField("recebido_em", TimestampNTZType()),
        StructField("conteudo", StringType()),
    ]
)


def read_entity(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read the entity's raw table with every column as a string."""
    return _read_table(spark, folder, entity.name, entity.raw_schema)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages that shops send to open, update and correct orders."""
    return _read_table(spark, folder, "ordens_envios", MESSAGE_SCHEMA)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files delivered by external shops, one row per file."""
    return _read_table(spark, folder, "arquivos", FILE_SCHEMA)


def require_columns(spark: SparkSession, folder: str, entity: Entity) -> None:
    """Raise if the table is missing entity columns, which would otherwise be read as all null."""
    location = get_table_path(folder, entity.name)
    actual_columns = spark.read.parquet(location).columns
    if missing := [name for name in entity.columns if name not in actual_columns]:
        raise ValueError(f"{location} lacks the columns {', '.join(missing)}")


def get_table_path(folder: str, name: str) -> str:
    return child(folder, f"{name}.parquet")


def _read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    return read_parquet(spark, schema, get_table_path(folder, name))
