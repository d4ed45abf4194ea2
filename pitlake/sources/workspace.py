"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pitlake.sources.locations import child, resolve_hadoop_path
from pitlake.sources.parquet import read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_step")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder all executors can access: the checkpoint dir, else a warehouse subfolder."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or child(spark.conf.get("spark.sql.warehouse.dir"), "_working")
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    folder = child(get_shared_folder(spark), f"pitlake-{purpose}-{uuid4().hex}")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the planner an accurate size.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.mode("append").parquet(folder)
    materialized_df = read_parquet(df.sparkSession, df.schema, folder)
    _materialized_paths[materialized_df] = folder
    _step_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of ``step``, then release the intermediate tables it created."""
    intermediate_tables = []
    token = _step_tables.set(intermediate_tables)
    try:
        df = step(*args)
    finally:
        _step_tables.reset(token)
    materialized_df = materialize(df)
    release(*intermediate_tables)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other tables are ignored."""
    for table in tables:
        if folder := _materialized_paths.pop(table, None):
            file_system, path = resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)
