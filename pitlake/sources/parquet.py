"""Parquet tables managed by the library, unpartitioned or partitioned by ``ano`` and ``mes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from pitlake.functions.months import month_number
from pitlake.sources.locations import child


def read_parquet(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read with an explicit schema to skip inference and support empty partitioned tables."""
    return spark.read.schema(schema).parquet(*folders)


def overwrite(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, "overwrite")


def overwrite_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    overwrite(rows, folder)
    return read_parquet(rows.sparkSession, rows.schema, folder)


def cluster_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files while still splitting large months across tasks."""
    return rows.hint("rebalance", "ano", "mes")


def overwrite_by_month(rows: DataFrame, folder: str, mode: str = "static") -> None:
    """Overwrite the whole table or, in ``dynamic`` mode, only the month partitions in ``rows``."""
    writer = rows.write.option("partitionOverwriteMode", mode)
    writer.parquet(folder, "overwrite", partitionBy=["ano", "mes"])


def overwrite_month_partitions(rows: DataFrame, folder: str, months: list[int]) -> None:
    """Overwrite the given month partitions, truncating those with no data in ``rows``."""
    observation = Observation()
    observed_df = rows.observe(observation, collect_set(month_number()).alias("months"))
    overwrite_by_month(observed_df, folder, "dynamic")
    for month in set(months).difference(observation.get["months"]):
        partition = child(folder, f"ano={month // 12}", f"mes={month % 12 + 1}")
        rows.drop("ano", "mes").limit(0).write.parquet(partition, "overwrite")
