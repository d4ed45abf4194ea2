"""Compact the small files left by repeated loads in a table partitioned by ``ano`` and ``mes``."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
)

from pitlake.functions.months import MONTH_COLUMNS, month_number
from pitlake.operators.frames import union_all
from pitlake.session import settings_held
from pitlake.sources.journal import Journal
from pitlake.sources.locations import child
from pitlake.sources.parquet import overwrite_by_month

TARGET_BYTES = 128 << 20
# Each month is a separate scan, so this limits the size of the query plan.
_MONTHS_AT_ONCE = 120
_COMPACTION_WRITE_CONF = {
    # Otherwise the union would merge the nth partition of every month into a single task.
    "spark.sql.unionOutputPartitioning": "false",
    # Skip the sort by month before writing, since each task writes a single month.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def get_file_size_stats(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Return the file count, small file count, largest file size and total size for each month.

    A file is small if it is under a quarter of ``target_bytes``.
    """
    files_df = spark.read.load(table, "binaryFile", recursiveFileLookup=True)
    partition_cols = (
        regexp_extract("path", r"/ano=(\d+)/mes=(\d+)/[^/]*$", group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(MONTH_COLUMNS, start=1)
    )
    return (
        files_df.groupBy(*partition_cols)
        .agg(
            count("*").alias("files"),
            count_if(col("length") < target_bytes / 4).alias("small_files"),
            F.max("length").alias("largest_bytes"),
            F.sum("length").alias("bytes"),
        )
        .dropna()
    )


def compact_months(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES
) -> int:
    """Rewrite months with multiple small files into evenly sized files; return the month count.

    Data is staged in ``<table>/_compaction``, which readers ignore, so an interruption loses no
    rows. If interrupted, rerun this job before anything else writes to the table.
    """

    def publish() -> None:
        with settings_held(
            spark, _build_read_conf(piece_bytes=2 * target_bytes, files_apart=True)
        ):
            balanced_df = _in_even_files(spark, journal.rows, target_bytes)
            overwrite_by_month(balanced_df, table, "dynamic")

    journal = Journal(spark, child(table, "_compaction"), publish)
    journal.recover()
    months_to_compact = (
        get_file_size_stats(spark, table, target_bytes)
        .where("small_files > 1")
        .collect()
    )
    if months_to_compact:
        paths = (
            child(table, f"ano={month.ano}", f"mes={month.mes}")
            for month in months_to_compact
        )
        df = spark.read.options(basePath=table, mergeSchema=True).parquet(*paths)
        for start in range(0, len(months_to_compact), _MONTHS_AT_ONCE):
            batch = months_to_compact[start : start + _MONTHS_AT_ONCE]
            with settings_held(
                spark, _build_read_conf(piece_bytes=math.ceil(target_bytes / 8))
            ):
                overwrite_by_month(
                    _coalesce_month_files(df, batch, target_bytes), journal.rows
                )
            journal.commit()
    journal.empty()
    return len(months_to_compact)


def _build_read_conf(piece_bytes: int, files_apart: bool = False) -> dict[str, str]:
    """Build the Spark conf for an input split size; ``files_apart`` disables file bin-packing."""
    return _COMPACTION_WRITE_CONF | {
        "spark.sql.files.maxPartitionBytes": str(piece_bytes),
        "spark.sql.files.openCostInBytes": str(piece_bytes if files_apart else 1),
        "spark.sql.files.minPartitionNum": "1",
    }


def _coalesce_month_files(
    df: DataFrame, months: list[Row], target_bytes: int
) -> DataFrame:
    """Coalesce each month to one partition per output file, avoiding a shuffle."""
    month_dfs = (
        df.where(f"ano = {month.ano} AND mes = {month.mes}").coalesce(
            max(1, round(month.bytes / target_bytes))
        )
        for month in months
    )
    return _sort_by_month_and_key(union_all(month_dfs))


def _in_even_files(spark: SparkSession, staged: str, target_bytes: int) -> DataFrame:
    """Read the staged data with one partition per output file.

    Staged sizes are used because they exclude small-file overhead. Months with acceptable file
    sizes are copied as is; only the others are repartitioned.
    """
    # Stay below twice the target, since a rewritten file may differ in size from the original.
    needs_rebalance = (col("small_files") > 1) | (
        col("largest_bytes") > 1.75 * target_bytes
    )
    uneven_stats = get_file_size_stats(spark, staged, target_bytes).where(
        needs_rebalance
    )
    bytes_by_month = dict(uneven_stats.select(month_number(), "bytes").collect())
    df = spark.read.parquet(staged)
    if not bytes_by_month:
        return df
    file_counts = [math.ceil(size / target_bytes) for size in bytes_by_month.values()]
    file_count, end_offset = (
        map_from_arrays(lit(list(bytes_by_month)), lit(list(values)))[month_number()]
        for values in (file_counts, accumulate(file_counts))
    )
    partition_id = end_offset - 1 - pmod(F.hash(*df.columns), file_count)
    is_uneven = month_number().isin(list(bytes_by_month))
    repartitioned_df = _sort_by_month_and_key(
        df.where(is_uneven).repartitionById(sum(file_counts), partition_id)
    )
    return repartitioned_df.unionByName(df.where(~is_uneven))


def _sort_by_month_and_key(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(*MONTH_COLUMNS, df.columns[0])
