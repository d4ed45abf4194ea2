"""Streaming helpers for feeds: folders that continuously receive new Parquet files."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitlake.sources.parquet import read_parquet
from pitlake.sources.workspace import new_folder


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a feed as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_as_stream(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of roughly ``batches`` micro-batches, for backfills.

    A file stream only consumes whole files, so each partition is written as several consecutive
    files. This avoids a shuffle and gives each batch the same read parallelism as the table.
    """
    spark = df.sparkSession
    folder = new_folder(df.sparkSession, "feed")
    partition_ids = df.select(spark_partition_id().alias("split"))
    num_rows, num_partitions = partition_ids.agg(
        count("*"), count_distinct("split")
    ).first()
    rows_per_file = math.ceil(num_rows / (batches * max(num_partitions, 1)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, "append")
    num_files = len(read_parquet(spark, df.schema, folder).inputFiles())
    return read_feed(spark, folder, df.schema, math.ceil(num_files / batches))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. It must be idempotent: the last may be replayed.

    With an ``interval`` such as ``"1 minute"``, the query keeps running; otherwise it stops once
    all available data is processed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()
