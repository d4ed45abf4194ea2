"""Tests for compaction's shuffle size and its handling of unevenly sized output files."""

from __future__ import annotations

import pyarrow.parquet as pq

from pitlake.jobs import compaction
from tests.support import files, sort_rows, measure_shuffle_bytes


def load(
    spark,
    table: str,
    month: int,
    num_rows: int,
    num_files: int,
    key: str = "md5(string(id))",
):
    df = spark.range(num_rows, numPartitions=num_files)
    df = df.selectExpr(f"{key} AS key", "2024 AS ano", f"{month} AS mes")
    df.write.parquet(table, "append", ["ano", "mes"])


def assert_sorted_by_key(folder):
    for path in files(folder):
        keys = pq.ParquetFile(path).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_compacts_small_files_without_shuffling_rows(spark, tmp_path):
    table, target_bytes = str(tmp_path), 200_000
    for month in (1, 2):
        load(spark, table, month, 12_000, 16)
    before = sort_rows(spark.read.parquet(table))
    assert (
        measure_shuffle_bytes(
            spark, lambda: compaction.compact_months(spark, table, target_bytes)
        )
        < 20_000
    )
    assert sort_rows(spark.read.parquet(table)) == before
    stats_df = compaction.get_file_size_stats(spark, table, target_bytes)
    assert sort_rows(stats_df.select("mes", "files", "small_files")) == [
        (1, 2, 0),
        (2, 2, 0),
    ]
    assert_sorted_by_key(tmp_path / "ano=2024")


def test_repartitions_months_with_uneven_merged_files(spark, tmp_path, monkeypatch):
    """January has one oversized file, February is mostly file overhead, the rest merge evenly."""
    monkeypatch.setattr(compaction, "_MONTHS_AT_ONCE", 3)
    table, target_bytes = str(tmp_path), 10_000
    load(spark, table, 1, 3000, 1)
    load(spark, table, 2, 60, 60, key="'same'")
    for month in (1, 3, 4):
        load(spark, table, month, 10, 2)
    before = sort_rows(spark.read.parquet(table))
    assert compaction.compact_months(spark, table, target_bytes) == 4
    assert sort_rows(spark.read.parquet(table)) == before
    for month in compaction.get_file_size_stats(spark, table, target_bytes).collect():
        assert month.small_files <= 1 and month.largest_bytes <= 2 * target_bytes
    assert_sorted_by_key(tmp_path / "ano=2024")
    assert compaction.compact_months(spark, table, target_bytes) == 0
