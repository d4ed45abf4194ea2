"""Spark session builders and result comparison helpers for the tests."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitlake.session import build_session

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Stopped(Exception):
    """Raised to simulate a crash at a chosen point."""


def start_session(checkpoint_dir: Path) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("pitlake-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def large_table_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones, with a fractional UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.unionOutputPartitioning", "true")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


def files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("part-*")}


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size of the shuffle files it leaves. Local mode only."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).glob("*/*.data")
        }

    before = list_shuffle_files()
    action()
    total_bytes = 0
    for path in list_shuffle_files() - before:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Return the rows in a canonical order, comparing floating-point values last."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value) for value in values
        ]

    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def read_completed_orders(processed_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{processed_dir}/ordens").query("status == 'Concluído'")


def reference_connected_components(node_keys: list[tuple]) -> list[set]:
    """Find connected components by brute force from (node, key) pairs; shared keys link nodes."""
    components: list[set] = []
    for key in {key for _, key in node_keys}:
        nodes = {node for node, node_key in node_keys if node_key == key}
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    return components


def run_sql(sql: str, folder: Path | str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the folder's Parquet tables with DuckDB and return Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(sql)
        dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
        rows = result.fetchall()
    return [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in dtypes
    ], rows


def assert_matches_sql(result_df: DataFrame, sql: str, folder: Path | str) -> None:
    """Assert that schema and rows match the query's, including order if it ends with ORDER BY."""
    expected_dtypes, expected = run_sql(sql, folder)
    assert result_df.dtypes == expected_dtypes
    actual = collect_tuples(result_df)
    if not any(line.startswith("ORDER BY") for line in sql.splitlines()[-2:]):
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
