"""SQL access to the stored layers, for BI tools and ad hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import ENTITIES
from pitlake.jobs.publish import plan_results
from pitlake.sources.locations import child, qualify_path
from pitlake.sources.processed import read_processed
from pitlake.sources.results import READ_OPTIONS, read_report


def read_processed_tables(spark: SparkSession, processed: str) -> dict[str, DataFrame]:
    """Read the four processed tables, keyed by entity name."""
    return {
        entity.name: read_processed(spark, processed, entity) for entity in ENTITIES
    }


def read_result_tables(
    spark: SparkSession, processed: str, results: str
) -> dict[str, DataFrame]:
    """Read the result tables. CSV is untyped, so schemas come from the plans that wrote them."""
    return {
        name: read_report(spark, child(results, name), plan.schema)
        for name, plan in plan_results(spark, processed).items()
    }


def register_views(spark: SparkSession, processed: str, results: str) -> None:
    """Register each processed and result table as a temp view named after its directory."""
    tables = read_processed_tables(spark, processed) | read_result_tables(
        spark, processed, results
    )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, processed: str, results: str, statement: str
) -> DataFrame:
    """Run a SQL statement against the processed and result tables."""
    register_views(spark, processed, results)
    return spark.sql(statement)


def register_tables(
    spark: SparkSession, processed: str, results: str, database: str
) -> list[str]:
    """Register each table in a metastore database so that other sessions and engines can query it.

    The tables are external, so the data files are untouched. Rerunning replaces the table
    definitions, which is how new monthly partitions are discovered.
    """
    entities = read_processed_tables(spark, processed)
    reports = plan_results(spark, processed)
    for name, df in entities.items():
        table, path = f"{database}.{name}", qualify_path(spark, child(processed, name))
        _drop_table(spark, table)
        # Spark only discovers partition columns when it infers the schema.
        schema = None if df.inputFiles() else df.schema
        spark.catalog.createTable(table, path, "parquet", schema)
        if any(column.isPartition for column in spark.catalog.listColumns(table)):
            spark.catalog.recoverPartitions(table)
    for name, plan in reports.items():
        table, path = f"{database}.{name}", qualify_path(spark, child(results, name))
        _drop_table(spark, table)
        spark.catalog.createTable(table, path, "csv", plan.schema, **READ_OPTIONS)
    return [f"{database}.{name}" for name in [*entities, *reports]]


def _drop_table(spark: SparkSession, table: str) -> None:
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table, so replacing it would destroy it"
        )
    spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})
