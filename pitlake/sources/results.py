"""Published reports: one folder per report, containing one ordered CSV file with a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from pitlake.sources.counting import write_and_count

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default (empty) nullValue, the reader cannot distinguish nulls from empty strings. U+FFFF
# is a Unicode noncharacter, which makes it a safe null sentinel.
READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"}


def write_report(report: DataFrame, folder: str) -> int:
    """Overwrite the folder with one CSV file, preserving row order, and return the row count."""
    amounts = {
        name: _format_plain_decimal(col(name))
        for name, dtype in report.dtypes
        if dtype == "double"
    }
    # Reports end in an aggregation, so only aggregated rows go through the single task.
    return write_and_count(
        report.coalesce(1).withColumns(amounts), folder, _overwrite_csv
    )


def read_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a report with the given schema. Empty fields are null and ``""`` is an empty string."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(folder)


def read_numbered_report(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a report and add ``line_no``, each row's 1-based position in the file."""
    # The single file is read as partition 0, so the generated IDs are consecutive from 0.
    line_no = (monotonically_increasing_id() + 1).cast("int")
    return read_report(spark, folder, schema).withColumn("line_no", line_no)


def _overwrite_csv(lines: DataFrame, folder: str) -> None:
    lines.write.options(**_CSV_OPTIONS).csv(folder, "overwrite")


def _format_plain_decimal(amount: Column) -> Column:
    """Avoid scientific notation for spreadsheets: ``33971225.51`` instead of ``3.397122551E7``."""
    formatted = regexp_replace(
        amount.try_cast("decimal(38,10)").cast("string"), r"\.?0*\z", ""
    )
    return coalesce(when(F.abs(amount) >= 1e7, formatted), amount.cast("string"))
