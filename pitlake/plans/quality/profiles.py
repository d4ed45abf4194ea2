"""Column-level profiling of a raw table, without sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    lit,
    posexplode,
    trim,
    when,
    zeroifnull,
)

from pitlake.entities import Entity
from pitlake.functions import parsing

_VALUE_TYPES = ["null", "int", "double", "date", "text"]


def infer_types(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count each column's values by parsed type and infer a type that fits all of them."""
    type_counts = (
        _count_rows_where(col("class") == name).alias(f"{name}_values")
        for name in _VALUE_TYPES
    )
    has_int, has_double, has_date, has_text = (
        col(f"{name}_values") > 0 for name in _VALUE_TYPES[1:]
    )
    inferred_type = (
        when(has_text | (has_date & (has_int | has_double)), "string")
        .when(has_date, "date")
        .when(has_double, "double")
        .when(has_int, "int")
        .otherwise("string")
    )
    return (
        _unpivot_columns(raw, entity)
        .withColumn("class", _infer_value_type(trim("value")))
        .groupBy("place")
        .agg(*type_counts)
        .select(
            *_build_column_labels(entity), "*", inferred_type.alias("inferred_type")
        )
        .drop("place")
    )


def profile_text_columns(raw: DataFrame, entity: Entity) -> DataFrame:
    """Compute count and length statistics per column, for validating a copy against its source."""
    length = zeroifnull(F.length("value"))
    return (
        _unpivot_columns(raw, entity)
        .groupBy("place", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("place")
        .agg(
            F.sum("rows").alias("row_count"),
            _count_rows_where(col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(length * col("rows")).alias("total_chars"),
            F.max(length).alias("max_chars"),
        )
        .select(
            *_build_column_labels(entity), (col("place") + 1).alias("column_no"), "*"
        )
        .drop("place")
    )


def _unpivot_columns(raw: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot to one row per cell.

    A zero-weight placeholder row ensures that every column appears even if the table is empty.
    """
    placeholder = raw.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    weighted = raw.withColumn("rows", lit(1)).unionByName(
        placeholder, allowMissingColumns=True
    )
    cells = weighted.select(
        "rows", posexplode(array(*entity.columns)).alias("place", "value")
    )
    return cells.withColumn("value", parsing.empty_as_null(col("value")))


def _build_column_labels(entity: Entity) -> list[Column]:
    column_name = get(lit(entity.columns), col("place"))
    return [lit(entity.name).alias("entity"), column_name.alias("column_name")]


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def _infer_value_type(text: Column) -> Column:
    def is_parseable(pattern: str, parsed: Column) -> Column:
        return parsing.matches(text, pattern) & parsed.isNotNull()

    # This ASCII range covers signs, the decimal point and digits, so most text skips the regexes.
    starts_like_number = F.ascii(text).between(ord("+"), ord("9"))
    return (
        when(text.isNull(), "null")
        .when(~starts_like_number, "text")
        .when(is_parseable(parsing.INTEGER_PATTERN, text.try_cast("int")), "int")
        .when(is_parseable(parsing.NUMBER_PATTERN, parsing.number(text)), "double")
        .when(is_parseable(parsing.FULL_DATE_PATTERN, text.try_cast("date")), "date")
        .otherwise("text")
    )
