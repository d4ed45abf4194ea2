"""Helpers for time series with one row per day or month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
)


def latest(df: DataFrame, column: str) -> Column:
    """Return the maximum value of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def fill_missing_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Add rows for missing dates between the first and last date, filling numeric nulls with 0."""
    calendar = df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return (
        calendar.select(explode("days").alias(date_col))
        .join(df, date_col, "left")
        .fillna(0)
    )


def with_lagged_values(
    df: DataFrame, period_col: str, value_col: str, lags: Iterable[int]
) -> DataFrame:
    """Add ``earlier``, a map from each lag to the value that many periods before.

    Missing periods are omitted from the map, which is null if all are missing. Values are shifted
    forward by each lag and joined back, so no single task has to hold the whole series.
    """
    lag_map = map_from_entries(array_sort(collect_list(struct("lag", value_col))))
    lagged = (
        df.select(period_col, value_col, explode(lit(list(lags))).alias("lag"))
        .groupBy((col(period_col) + col("lag")).alias(period_col))
        .agg(lag_map.alias("earlier"))
    )
    return df.join(lagged, period_col, "left")
