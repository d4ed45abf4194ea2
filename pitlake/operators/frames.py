"""Small helpers for reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that expands each input row into one row per record."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions that downstream filters depend on.

    Catalyst inlines a projected expression into every filter that uses it. It cannot push those
    filters through a generator, so here each expression is evaluated once per row.
    """
    computed = explode(array(struct(*alias_columns(columns)))).alias("_computed")
    select_exprs = {name: f"`{name}`" for name in df.columns}
    select_exprs |= {name: f"_computed.`{name}`" for name in columns}
    return df.select("*", computed).selectExpr(*select_exprs.values())
