"""Exact ranks and quantiles from a histogram of the values, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pitlake.operators.ordered import GroupSum, OrderedGroups, RunningSum
from pitlake.operators.skew import skew_aware_join


def exact_quantiles(
    df: DataFrame, keys: list[str], value_col: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Return each named quantile per group of n rows: the value at rank ``ceil(fraction * n)``."""

    def quantile(fraction: Fraction) -> Column:
        reaches_rank = (
            col("_up_to") * fraction.denominator >= col("_all") * fraction.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    quantiles = (quantile(fraction).alias(name) for name, fraction in fractions.items())
    return (
        _compute_cumulative_counts(df, keys, value_col).groupBy(*keys).agg(*quantiles)
    )


def with_rank(
    df: DataFrame, keys: list[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank within its group. Ties share a rank, as in SQL ``RANK``."""
    rank = col("_all") - col("_up_to") + 1
    ranks = _compute_cumulative_counts(df, keys, value_col).select(
        *keys, value_col, rank.alias(rank_col)
    )
    return skew_aware_join(df, ranks, [*keys, value_col])


def _compute_cumulative_counts(
    df: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    histogram = OrderedGroups.of(
        df.groupBy(*keys, value_col).count(), keys, [value_col]
    )
    count = col("count")
    return histogram.measure(_up_to=RunningSum(count), _all=GroupSum(count)).rows
