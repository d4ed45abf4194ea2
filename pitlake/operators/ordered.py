"""Running aggregates, lag and lead over groups of any size.

A standard window sorts a whole group in one task. Here the rows are range-partitioned by
(group, order) into evenly sized slices. Windows are evaluated within each slice, and the values a
group carries over between slices are computed from one summary row per slice. At most two groups
cross a slice's boundaries, so there are at most two carry-over rows per shuffle partition, few
enough to broadcast.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pitlake.operators.frames import alias_columns
from pitlake.sources.workspace import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True, eq=False)
class WindowMeasure(ABC):
    """A window function split into three phases so that it can be computed per slice."""

    value: Column

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a group's rows within one slice."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the group's per-slice summaries."""

    @abstractmethod
    def result(self, carried: Column, row_window: WindowSpec) -> Column:
        """Compute a row's final value, using its slice's carry-over value if there is one."""


class RunningSum(WindowMeasure):
    """The cumulative sum up to and including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(_FIRST, -1))

    def result(self, carried: Column, row_window: WindowSpec) -> Column:
        return zeroifnull(carried) + F.sum(self.value).over(
            row_window.rowsBetween(_FIRST, 0)
        )


class RunningMax(WindowMeasure):
    """The cumulative maximum up to and including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.max(summary).over(slice_window.rowsBetween(_FIRST, -1))

    def result(self, carried: Column, row_window: WindowSpec) -> Column:
        return greatest(
            carried, F.max(self.value).over(row_window.rowsBetween(_FIRST, 0))
        )


class GroupSum(WindowMeasure):
    """The sum of the value over the whole group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window.rowsBetween(_FIRST, _LAST))

    def result(self, carried: Column, row_window: WindowSpec) -> Column:
        return coalesce(
            carried, F.sum(self.value).over(row_window.rowsBetween(_FIRST, _LAST))
        )


class Lag(WindowMeasure):
    """The previous row's value, or null for the first row. Wrap nullable values in a struct."""

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def result(self, carried: Column, row_window: WindowSpec) -> Column:
        return coalesce(lag(self.value).over(row_window), carried)


class Lead(WindowMeasure):
    """The next row's value, or null for the last row. Wrap nullable values in a struct."""

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def result(self, carried: Column, row_window: WindowSpec) -> Column:
        return coalesce(lead(self.value).over(row_window), carried)


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by ``keys`` (nulls form a group) and sorted ascending by a unique ``order``."""

    sliced: DataFrame
    keys: list[str]
    order: list[str]

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order: list[str]) -> OrderedGroups:
        """Range-partition and materialize ``df``, since sampled boundaries vary between runs."""
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows but keep the slices, so that later measures need no new range partitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def measure(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        slice_keys = ["_slice", *self.keys]
        carried = self._carried(measures).select(
            struct(*slice_keys).alias("_piece"), struct(*measures).alias("_carried")
        )
        join_condition = [
            col(name).eqNullSafe(col("_piece")[name]) for name in slice_keys
        ]
        row_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        results = {
            name: measure.result(col("_carried")[name], row_window)
            for name, measure in measures.items()
        }
        joined = self.sliced.join(broadcast(carried), join_condition, "left")
        return replace(
            self, sliced=joined.select(*self.sliced.columns, *alias_columns(results))
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        summaries = {
            name: measure.summary(sort_key) for name, measure in measures.items()
        }
        carry_cols = {
            name: measure.carry(col(name), slice_window)
            for name, measure in measures.items()
        }
        spans_slices = count("*").over(slice_window.rowsBetween(_FIRST, _LAST)) > 1
        return (
            self.sliced.groupBy("_slice", *self.keys)
            .agg(*alias_columns(summaries))
            .withColumns({**carry_cols, "_spans_slices": spans_slices})
            .where("_spans_slices")
        )
