"""A persisted batch of changes, used for key lookups in a much larger table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace

from pitlake.sources.parquet import overwrite_table

# IDs that differ only in their last four digits form a block.
_KEY_SUFFIX_PATTERN = r"[0-9]{1,4}\s*\z"
# A batch spanning this many blocks or more is too scattered to benefit from data skipping.
_MAX_BLOCKS = 10_000
_MAX_RANGES = 16


@dataclass(frozen=True, eq=False)
class KeyedBatch:
    """Persisted rows and a predicate that covers their keys with a small number of ranges."""

    rows: DataFrame
    key: str
    in_key_range: Column

    @classmethod
    def stored(cls, df: DataFrame, key: str, folder: str) -> KeyedBatch:
        """Overwrite ``folder`` with ``df`` and compute the ranges that cover its keys."""
        df = overwrite_table(df, folder)
        blocks = df.dropna(subset=key).groupBy(
            regexp_replace(key, _KEY_SUFFIX_PATTERN, "").alias("block")
        )
        block_bounds = (
            blocks.agg(F.min(key), F.max(key))
            .drop("block")
            .limit(_MAX_BLOCKS)
            .collect()
        )
        predicates = (
            col(key).between(*bounds) for bounds in _merge_ranges(sorted(block_bounds))
        )
        return cls(
            df, key, reduce(or_, predicates, lit(len(block_bounds) == _MAX_BLOCKS))
        )

    def matches(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the batch.

        The range predicate is pushed down to the Parquet scan, enabling page skipping in files
        sorted by key. The remaining rows are not shuffled if the keys fit the broadcast threshold.
        """
        return table.where(self.in_key_range).join(self.rows, self.key, "semi")


def _merge_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted ranges, keeping only the widest gaps (those with the shortest common prefix)."""

    def common_prefix_length(i: int) -> int:
        return (
            len(commonprefix([str(ranges[i - 1][1]), str(ranges[i][0])])) if i else -1
        )

    start_indices = sorted(
        sorted(range(len(ranges)), key=common_prefix_length)[:_MAX_RANGES]
    )
    return [
        (ranges[start][0], max(upper for _, upper in ranges[start:end]))
        for start, end in zip(start_indices, [*start_indices[1:], None])
    ]
