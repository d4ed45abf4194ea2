"""Deterministic deduplication by key, independent of input order and partitioning.

Rows are compared by their non-key columns from left to right (strings by code point, nulls first).
The selection is an aggregate, so each map task emits one row per key and hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    get,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pitlake.operators.costs import is_large_scan
from pitlake.sources.workspace import materialize

# Maximum blocks and 64-bit words per block in the duplicate-key bitmap, which caps it at 16 MB.
_BLOCKS, _WORDS = 1 << 17, 16


def min_row_per_key(df: DataFrame, keys: list[str], **extra_aggs: Column) -> DataFrame:
    """Return the minimum row for each key, followed by any extra per-key aggregates."""
    return _select_row_per_key(df, keys, F.min, extra_aggs)


def max_row_per_key(df: DataFrame, keys: list[str], **extra_aggs: Column) -> DataFrame:
    """Return the maximum row for each key, followed by any extra per-key aggregates."""
    return _select_row_per_key(df, keys, F.max, extra_aggs)


def deduplicate_by_key(df: DataFrame, key: str, counted: bool = False) -> DataFrame:
    """Apply ``min_row_per_key`` to an entity table; if ``counted``, add row counts as ``copies``.

    For a large file scan, only the key hashes and the duplicate candidates are shuffled. The
    trade-off is one scan of the keys and two scans of the full rows.
    """
    extra_aggs = {"copies": count("*")} if counted else {}
    if not is_large_scan(df):
        return min_row_per_key(df, [key], **extra_aggs)
    unique_rows, candidates = _split_duplicate_candidates(df, key)
    unique_rows = unique_rows.withColumns(
        dict.fromkeys(extra_aggs, lit(1).cast("bigint"))
    )
    return min_row_per_key(candidates, [key], **extra_aggs).unionByName(unique_rows)


def _split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows whose key is known to be unique and duplicate candidates.

    Each duplicate key sets one bit in a bitmap. A unique key that maps to the same bit is a
    harmless false positive and is treated as a candidate.
    """

    def get_bit_position(key_hash: Column) -> tuple[Column, Column, Column]:
        word = shiftright(key_hash, 6) % (_BLOCKS * _WORDS)
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (key_hash % 64).cast("int")
        )
        return word % _BLOCKS, (word / _BLOCKS).cast("int"), mask

    # A 40-bit hash keeps the shuffle small and collides far less often than bitmap positions do.
    key_hash = shiftrightunsigned(xxhash64(key), 24)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("digest")).count().where(col("count") > 1)
    )
    block, word, mask = get_bit_position(col("digest"))
    words = array(*(bit_or(when(word == n, mask)) for n in range(_WORDS)))
    bitmap = duplicate_hashes.groupBy(block.alias("_block")).agg(words.alias("_words"))
    # Without AQE, counting the keys would otherwise have to finish within the broadcast timeout.
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
        bitmap = materialize(bitmap)

    block, word, mask = get_bit_position(key_hash)
    joined = df.join(broadcast(bitmap), block == col("_block"), "left")
    is_unique = zeroifnull(get("_words", word)).bitwiseAND(mask) == 0
    return joined.where(is_unique).select(df.columns), joined.where(~is_unique).select(
        df.columns
    )


def _select_row_per_key(
    df: DataFrame,
    keys: list[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    aliased_aggs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    aggregated = df.groupBy(*keys).agg(
        agg_func(value_struct).alias("_row"), *aliased_aggs
    )
    return aggregated.select(*keys, "_row.*", *extra_aggs)


def mark_chosen(df: DataFrame, key: str) -> DataFrame:
    """Add a ``chosen`` flag that is true for exactly one minimum row per non-null key.

    Rows are first ranked within each input partition, and only the top row from each is then ranked
    globally, so the duplicates of a hot key are never all shuffled to one task.
    """
    value_cols = [name for name in df.columns if name != key]

    def is_first_in(group: Column) -> Column:
        return (
            row_number().over(Window.partitionBy(key, group).orderBy(*value_cols)) == 1
        )

    chosen = col("chosen")
    partition_id = col("_split")
    return (
        df.withColumn("_split", spark_partition_id())
        .withColumn("chosen", col(key).isNotNull() & is_first_in(partition_id))
        .withColumn("chosen", chosen & is_first_in(when(~chosen, partition_id)))
        .drop("_split")
    )
