"""Skew-aware joins that spread a hot key, such as a fleet customer, over many tasks.

Spark's adaptive skew handling does not split a join whose other side comes directly from an
aggregation, and never splits a window. These joins salt the hot keys explicitly instead.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pitlake.operators.costs import (
    get_broadcast_threshold,
    fits_broadcast,
    materialize_if_expensive,
)
from pitlake.sources.workspace import materialize, release

SALT = "_salt"
ROWS_PER_SALT = 20_000
# Caps the broadcast list of hot keys at about a megabyte. Less frequent keys are joined unsalted.
MAX_SALTED_KEYS = 100_000
_SALTS_PER_PARTITION = 4
# Estimated size of a key plus one short value.
_BYTES_PER_LOOKUP_ROW = 32


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
    source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides so that each matching pair still joins exactly once.

    Left rows with a hot key are salted by a hash of their values and partition id, which spreads
    even exact duplicates and is stable across task retries. The matching right rows are replicated
    for every salt. All other keys get salt 0.

    If ``source``, the materialized table that the left keys come from, is given, hot keys are
    counted there. This avoids materializing a left side that is the output of another join.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_salts = lit(num_partitions * _SALTS_PER_PARTITION)
    salts_per_key = least(ceil(col("count") / rows_per_salt), max_salts)
    if source is None:
        left = source = materialize_if_expensive(left)
    key_hash = xxhash64(*keys)
    hot_keys = (
        source.groupBy(key_hash.alias("_key_hash"))
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .select("_key_hash", salts_per_key.cast("int").alias("_shares"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )

    num_salts = coalesce("_shares", lit(1))
    row_hash = xxhash64(spark_partition_id(), *left.columns)
    left_salt = when(num_salts > 1, pmod(row_hash, num_salts).cast("int")).otherwise(0)
    right_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        with_salt_count(left).select(*left.columns, left_salt.alias(SALT)),
        with_salt_count(right).select(*right.columns, right_salts.alias(SALT)),
    )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` for a left side that may be skewed.

    The right side is broadcast if it fits within the session's threshold, which avoids shuffling
    the left side. Otherwise a shuffle join is used with the hot keys salted; see ``salt_hot_keys``.
    """
    if not fits_broadcast(right):
        # Spark estimates an aggregate of a large table as large; materialize to get its real size.
        right = materialize_if_expensive(right)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys, how)
    left, right = salt_hot_keys(left, right, keys, rows_per_salt, source)
    return left.join(right, [*keys, SALT], how).drop(SALT)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    source: DataFrame,
) -> DataFrame:
    """Like ``skew_aware_join``, for a narrow, materialized lookup table with one row per key.

    If the lookup table exceeds the broadcast threshold, the most frequent keys that fit are still
    broadcast, and only rows with other keys are shuffled. Key frequencies are counted in the
    materialized ``source``.
    """
    capacity = get_broadcast_threshold(df) // _BYTES_PER_LOOKUP_ROW
    if capacity <= 0 or fits_broadcast(lookup):
        return skew_aware_join(df, lookup, [key], how, source=source)
    key_counts = materialize(source.groupBy(key).agg(count("*").alias("_uses")))
    frequency_cutoff = 0
    # Safe to collect: n rows have fewer than sqrt(2n) distinct key frequencies.
    for frequency, num_keys in sorted(
        key_counts.groupBy("_uses").count().collect(), reverse=True
    ):
        capacity -= num_keys
        if capacity < 0:
            frequency_cutoff = frequency
            break
    hot_lookup = materialize(
        key_counts.where(col("_uses") > frequency_cutoff)
        .select(key)
        .join(lookup.withColumn("_found", lit(True)), key, "left")
        .fillna(False, "_found")
    )
    release(key_counts)

    joined = df.join(broadcast(hot_lookup), key, "left")
    has_match = coalesce("_found", when(isnull(key), False))
    resolved = joined.where(
        has_match if how == "inner" else has_match.isNotNull()
    ).drop("_found")
    remaining = joined.where(has_match.isNull()).select(df.columns)
    if frequency_cutoff > ROWS_PER_SALT:
        remaining = skew_aware_join(remaining, lookup, [key], how, source=source)
    else:
        remaining = remaining.join(lookup, key, how)
    return resolved.unionByName(remaining)


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: list[str],
    row_time_col: str,
    event_time_col: str,
    direction: Literal["backward", "forward"],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join each row to its key's nearest event at or before (backward) or at or after (forward) it.

    Unmatched rows get nulls. Key and time columns must not be null, and events must first be
    reduced to one per key and day, so that the date range bounds the events replicated for a hot
    key. Rows and events are merged in a single sort, without generating candidate pairs.
    """
    row_columns = df.columns
    event_struct = struct(*(name for name in events.columns if name not in keys))
    df, events = salt_hot_keys(df, events, keys, rows_per_salt)
    timeline = df.withColumn("_at", col(row_time_col)).unionByName(
        events.select(
            *keys, SALT, col(event_time_col).alias("_at"), event_struct.alias("_event")
        ),
        allowMissingColumns=True,
    )
    is_input_row = col("_event").isNull()
    running_window = (
        Window.partitionBy(*keys, SALT)
        .orderBy(asc("_at") if direction == "backward" else desc("_at"), is_input_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.repartition(*keys, SALT)
        .withColumn("_nearest", last("_event", ignorenulls=True).over(running_window))
        .where(is_input_row)
        .select(*row_columns, "_nearest.*")
    )
