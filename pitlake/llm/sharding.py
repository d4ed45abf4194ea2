"""Shard rows on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points (virtual nodes) on the ring. A key is assigned to the first point
clockwise from its hash whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys are assigned by their rank in ring order (``turn``). Each point receives a contiguous range of
ranks, so overflow can be computed from one count per point, and the rows only need to be numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pitlake.llm.expressions import replace_element
from pitlake.operators.ordered import OrderedGroups, RunningSum
from pitlake.sources.workspace import materialize, release

POINTS_PER_SHARD = 256
# Caps the size of tables that are aggregated in one task or broadcast (a few rows per point).
MAX_RING_POINTS = 1 << 19


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    points_per_shard: int = POINTS_PER_SHARD,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a gapless zero-based row number within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer keys move when rows or shards are added. Computing the overflow
    takes O(shards * points) time, so reduce ``points_per_shard`` when using hundreds of shards.

    Null keys are treated like any other key. Rows with the same key, including duplicate rows, each
    get their own slot and overflow normally, so a hot key cannot overload a shard or a task.
    Other columns pass through unchanged. Empty input gives an empty result.
    """
    if (
        slack < 0
        or num_shards < 1
        or not 0 < num_shards * points_per_shard <= MAX_RING_POINTS
    ):
        raise ValueError(
            f"need a slack of 0 or more, and 1 to {MAX_RING_POINTS} ring points"
        )
    num_points = num_shards * points_per_shard
    keys = df.drop("shard", "slot").select(
        xxhash64(key).alias("position"),
        xxhash64(to_json(struct("*"))).alias("content"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    ring = df.sparkSession.range(num_points).select(
        xxhash64(lit("ring"), "id").alias("position"),
        floor(col("id") / points_per_shard).cast("int").alias("shard"),
    )
    is_key = col("shard").isNull()
    ordered_ring = OrderedGroups.of(
        keys.unionByName(ring, allowMissingColumns=True),
        [],
        ["position", "content", "copy"],
    )
    num_rows = ordered_ring.rows.count() - num_points
    with_counts = ordered_ring.measure(arrived=RunningSum(is_key.cast("long"))).rows

    stops = materialize(_build_ring_stops(with_counts.where(~is_key), num_rows))
    ranges = materialize(
        _compute_assignment_ranges(
            stops, _compute_shard_capacities(num_rows, num_shards, slack)
        )
    )
    release(stops)
    ranked_rows = with_counts.where(is_key).select(
        "row", (col("arrived") - 1).alias("turn")
    )
    return _join_assignment_ranges(
        ranked_rows, ranges, width=num_rows // num_points + 1
    ).select(
        "row.*",
        "shard",
        (col("first_slot") + col("turn") - col("first_turn")).alias("slot"),
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write a new directory partitioned by shard, with file names that sort in slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> Column:
    def get_capacity(shard: Column) -> Column:
        if slack:
            return ceil(lit(num_rows * (1 + slack) / num_shards))
        return (shard < num_rows % num_shards).cast("long") + num_rows // num_shards

    return transform(sequence(lit(0), lit(num_shards - 1)), get_capacity)


def _build_ring_stops(points: DataFrame, num_rows: int) -> DataFrame:
    """Return one ``stop`` per point per pass around the ring, with the cumulative key count.

    Two passes are enough to assign every key.
    """
    ring_pass = col("lap")
    return points.withColumn("lap", explode(lit([0, 1]))).select(
        struct(ring_pass, "position").alias("stop"),
        "shard",
        when(ring_pass == 0, col("arrived")).otherwise(num_rows).alias("arrived"),
    )


def _compute_assignment_ranges(stops: DataFrame, capacities: Column) -> DataFrame:
    """Compute the range of key ranks ``[first_turn, end_turn)`` assigned at each stop."""
    empty_shards = transform(
        capacities, lambda capacity: _shard_state(capacity, lit(0).cast("long"))
    )
    walk = aggregate(
        sort_array(collect_list(struct("stop", "shard", "arrived"))),
        _walk_state(lit(0).cast("long"), empty_shards),
        _fill_shard_at_stop,
    )
    shard_cutoffs = stops.agg(walk["shards"]["closed_at"].alias("all")).select(
        posexplode("all").alias("shard", "closed_at")
    )
    ring_window = Window.orderBy("stop")
    length = col("end_turn") - col("first_turn")
    return (
        stops.join(broadcast(shard_cutoffs), "shard")
        .withColumn("end_turn", F.max(least("arrived", "closed_at")).over(ring_window))
        .withColumn("first_turn", lag("end_turn", default=0).over(ring_window))
        .where(length > 0)
        .withColumn(
            "first_slot", F.sum(length).over(ring_window.partitionBy("shard")) - length
        )
        .select("shard", "first_turn", "end_turn", "first_slot")
    )


def _fill_shard_at_stop(walk: Column, stop: Column) -> Column:
    """Assign pending keys to the stop's shard up to capacity; the rest overflow to the next stop."""
    num_pending = stop["arrived"] - walk["placed"]
    capacity = walk["shards"][stop["shard"]]["room"]
    num_assigned = least(num_pending, capacity)
    total_assigned = walk["placed"] + num_assigned
    shards = replace_element(
        walk["shards"],
        stop["shard"],
        _shard_state(capacity - num_assigned, total_assigned),
    )
    return when(num_assigned > 0, _walk_state(total_assigned, shards)).otherwise(walk)


def _walk_state(total_assigned: Column, shards: Column) -> Column:
    return struct(total_assigned.alias("placed"), shards.alias("shards"))


def _shard_state(remaining_capacity: Column, closed_at: Column) -> Column:
    """Build a shard's state struct. ``closed_at`` is one past the last key rank assigned to it."""
    return struct(remaining_capacity.alias("room"), closed_at.alias("closed_at"))


def _join_assignment_ranges(
    ranked_rows: DataFrame, ranges: DataFrame, width: int
) -> DataFrame:
    """Run the range join as an equi-join by exploding each range into the rank bins it overlaps."""
    bins = expr(
        f"explode(sequence(first_turn div {width}, (end_turn - 1) div {width}))"
    )
    return (
        ranked_rows.withColumn("block", expr(f"turn div {width}"))
        .join(broadcast(ranges.withColumn("block", bins)), "block")
        .where("first_turn <= turn AND turn < end_turn")
    )
