"""Join 64-bit fingerprints by Hamming distance using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor
as a build row (``is_host``) and replicated as a probe row to every anchor within the covering
radius plus the search distance. By the triangle inequality, it probes the nearest anchor of every
fingerprint within that distance.

The code is the perfect Hamming code of length 31 and radius 1, applied to each half of the
fingerprint: two fingerprints within 3 bits are within 1 in one half. This needs 32 replicas per
fingerprint across 2^27 anchors, whereas a single Hamming code over all bits would need 10,000.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from pitlake.llm.batches import (
    ragged_range,
    find_run_starts,
    slice_by_weight,
    rebatch_by_group,
)
from pitlake.llm.clusters import find_local_components
from pitlake.operators.skew import skew_aware_join

TILE_SIZE = 1024
MAX_DISTANCE = 7
_CODE_BITS, _CHECK_BITS = 31, 5
_MAX_COMPARISONS_PER_CHUNK = 1 << 20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning each connected component of matching fingerprints.

    Fingerprints match if they are within ``max_distance``. The ``fingerprint`` column should be
    distinct. A skewed anchor is split into tiles of about ``tile_size`` build rows by ``tile_size``
    probe rows, which are compared in separate tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")
    tiles = _assign_tiles(
        _replicate_to_anchors(fingerprints, reach=1 + max_distance // 2), tile_size
    )
    return (
        tiles.repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", "is_host")
        .mapInArrow(
            partial(_compare_tiles, max_distance=max_distance), "one long, other long"
        )
    )


def _replicate_to_anchors(fingerprints: DataFrame, reach: int) -> DataFrame:
    word = expr("shiftrightunsigned(fingerprint, 32 * half)").bitwiseAND(
        (1 << _CODE_BITS) - 1
    )
    return (
        fingerprints.select("fingerprint", explode(lit([0, 1])).alias("half"))
        .select(
            "*",
            posexplode(_build_correction_table(reach)[_syndrome(word)]).alias(
                "place", "flips"
            ),
        )
        .select(
            (word.bitwiseXOR(col("flips")) * 2 + col("half")).alias("anchor"),
            (col("place") == 0).alias("is_host"),
            "fingerprint",
        )
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of the set bits, which is zero for a codeword."""

    def check_parity(bit: int) -> Column:
        mask = sum(1 << pos - 1 for pos in range(1, _CODE_BITS + 1) if pos >> bit & 1)
        return bit_count(word.bitwiseAND(mask)) % 2 * (1 << bit)

    return reduce(add, map(check_parity, range(_CHECK_BITS)))


def _build_correction_table(reach: int) -> Column:
    """Build XOR masks per syndrome: the nearest anchor first, then all anchors within ``reach``."""
    masks = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(reach + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                f"{sum(1 << pos - 1 for pos in positions)}L"
            )
    rows = (f"array({row[0]}, {', '.join(row)})" for row in masks)
    return expr(f"array({', '.join(rows)})")


def _assign_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Copy each build row across one row of its anchor's tile grid, and each probe down one column."""
    is_build = col("is_host")
    grids = (
        replicas.groupBy("anchor")
        .agg(
            ceil(count_if(is_build) / tile_size).alias("height"),
            ceil(count_if(~is_build) / tile_size).alias("width"),
        )
        .where("width > 1")
    )
    height = greatest("height", lit(1))
    width = greatest("width", lit(1))
    salt = xxhash64("fingerprint")
    step = col("step")
    steps = sequence(lit(0), when(is_build, width).otherwise(height) - 1)
    row = when(is_build, pmod(salt, height)).otherwise(step)
    column = when(is_build, step).otherwise(pmod(salt, width))
    return (
        skew_aware_join(replicas, grids, ["anchor"], "left")
        .withColumn("step", explode(steps))
        .select(
            "anchor", (row * width + column).alias("tile"), "is_host", "fingerprint"
        )
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for each tile's matches. Its probe rows must precede its build rows."""
    for tiles in rebatch_by_group(batches, "anchor", "tile"):
        anchor, tile, is_build, fingerprint = (
            column.to_numpy() for column in tiles.columns
        )
        tile_starts = find_run_starts(anchor, tile)
        build_rows = np.flatnonzero(is_build)
        tile_idx = np.searchsorted(tile_starts, build_rows, "right") - 1
        probe_starts = tile_starts[tile_idx]
        probe_counts = np.add.reduceat(~is_build, tile_starts)[tile_idx]
        for chunk in slice_by_weight(probe_counts, _MAX_COMPARISONS_PER_CHUNK):
            left = np.repeat(fingerprint[build_rows[chunk]], probe_counts[chunk])
            right = fingerprint[ragged_range(probe_starts[chunk], probe_counts[chunk])]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_edge = (left < right) & (distance <= max_distance)
            nodes, roots = find_local_components(left[is_edge], right[is_edge])
            yield pa.record_batch([roots, nodes], ["one", "other"]).filter(
                roots != nodes
            )
