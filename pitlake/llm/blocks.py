"""Shuffle small records of 64-bit integers in compressed blocks to avoid per-row overhead.

A matrix holds one record per column. Its first row is a hash, range-partitioned into buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pitlake.llm.batches import split_batches, find_run_starts, rebatch_by_group

# Records of different heights (field counts) can share a shuffle and are grouped separately.
BLOCK_SCHEMA = "bucket long, height long, block binary"
# Above this many buckets, blocks would be too small, so records are partitioned in two passes.
MAX_FAN_OUT = 8192


class BlockShuffle(NamedTuple):
    """A bucketed block shuffle. Choose enough buckets for each to fit in a task's memory."""

    buckets: int
    max_fan_out: int = MAX_FAN_OUT

    def deal(self, records: np.ndarray) -> pa.RecordBatch:
        """Partition a task's records into shuffle blocks matching ``BLOCK_SCHEMA``."""
        return _build_blocks(
            records, self._bucket(records) // self._buckets_per_destination
        )

    def gather(self, blocks: DataFrame) -> DataFrame:
        """Repartition and sort the blocks by bucket, as ``records_by_bucket`` requires."""
        blocks = blocks.repartition("bucket")
        if self._buckets_per_destination > 1:
            blocks = blocks.mapInArrow(self._deal_finer, BLOCK_SCHEMA)
        return blocks.sortWithinPartitions("bucket", "height")

    def _deal_finer(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "block"):
            sorted_chunk = chunk.sort_by(
                [("bucket", "ascending"), ("height", "ascending")]
            )
            for records in records_by_bucket([sorted_chunk]):
                yield _build_blocks(records, self._bucket(records))

    def _bucket(self, records: np.ndarray) -> np.ndarray:
        return (records[0] >> 32 & 0xFFFFFFFF) * self.buckets >> 32

    @property
    def _buckets_per_destination(self) -> int:
        return math.ceil(self.buckets / self.max_fan_out)


def records_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode the output of ``BlockShuffle.gather`` into one matrix per bucket and height."""
    for table in rebatch_by_group(batches, "bucket", "height"):
        heights = table["height"].to_numpy()
        boundaries = [*find_run_starts(table["bucket"].to_numpy(), heights), len(table)]
        for start, end in zip(boundaries, boundaries[1:]):
            blocks = table["block"][start:end].to_pylist()
            yield np.hstack([_decode_block(block, heights[start]) for block in blocks])


def _build_blocks(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Encode one block per bucket, preserving record order so similar records stay adjacent."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    blocks = pa.array(
        map(_encode_block, np.split(records[:, order], starts, axis=1)[1:]), pa.binary()
    )
    heights = np.full(len(blocks), len(records))
    return pa.record_batch(
        [buckets[order[starts]], heights, blocks], ["bucket", "height", "block"]
    )


def _encode_block(records: np.ndarray) -> bytes:
    """XOR each record with the previous one and compress the deltas by byte plane."""
    deltas = records.copy()
    deltas[:, 1:] ^= records[:, :-1]
    planes = deltas.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1).copy()
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = []
    for plane in planes.reshape(-1, records.shape[1]):
        # Flush so that each plane is entropy-coded separately.
        parts += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, compressor.flush()])


def _decode_block(block: bytes, height: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(height, 8, -1)
    deltas = planes.transpose(0, 2, 1).copy().view(np.int64).reshape(height, -1)
    return np.bitwise_xor.accumulate(deltas, axis=1)
