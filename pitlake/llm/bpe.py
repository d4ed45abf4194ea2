"""Byte-level BPE with merges vectorized over padded matrices.

Each text is pre-tokenized into pieces by a regex. The distinct pieces in a chunk of texts are
bucketed by length, one per matrix row. In each round, every row merges its leftmost lowest-rank
pair, looked up in a hash table. The matrix is then compacted and finished rows are removed.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pitlake.llm.batches import as_strings, ragged_range, with_computed_columns

# The pattern that the public byte-level vocabularies were trained with. What counts as a letter
# depends on the regex package's Unicode version, so pin the package if token ids must be stable.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# One merge per round takes quadratic time, so longer pieces use an equivalent heap-based merge.
MAX_MATRIX_WIDTH = 1024
_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.bits = (4 * len(merged) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self.keys[slots] < 0
            self.keys[slots[is_free]] = keys[is_free]
            inserted = self.keys[slots] == keys
            self.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = self._next(slots[pending])
        return self.merged[slots].reshape(left.shape)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self.keys)


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.padding = max(ranks.values()) + 1
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens.get, range(self.padding)), pa.binary())
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        piece_to_id = defaultdict(count().__next__)
        piece_ids = [
            np.fromiter(
                map(piece_to_id.__getitem__, self.pattern.findall(text)), np.int32
            )
            for text in texts
        ]
        encoded_distinct = self._encode_pieces(
            [piece.encode() for piece in piece_to_id]
        )
        encoded = encoded_distinct.take(np.concatenate(piece_ids))
        offsets = encoded.offsets.take(_lengths_to_offsets(list(map(len, piece_ids))))
        return pa.ListArray.from_arrays(offsets, encoded.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.padding)
        )
        tokens = self.tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = _lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode each piece in place, overwriting its leading byte ids, then gather the tokens."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = _lengths_to_offsets(lengths)[:-1]
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        # A piece found in the vocabulary becomes one token, even if no merge sequence produces it.
        exact_ids = np.array([self.ranks.get(piece, -1) for piece in pieces], np.int32)
        ids[starts[exact_ids >= 0]], lengths[exact_ids >= 0] = (
            exact_ids[exact_ids >= 0],
            1,
        )

        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths[(widths > 1) & (widths <= MAX_MATRIX_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width + 2), self.padding, np.int32)
            is_filled = np.arange(width) < lengths[bucket, None]
            matrix[:, 1:-1][is_filled] = ids[
                ragged_range(starts[bucket], lengths[bucket])
            ]
            for row_ids, finished in self._merge_rounds(matrix):
                finished_idx = bucket[row_ids]
                is_token = finished != self.padding
                lengths[finished_idx] = is_token.sum(axis=1)
                ids[ragged_range(starts[finished_idx], lengths[finished_idx])] = (
                    finished[is_token]
                )
        for piece_idx in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
            tokens = self._merge_from_heap(pieces[piece_idx])
            lengths[piece_idx] = len(tokens)
            ids[starts[piece_idx] : starts[piece_idx] + len(tokens)] = tokens
        return pa.ListArray.from_arrays(
            _lengths_to_offsets(lengths), ids[ragged_range(starts, lengths)]
        )

    def _merge_rounds(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and tokens of rows as they finish. Rows must be padded on both ends."""
        row_ids = np.arange(len(matrix))
        ranks = self.pairs.lookup(matrix[:, :-1], matrix[:, 1:])
        while len(row_ids):
            positions = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(row_ids)), positions]
            can_merge = merged != _NO_MERGE
            yield row_ids[~can_merge], matrix[~can_merge]

            row_ids = row_ids[can_merge]
            positions = positions[can_merge]
            merged = merged[can_merge]
            matrix = _delete_cell_per_row(matrix[can_merge], positions)
            ranks = _delete_cell_per_row(ranks[can_merge], positions)
            active_rows = np.arange(len(row_ids))
            matrix[active_rows, positions] = merged
            ranks[active_rows, positions - 1] = self.pairs.lookup(
                matrix[active_rows, positions - 1], merged
            )
            ranks[active_rows, positions] = self.pairs.lookup(
                merged, matrix[active_rows, positions + 1]
            )

    def _merge_from_heap(self, piece: bytes) -> list[int]:
        """Encode one piece using a min-heap of candidate merges.

        ``end_of`` maps each current token's start offset to its end; ``start_of`` is the inverse.
        """
        end_of = [*range(1, len(piece) + 1), -1]
        start_of = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (
                min(start, end) >= 0
                and (rank := self.ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, -1, start
                push_candidate(start_of[start], start, end)
                push_candidate(start, end, end_of[end])
        return [
            self.ranks[piece[start:end]] for start, end in enumerate(end_of) if end >= 0
        ]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column. Special-token strings are encoded as ordinary text.

    Each row is encoded in full and independently of other rows and columns, so duplicate texts get
    the same tokens. Rank ties are broken by merging the leftmost pair first. Null or empty text
    produces no tokens, and an empty input produces an empty output.
    """
    return with_computed_columns(
        docs,
        lambda texts: [vocabulary.encode(as_strings(texts))],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null or unknown ids produce null."""
    return with_computed_columns(
        encoded_df,
        lambda ids: [vocabulary.decode(ids)],
        "decoded binary",
        column="token_ids",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> Iterable[pa.Array]:
        ids = vocabulary.encode(as_strings(texts))
        return ids, vocabulary.decode(ids)

    return with_computed_columns(
        docs, encode_and_decode, "token_ids array<int>, decoded binary"
    )


def _lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _delete_cell_per_row(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Delete the cell at each row's given position and shift the following cells left."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < positions[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )
