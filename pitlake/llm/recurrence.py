"""Find the passages that each document shares with an earlier one, without shuffling any text.

Each sliding window of words is reduced to a hash, document id and position. Tasks deduplicate their
own windows map-side and emit one entry per distinct hash, so even a passage found in a third of the
corpus does not become a hot key. Entries are range-partitioned into buckets by hash and shuffled in
compressed blocks, at about nine bytes per entry. The repeats found in each bucket are then shuffled
the same way by document, and consecutive windows are merged into passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from pitlake.llm.batches import as_utf8, split_batches, ragged_range, find_run_starts
from pitlake.llm.blocks import BLOCK_SCHEMA, BlockShuffle, records_by_bucket

# Limits the depth of the tries that passages are compiled into.
MAX_RUN_LENGTH = 256
_CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each entry is an array column with these three fields. The position (_PLACE) is bit-packed, from
# the lowest bit: a flag for windows that repeat within their text, the offset of the window's first
# word, and a tag that distinguishes texts with the same id.
_ENTRY_FIELDS = _HASH, _DOC, _PLACE = range(3)
_WORD_MASK = (1 << 31) - 1
_TAG_SHIFT = 32
_TAG_MASK = 0xFFFF


def find_repeated_passages(
    docs: DataFrame, window: int, shuffle: BlockShuffle
) -> DataFrame:
    """Return passages where ``doc_id`` repeats ``length`` words at offset ``start`` in ``owner``.

    The owner has the smaller id. Each repeated window is covered by one of its document's passages,
    and forms a separate passage if it occurs more than once in that document. Matches are based on
    hashes only and are not verified against the text.
    """
    entries = (
        docs.where(isnotnull("doc_id"))
        .select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_deduplicate_locally, window=window, shuffle=shuffle), BLOCK_SCHEMA
        )
    )
    repeats = shuffle.gather(entries).mapInArrow(
        partial(_deduplicate_buckets, shuffle=shuffle), BLOCK_SCHEMA
    )
    return shuffle.gather(repeats).mapInArrow(
        partial(_merge_runs, window=window),
        "doc_id long, owner long, start long, length long",
    )


def _deduplicate_locally(
    batches: Iterable[pa.RecordBatch], window: int, shuffle: BlockShuffle
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, limit=_CHUNK_BYTES):
        entries = _build_window_entries(chunk.sort_by("doc_id"), window)
        if entries.size:
            yield from map(shuffle.deal, _split_firsts_and_repeats(entries))


def _deduplicate_buckets(
    batches: Iterable[pa.RecordBatch], shuffle: BlockShuffle
) -> Iterator[pa.RecordBatch]:
    """Emit the repeats in each bucket, passing through those already found map-side."""
    for records in records_by_bucket(batches):
        yield shuffle.deal(
            _split_firsts_and_repeats(records)[1]
            if len(records) == len(_ENTRY_FIELDS)
            else records
        )


def _merge_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for repeats in records_by_bucket(batches):
        repeats = repeats[1:, np.lexsort(repeats[:0:-1])]
        doc_ids, owners, alignments, starts = repeats[:, find_run_starts(*repeats)]
        run_keys = starts - np.arange(len(starts))
        run_starts = find_run_starts(
            doc_ids, owners, alignments, run_keys, starts // MAX_RUN_LENGTH
        )
        lengths = np.diff(run_starts, append=len(starts)) + window - 1
        passages = [
            doc_ids[run_starts],
            owners[run_starts],
            starts[run_starts],
            lengths,
        ]
        yield pa.record_batch(passages, ["doc_id", "owner", "start", "length"])


def _build_window_entries(docs: pa.RecordBatch, window: int) -> np.ndarray:
    """Build one entry per window, in document and word order."""
    texts = as_utf8(docs["text"])
    hashes_by_doc = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    word_counts = np.fromiter(map(len, hashes_by_doc), np.int64)
    word_hashes = np.concatenate([*hashes_by_doc, np.zeros(window, np.uint64)])
    hashes = np.zeros(word_counts.sum(), np.uint64)
    for offset in range(window):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    window_counts = np.maximum(word_counts - window + 1, 0)
    tags = np.fromiter(map(xxhash.xxh32_intdigest, texts), np.int64) & _TAG_MASK
    return np.stack(
        [
            hashes[
                ragged_range(np.cumsum(word_counts) - word_counts, window_counts)
            ].view(np.int64),
            np.repeat(docs["doc_id"].to_numpy(), window_counts),
            ragged_range(tags << _TAG_SHIFT - 1, window_counts) << 1,
        ]
    )


def _split_firsts_and_repeats(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split entries into the first occurrence of each hash and its repeats in later documents.

    Each repeat is an array column holding the hashed document id, the document id, the owner, an
    alignment and the word offset in the owner. Windows with the same alignment that are consecutive
    in the owner are also consecutive in the document.
    """
    hash_order = np.argsort(entries[_HASH])
    matches_next = np.diff(entries[_HASH][hash_order]) == 0
    duplicate_idx = hash_order[
        np.append(matches_next, False) | np.append(False, matches_next)
    ]
    duplicate_idx = duplicate_idx[np.lexsort(entries[::-1, duplicate_idx])]
    hashes, doc_ids, positions = entries[:, duplicate_idx]

    # Collapse all occurrences of a window within the same text into one entry.
    first_idx = find_run_starts(hashes, doc_ids, positions >> _TAG_SHIFT)
    last_idx = np.append(first_idx, len(duplicate_idx))[1:] - 1
    hashes = hashes[first_idx]
    doc_ids = doc_ids[first_idx]
    positions = positions[first_idx] | (positions[first_idx] != positions[last_idx])
    hash_starts = find_run_starts(hashes)
    owner_idx = np.repeat(hash_starts, np.diff(hash_starts, append=len(hashes)))

    is_first = np.ones(entries.shape[1], bool)
    is_first[duplicate_idx] = False
    is_first[duplicate_idx[first_idx[hash_starts]]] = True
    entries[_PLACE, duplicate_idx[first_idx]] = positions

    # Odd alignments are unique, so a window that repeats within its text is searched for separately.
    alignment = np.where(
        positions & 1, positions, positions - (positions[owner_idx] & ~1)
    )
    shuffle_keys = (doc_ids.view(np.uint64) * _HASH_MULTIPLIER).view(np.int64)
    repeats = np.stack(
        [
            shuffle_keys,
            doc_ids,
            doc_ids[owner_idx],
            alignment,
            positions[owner_idx] >> 1 & _WORD_MASK,
        ]
    )
    repeats = repeats[:, doc_ids > doc_ids[owner_idx]]
    return entries[:, is_first], repeats[:, np.argsort(repeats[0])]
