"""Exact substring deduplication: remove passages that appear in an earlier document.

Repeated passages are detected by hash and extracted from their owner, the earliest document that
contains them. The corpus is partitioned into shards. Each shard receives the passages that its
documents repeat and compiles them into an Aho-Corasick automaton. Every document is then streamed
through its shard's automaton to find the exact matches, so each text is scanned by one automaton
regardless of the number of shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from pitlake.llm.batches import as_utf8, split_batches
from pitlake.llm.blocks import BlockShuffle
from pitlake.llm.expressions import let, split_words
from pitlake.llm.recurrence import find_repeated_passages
from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.skew import skew_aware_join
from pitlake.session import shuffle_cleanup
from pitlake.sources.workspace import materialize, release

WINDOW_WORDS = 13
# Bytes of text per shard, which bounds the automaton size. A window-hash bucket covers 4x as much.
SHARD_BYTES = 2 << 20
_SHARDS_PER_BUCKET = 4
# Spread extraction over many tasks to avoid skew when every shard needs the same passage.
_SHARDS_PER_REQUEST, _REQUESTS_PER_TASK = 64, 64
_ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


class PassageAutomaton:
    """Finds passages in lists of words. All passages must be added before the first search.

    Each word is encoded as two characters, which keeps the trie shallow and its fan-out low.
    """

    _UNKNOWN, _FIRST_CHARACTERS = "\1\1", 64

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self._spellings: dict[bytes, str] = {}

    def add(self, passage: list[bytes], owner: int) -> None:
        for word in set(passage).difference(self._spellings):
            second, first = divmod(len(self._spellings), self._FIRST_CHARACTERS)
            self._spellings[word] = chr(2 + first) + chr(
                2 + self._FIRST_CHARACTERS + second
            )
        key = self._spell(passage)
        entry = owner, len(passage)
        self._automaton.add_word(key, min(entry, self._automaton.get(key, entry)))

    def covered(self, words: list[bytes], doc_id: int | None) -> np.ndarray:
        """Return a boolean mask of the words covered by a passage whose owner has a smaller id."""
        is_covered = np.zeros(len(words), bool)
        if self._spellings and doc_id is not None:
            self._automaton.make_automaton()
            for last_char_index, (owner, length) in self._automaton.iter(
                self._spell(words)
            ):
                if owner < doc_id:
                    end = last_char_index // 2 + 1
                    is_covered[end - length : end] = True
        return is_covered

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._spellings.get, words, repeat(self._UNKNOWN)))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``kept_text``: the text minus any word windows also found under a smaller ``doc_id``.

    Also adds ``n_words``, ``n_removed`` and ``removed`` (zero-based word ranges). Windows are
    matched against the original text, not the text left after removal. Only exact matches are
    removed, so a 64-bit hash collision can at worst leave a passage in place.

    Texts are never truncated. Null text is treated as empty, and text shorter than the window is
    unchanged. Repeats within one text, or between rows with the same id (including duplicate rows),
    cause no removal. A null id is neither earlier nor later than any other id. Other columns are
    passed through, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = materialize_if_expensive(docs.drop(*added_schema.names))
    (corpus_bytes,) = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        corpus_bytes // (shard_bytes * _SHARDS_PER_BUCKET), num_partitions
    )
    doc_hash = xxhash64(coalesce(col("doc_id").cast("long"), xxhash64("text")))
    assign_shard = partial(pmod, divisor=lit(num_buckets * _SHARDS_PER_BUCKET))

    # Each step shuffles about the corpus size; that data is freed once the result is materialized.
    with shuffle_cleanup(spark):
        repeated_passages = find_repeated_passages(
            docs, window, BlockShuffle(num_buckets)
        )
        sharded = repeated_passages.withColumn(
            "shard", assign_shard(xxhash64("doc_id"))
        )
        requests = materialize(_build_passage_requests(sharded))
        passages = materialize(_extract_passages(requests, docs, window))
    release(requests)

    passthrough_cols = [f"`{name}`" for name in docs.drop("text").columns]
    combined = docs.select(
        assign_shard(doc_hash).alias("shard"),
        col("doc_id").cast("long"),
        "text",
        struct(*passthrough_cols).alias("row"),
    ).unionByName(passages, allowMissingColumns=True)
    schema = StructType(
        [combined.schema["row"], combined.schema["text"], *added_schema]
    )
    return (
        combined.repartition("shard")
        .sortWithinPartitions("shard", isnotnull("row"))
        .mapInArrow(_stream_through_automata, schema)
        .select("row.*", "text", *added_schema.names)
        .select(*(f"`{name}`" for name in docs.columns), *added_schema.names)
    )


def _build_passage_requests(repeated_passages: DataFrame) -> DataFrame:
    """List the passages to extract from each ``owner``, once per shard that repeats them."""
    return (
        repeated_passages.groupBy("owner", floor(col("shard") / _SHARDS_PER_REQUEST))
        .agg(collect_set(struct("shard", "start", "length")).alias("wanted"))
        .select("owner", "wanted")
    )


def _extract_passages(requests: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    def slice_passages(words: Column) -> Column:
        return transform(
            "wanted",
            lambda span: struct(
                span["shard"].alias("shard"),
                F.slice(words, span["start"] + 1, span["length"]).alias("passage"),
            ),
        )

    owner_docs = docs.select(col("doc_id").cast("long").alias("owner"), "text")
    return (
        skew_aware_join(
            requests, owner_docs, ["owner"], rows_per_salt=_REQUESTS_PER_TASK
        )
        .select("owner", inline(let(split_words(col("text")), slice_passages)))
        .where(size("passage") >= window)
        .selectExpr("shard", "owner AS doc_id", "array_join(passage, ' ') AS text")
    )


def _stream_through_automata(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build an automaton for each shard and remove its matches from the shard's documents.

    Input must be sorted by shard, with passages (null ``row``) before documents.
    """
    automaton = PassageAutomaton()
    current_shard = None
    for batch in split_batches(batches):
        doc_mask, results = batch["row"].is_valid(), []
        keys = (
            column.to_pylist() for column in (batch["shard"], batch["doc_id"], doc_mask)
        )
        for shard, doc_id, is_document, text in zip(*keys, as_utf8(batch["text"])):
            if shard != current_shard:
                automaton = PassageAutomaton()
                current_shard = shard
            if is_document:
                results.append(
                    _remove_covered_words(text, automaton.covered(text.split(), doc_id))
                )
            else:
                automaton.add(text.split(), doc_id)
        if results:
            passthrough = batch.select(["row", "text"]).filter(doc_mask)
            result_arrays = map(
                pa.array,
                zip(*results),
                [pa.int64(), pa.int64(), _RANGES_TYPE, pa.string()],
            )
            names = ["row", "text", "n_words", "n_removed", "removed", "kept_text"]
            yield pa.record_batch([*passthrough.columns, *result_arrays], names)


def _remove_covered_words(
    text: bytes, is_covered: np.ndarray
) -> tuple[int, int, list[tuple], str]:
    """Remove each covered word along with its trailing whitespace."""
    if not is_covered.any():
        return len(is_covered), 0, [], text.decode()
    boundaries = np.flatnonzero(
        np.diff(is_covered, prepend=False, append=False)
    ).tolist()
    kept_text = b"".join(
        compress(_WORD_AND_SPACE.findall(text), (~is_covered).tolist())
    )
    ranges = list(zip(boundaries[::2], boundaries[1::2]))
    return len(is_covered), int(is_covered.sum()), ranges, kept_text.decode()
