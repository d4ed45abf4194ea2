"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar hashes."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, struct, xxhash64

from pitlake.llm.anchors import find_spanning_edges
from pitlake.llm.batches import as_utf8, with_computed_columns
from pitlake.llm.clusters import find_connected_components
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize, release, materialize_step

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components over all fingerprint pairs within a Hamming distance of
    ``max_distance``. Fingerprints are deduplicated first, so exact duplicates generate no pairs.

    Texts are never truncated. Null and empty texts get fingerprint 0, which is matched like any
    other. Duplicate rows are all returned. Null ids are ignored when choosing ``component_id``, so
    it is null only if every id in the group is null. Other columns are ignored, and empty input
    gives an empty result.
    """
    grouped = _assign_fingerprint_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return skew_aware_join(grouped, min_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the text.

    The texts are shuffled at most once, and not at all if there are no duplicate rows and the keys
    of the rows to drop fit within the session's broadcast threshold.
    """
    grouped = _assign_fingerprint_groups(
        docs.select(_row_identity(), "text"), shingle_words, max_distance
    )
    members = materialize(grouped.groupBy("group", "identity").count())
    keyed_docs = docs.select(_row_identity(), struct("*").alias("row"))
    if not members.where("count > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["identity"])
    duplicates = materialize_step(_find_duplicates_to_drop, members.drop("count"))
    release(grouped, members)
    return keyed_docs.join(duplicates, "identity", "anti").select("row.*")


def _find_duplicates_to_drop(members: DataFrame) -> DataFrame:
    """Return every ``identity`` except the smallest in each group."""
    representatives = (
        members.groupBy("group")
        .agg(F.min("identity").alias("first"), count("*").alias("size"))
        .where("size > 1")
    )
    return (
        skew_aware_join(members, representatives, ["group"])
        .where("identity != first")
        .select("identity")
    )


def _row_identity() -> Column:
    fields = (
        isnull("doc_id").alias("is_anonymous"),
        "doc_id",
        xxhash64("text").alias("content"),
    )
    return struct(*fields).alias("identity")


def _assign_fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``group``, the component's minimum fingerprint."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> Iterable[list[int]]:
        return [[fingerprint(text, shingle_words) for text in as_utf8(texts)]]

    hashed = materialize(
        with_computed_columns(docs, hash_batch, "fingerprint long").drop("text")
    )
    # An explicit partition count prevents coalescing, as each row is about to expand into dozens.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = materialize(
        hashed.select("fingerprint").distinct().repartition(num_partitions)
    )
    components = find_connected_components(
        find_spanning_edges(fingerprints, max_distance)
    )
    grouped = materialize(
        skew_aware_join(
            hashed, components.toDF("fingerprint", "group"), ["fingerprint"], "left"
        ).withColumn("group", coalesce("group", "fingerprint"))
    )
    release(hashed, fingerprints, components)
    return grouped
