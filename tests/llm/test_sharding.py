from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from pitlake.llm.queries import ring_shards
from pitlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    create_documents_df,
    generate_text,
    uses_python_udf,
)
from tests.support import collect_tuples


def get_shard_sizes(rows) -> list[int]:
    """Return sorted row counts per shard, asserting that each shard's slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(map(len, slots_by_shard.values()))


@pytest.mark.parametrize("slack, room", [(0, [72] * 3 + [71] * 4), (0.1, [79] * 7)])
def test_assignments_match_sequential_bounded_load_consistent_hashing(
    spark, slack, room
):
    keys_df = spark.range(500).toDF("doc_id")
    ring = sorted(
        collect_tuples(spark.range(21).selectExpr("xxhash64('ring', id)", "id div 3"))
    )
    expected, loads = {}, Counter()
    for position, key in sorted(
        collect_tuples(keys_df.select(xxhash64("doc_id"), "doc_id"))
    ):
        start = bisect_left(ring, (position,))
        shard = next(s for _, s in ring[start:] + ring[:start] if loads[s] < room[s])
        expected[key] = shard, loads[shard]
        loads[shard] += 1

    sharded_df = assign_shards(keys_df, 7, slack=slack, points_per_shard=3)
    assert {key: (shard, slot) for key, shard, slot in sharded_df.collect()} == expected
    assert not uses_python_udf(sharded_df)


def test_adding_a_shard_reassigns_few_keys(at_scale):
    keys_df = at_scale.range(40_000).toDF("doc_id")
    before, after = (
        dict(collect_tuples(assign_shards(keys_df, n).drop("slot"))) for n in (20, 21)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * len(before) / 21


def test_hundreds_of_shards_are_balanced(spark):
    sharded_df = assign_shards(spark.range(100_000).toDF("doc_id"), 512)
    assert get_shard_sizes(sharded_df.collect()) == [195] * 352 + [196] * 160


def test_ring_shards_balances_rows_and_computes_sizes_and_checksums(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), *["copy"] * 90]
    rows = ring_shards(
        spark, write_documents_table(tmp_path, enumerate(texts))
    ).collect()
    assert get_shard_sizes(rows) == [2] * 21 + [3] * 19
    contents = [(text or "").encode() for text in texts]
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows")
        for doc_id, content in enumerate(contents)
    ]


def test_null_and_duplicate_keys_overflow_across_shards_and_columns_are_preserved(
    at_scale, tmp_path
):
    rows = [(7, "same")] * 30 + [(None, "anonymous")] * 20 + [(7, "tie"), (8, None)]
    docs_df = create_documents_df(
        at_scale, rows, Shard="old", position="mine", row="mine", turn="mine"
    )
    sharded_df = assign_shards(docs_df, 5, points_per_shard=8)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = at_scale.read.parquet(str(tmp_path / "shards")).collect()
    assert get_shard_sizes(written_rows) == [10, 10, 10, 11, 11]
    assert Counter(row[:2] for row in written_rows) == Counter(rows)
    assert {(row.position, row.row, row.turn) for row in written_rows} == {
        ("mine",) * 3
    }


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), 0)
