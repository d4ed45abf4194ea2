from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pitlake.llm.anchors import find_spanning_edges
from pitlake.llm.clusters import find_connected_components, find_local_components
from pitlake.llm.queries import simhash_groups
from pitlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    create_documents_df,
    least_connected,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import sort_rows, collect_tuples


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_simhash_groups_match_brute_force(spark, data_dir, tmp_path):
    long_text = generate_text(0, 20_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " more", long_text.swapcase()]
    texts += [
        f"{generate_text(1, 400)} {generate_text(seed, 3)}" for seed in range(2, 30)
    ]
    texts += [text for _, text, _ in load_sample_documents(data_dir, "sf0.001")]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    group_ids = least_connected(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    assert len(set(group_ids.values())) < len(set(fingerprints))
    result_df = simhash_groups(spark, write_documents_table(tmp_path, enumerate(texts)))
    assert sorted(collect_tuples(result_df)) == [
        (i, f"{fingerprints[i]:016x}", group_ids[i]) for i in ids
    ]


@pytest.mark.parametrize(
    "max_distance, tile_side", [(1, 1024), (3, 1024), (3, 16), (4, 64)]
)
def test_spanning_edges_preserve_connected_components(
    at_scale, max_distance, tile_side
):
    rng = random.Random(max_distance)

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = [0]
    for _ in range(500):
        start = values[-1] if rng.random() < 0.7 else rng.getrandbits(64)
        values.append(flip_random_bits(start, rng.randint(1, max_distance + 1)))
    values += [
        flip_random_bits(values[200], rng.randint(1, 6), range(20, 45))
        for _ in range(300)
    ]
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]

    df = create_documents_df(
        at_scale, [(value, "") for value in fingerprints]
    ).selectExpr("doc_id AS fingerprint")
    edges = collect_tuples(find_spanning_edges(df, max_distance, tile_side))
    assert least_connected(fingerprints, edges) == least_connected(
        fingerprints, close_pairs
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_distributed_and_local_components_match_reference(spark, links_per_task):
    chain = random.Random(1).sample(range(-50, 50), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    expected = least_connected(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    result_df = find_connected_components(
        spark.createDataFrame(edges, "one long, other long"), links_per_task
    )
    assert dict(collect_tuples(result_df)) == expected
    assert dict(zip(*find_local_components(*np.array(edges[:-1]).T))) == expected


def test_keeps_one_row_per_group_with_ties_nulls_and_column_name_collisions(at_scale):
    first, second, third = (generate_text(seed, 3000) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first + " x"),
        (None, first),
        (5, second),
        (None, third),
    ]
    rows += [(None, third), (8, None), (7, "")]
    docs_df = create_documents_df(
        at_scale, rows, fingerprint="mine", group="mine", identity="mine", row="mine"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text", "group")) == sort_rows(
        [
            (5, first, "mine"),
            (5, second, "mine"),
            (None, third, "mine"),
            (7, "", "mine"),
        ]
    )
    assert sort_rows(
        find_near_duplicate_groups(docs_df).drop("fingerprint")
    ) == sort_rows(
        [(5, 5)] * 3 + [(9, 5), (None, 5), (8, 7), (7, 7)] + [(None, None)] * 2
    )


def test_avoids_shuffle_with_few_near_duplicates_and_no_identical_rows(
    spark, at_scale, capsys
):
    first = generate_text(1, 3000)
    second = generate_text(2, 3000)
    rows = [
        (5, first),
        (9, first + " x"),
        (None, first),
        (None, second),
        (8, None),
        (7, ""),
    ]
    expected = sort_rows([(5, first), (None, second), (7, "")])
    default_df, at_scale_df = (
        drop_near_duplicates(create_documents_df(session, rows))
        for session in (spark, at_scale)
    )
    assert (
        sort_rows(default_df.drop("source"))
        == sort_rows(at_scale_df.drop("source"))
        == expected
    )
    default_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
