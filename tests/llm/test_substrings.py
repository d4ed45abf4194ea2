from __future__ import annotations

import random

import pytest

from pitlake.llm.blocks import BlockShuffle
from pitlake.llm.queries import repeated_passages
from pitlake.llm.recurrence import find_repeated_passages
from pitlake.llm.substrings import PassageAutomaton, remove_repeated_passages
from pitlake.specs import load_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    write_documents_table,
    create_documents_df,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import assert_matches_sql, sort_rows, collect_tuples


def reference_deduplicated_words(rows: list[tuple], window: int) -> list[list[str]]:
    """Return each row's words after deduplication, using an index of every n-gram in the corpus."""
    docs = [(row[0], split_words(row[1])) for row in rows]
    min_doc_ids = {}

    def get_ngrams(doc_id: int | None, words: list[str]) -> list[tuple]:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        return [(start, tuple(words[start : start + window])) for start in starts]

    for doc_id, words in docs:
        for _, ngram in get_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    deduplicated = []
    for doc_id, words in docs:
        starts = [
            i for i, ngram in get_ngrams(doc_id, words) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def test_repeated_passages_match_brute_force(spark, data_dir, tmp_path):
    long_text = generate_text(0, 150_000)
    long_word = generate_text(1, 12) + " " + "x" * 2_000_000
    extra_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"new {long_text} end",
        long_word,
        long_word,
    ]
    extra_texts += [
        "echo " * 500,
        "echo " * 20 + "fades",
        generate_text(2, 12),
        generate_text(2, 12),
    ]
    rows = load_sample_documents(data_dir) + list(
        enumerate(extra_texts, start=-len(extra_texts))
    )
    result_df = repeated_passages(spark, write_documents_table(tmp_path, rows))
    actual = {row[0]: row[1:] for row in result_df.collect()}
    assert len(actual) == len(rows)
    for (doc_id, text, *_), expected_words in zip(
        rows, reference_deduplicated_words(rows, 13)
    ):
        word_count = len(split_words(text))
        assert actual[doc_id] == (
            word_count,
            word_count - len(expected_words),
            digest(" ".join(expected_words)),
        )


def test_repeated_passages_match_spec_sql(spark, data_dir):
    folder = data_dir / "sf0.001"
    assert_matches_sql(
        repeated_passages(spark, str(folder)),
        load_spec_sql("repeated_passages"),
        folder,
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (4, 9), (7, 3)])
def test_handles_overlapping_passages_and_duplicate_or_null_ids_across_shards(
    at_scale, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (
            rng.choice([None, *range(-20, 150)]),
            " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(60))),
        )
        for _ in range(200)
    ]
    rows += rows[:20]
    cleaned_rows = remove_repeated_passages(
        create_documents_df(at_scale, rows), window, shard_bytes=300
    ).collect()
    assert sort_rows(
        [(*row[:2], split_words(row.kept_text)) for row in cleaned_rows]
    ) == sort_rows(
        [
            (*row, words)
            for row, words in zip(rows, reference_deduplicated_words(rows, window))
        ]
    )


def test_two_stage_shuffle_matches_single_stage(spark):
    docs_df = create_documents_df(
        spark,
        [
            (i, f"{generate_text(i, 20)} {generate_text(100 + i % 7, 600)}")
            for i in range(60)
        ],
    )
    shuffles = BlockShuffle(50), BlockShuffle(50, max_fan_out=4)
    single_stage, two_stage = (
        sorted(collect_tuples(find_repeated_passages(docs_df, 13, shuffle)))
        for shuffle in shuffles
    )
    assert single_stage == two_stage
    assert {doc_id for doc_id, *_ in single_stage} == set(range(7, 60))


def test_automaton_matches_only_whole_words_from_earlier_documents():
    automaton = PassageAutomaton()
    automaton.add([b"a", b"b"], owner=5)
    automaton.add([b"a", b"b"], owner=3)
    automaton.add([b"b", b"c"], owner=4)
    words = b"a b c xa b a bx a b".split()
    assert automaton.covered(words, 4).nonzero()[0].tolist() == [0, 1, 7, 8]
    assert not automaton.covered(words, 3).any()


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, "Keep\tthis.\na  b\nc\nAnd this.")]
    docs_df = create_documents_df(
        spark, rows, N_words="old", shard="mine", row="mine", owner="mine"
    )
    _, cleaned_row = (
        remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    )
    assert cleaned_row[:6] == (*rows[1], "web", "mine", "mine", "mine")
    assert cleaned_row[6:] == (7, 3, [(2, 5)], "Keep\tthis.\nAnd this.")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
