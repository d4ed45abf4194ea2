from __future__ import annotations

import os
import random
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitlake.llm import bpe
from pitlake.llm.queries import RANK_FILE, bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    write_documents_table,
    create_documents_df,
    generate_text,
    load_sample_documents,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(vocabulary: bpe.Vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def expected(vocabulary):
    return build_reference_encoder(vocabulary)


def test_round_trip_matches_tiktoken_and_restores_text(
    spark, data_dir, tmp_path, expected
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  2031\n\n",
        generate_text(0, 300_000),
    ]
    texts += [text for _, text, _ in load_sample_documents(data_dir)]
    rows = sorted(
        bpe_round_trip(
            spark, write_documents_table(tmp_path, enumerate(texts))
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        token_ids = expected(text or "")
        assert row[1:] == (
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(text or ""),
        )


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_encode_matches_tiktoken_for_arbitrary_text(vocabulary, expected, texts):
    assert vocabulary.encode(texts).to_pylist() == list(map(expected, texts))


def test_pretokenization_matches_tiktoken_for_assigned_code_points(
    vocabulary, expected
):
    # The libraries can disagree on characters that are newer than either one's Unicode tables.
    code_points = [
        cp for cp in range(0x34000) if unicodedata.category(chr(cp)) not in ("Cn", "Cs")
    ]
    texts = [f"{chr(cp)}'s 1{chr(cp)}'s" for cp in code_points]
    actual = vocabulary.encode(texts).to_pylist()
    assert [
        hex(cp)
        for cp, text, token_ids in zip(code_points, texts, actual)
        if token_ids != expected(text)
    ] == []


@pytest.mark.parametrize("length", [2, 3, 63, 64, 65, 1023, 1024, 1025, 20_000])
def test_rank_ties_merge_leftmost_pair_at_any_piece_length(
    vocabulary, expected, length
):
    letters = "".join(random.Random(length).choices("aeinrst", k=length))
    texts = ["a" * length, " " * length, "." * length, "漢" * length, letters]
    assert vocabulary.encode(texts).to_pylist() == list(map(expected, texts))


def test_handles_out_of_order_ranks_and_unreachable_tokens():
    tokens = [b"aab", b"aaa", b"ba", b"aa", b"abab", b"bbb"]
    custom_vocabulary = bpe.Vocabulary(
        SINGLE_BYTES | {token: 300 + i for i, token in enumerate(tokens)}
    )
    rng = random.Random(1)
    texts = [
        "bbb",
        "abab",
        *("".join(rng.choices("ab", k=k)) for k in [*range(40), 3000]),
    ]
    assert custom_vocabulary.encode(texts).to_pylist() == list(
        map(build_reference_encoder(custom_vocabulary), texts)
    )
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_null_and_unknown_ids_decode_to_null(spark):
    token_ids = [[104, 105], [], None, [None], [256], [-1]]
    encoded_df = spark.createDataFrame(
        [(row,) for row in token_ids], "token_ids array<int>"
    )
    decoded_rows = bpe.decode(encoded_df, bpe.Vocabulary(SINGLE_BYTES)).collect()
    assert [row.decoded for row in decoded_rows] == [b"hi", b"", None, None, None, None]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(
    spark, vocabulary
):
    docs_df = create_documents_df(
        spark, [(None, "Olá, mundo", None)] * 2, token_ids="old", ids="mine"
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert [(row.decoded.decode(), row.ids) for row in rows] == [
        ("Olá, mundo", "mine")
    ] * 2
    assert bpe.round_trip(create_documents_df(spark, []), vocabulary).collect() == []
