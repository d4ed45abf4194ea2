"""Tests for the corpus pipeline. The email address and low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from pitlake.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    write_documents_table,
    create_documents_df,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_text = generate_text(1, 100)
    long_text = generate_text(2, 60_000)
    pii_body = generate_text(3, 99)
    page_body = generate_text(4, 100)
    rows = [
        (1, clean_text, "a"),
        (1, clean_text, "a"),
        (2, long_text, "b"),
        (3, long_text + " Again.", "b"),
        (4, f"{pii_body} ana@example.org", None),
        (None, f"Home | Shop | Help\n{page_body}", None),
        (6, generate_text(5, 100).replace(" ", "### "), "a"),
        *((10 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "fingerprint", "masked_text", "size", "others"], "mine"
    )
    docs_df = create_documents_df(spark, rows, n_chars=0, **colliding_columns)
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()

    assert Counter(row.doc_id for row in results["quality_rules"]) == Counter(
        [1, 1, 2, 3, 4, None]
    )
    assert Counter(row.doc_id for row in results["simhash_dedup"]) == Counter(
        [1, 2, 4, None]
    )
    expected_texts = {
        1: clean_text,
        2: long_text,
        4: f"{pii_body} [EMAIL]",
        None: page_body,
    }
    assert {row.doc_id: row.text for row in results["personal_data"]} == expected_texts
    mixed_rows = results["source_mix"]
    assert Counter(row.doc_id for row in mixed_rows) == {1: 3, 2: 1, 4: 3, None: 3}
    assert all(
        row.n_chars == len(row.text) and set(row[4:]) == {"mine"} for row in mixed_rows
    )
    assert Counter(
        (row.doc_id, row.decoded_sha256) for row in results["byte_bpe"]
    ) == Counter((row.doc_id, digest(row.text)) for row in mixed_rows)


@pytest.mark.parametrize(
    "name, expected_ids",
    [
        ("quality_rules", [None, None]),
        ("simhash_dedup", [None, 1]),
        ("personal_data", [None, None, 1, 2]),
        ("source_mix", [None, None, 1, 2]),
        ("byte_bpe", [None, None, 1, 2]),
    ],
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, name, expected_ids
):
    rows = [(None, generate_text(1, 60), None)] * 2 + [(1, None, None), (2, "", None)]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents_table(tmp_path, [])).collect() == []
    )
