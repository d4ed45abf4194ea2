"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from pitlake.llm.queries import secret_spans
from pitlake.llm.randomness import ALPHABETS, run_randomness_tests, filter_by_fdr
from pitlake.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    write_documents_table,
    create_documents_df,
    listed,
    generate_text,
    uses_python_udf,
)

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_pattern_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_random_spans(spark, texts: list[str]) -> list[list]:
    rows = (
        find_secrets(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [[span for span in row.secrets if span.kind == "random"] for row in rows]


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "paſſword",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "AB12CD34",
        " ",
    ]
    fragments += ["0123456789ab", "abcde", "🙂", "é", "\n", "secret="]
    texts = [
        *EDGE_CASE_TEXTS,
        'token=token = "abcdefgh"',
        "é " * 300_000 + ("c0ffee" * 4 + " ") * 3000,
    ]
    texts += ["".join(rng.choices(fragments, k=120)) for _ in range(300)]
    result_df = secret_spans(spark, write_documents_table(tmp_path, enumerate(texts)))
    assert not uses_python_udf(result_df)
    rows = sorted(result_df.collect())
    for row, text in zip(rows, texts, strict=True):
        expected_spans = reference_pattern_spans(text or "")
        expected_counts = [
            sum(span[0] == kind for span in expected_spans) for kind in SECRET_PATTERNS
        ]
        assert row[1:5] == (*expected_counts, digest(listed(expected_spans)))
        assert re.sub(r"random:\d+:\d+,?", "", row.spans).rstrip(",") == listed(
            expected_spans
        )
    assert all(sum(row[f"n_{kind}"] for row in rows) > 5 for kind in SECRET_PATTERNS)


def test_detects_random_keys_in_every_encoding(spark):
    rng = random.Random(2)
    keys = [
        (name, "".join(rng.choices(alphabet, k=48)))
        for name, alphabet in [*ALPHABETS.items()] * 40
    ]
    detections = detect_random_spans(spark, [f"🙂 use {key} here" for _, key in keys])
    assert all(span[1:3] == (6, 54) for spans in detections for span in spans)
    for encoding in ALPHABETS:
        encoding_detections = [
            spans for (name, _), spans in zip(keys, detections) if name == encoding
        ]
        assert sum(map(len, encoding_detections)) >= 36
        assert (
            sum(
                span.encoding == encoding
                for spans in encoding_detections
                for span in spans
            )
            >= 20
        )


def test_human_written_text_is_not_flagged_as_random(spark):
    benign_texts = [
        "AbstractSingletonProxyFactoryBean",
        "getUserAccountBalanceById2",
        "test_the_query_balances_and_measures",
        "MAX_CONNECTION_POOL_SIZE_V2",
        "usr/local/share/applications/editor",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433832795",
        "how-to-bake-bread-in-10-easy-steps",
        "mixed+alphabets_fit/no-encoding",
        generate_text(3, 2000),
    ]
    assert detect_random_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_randomness_tests_are_calibrated_and_detect_their_target_patterns(spark):
    alphabet = ALPHABETS["base62"]
    rng = random.Random(3)
    tokens = ["".join(rng.choices(alphabet, k=62)) for _ in range(500)]
    tokens += ["a1Z" * 20, "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=30)), alphabet]
    scores_df = create_documents_df(spark, enumerate(tokens)).select(
        run_randomness_tests(col("text"), lit(alphabet))
    )
    *random_scores, low_entropy_scores, single_class_scores, sequential_scores = (
        np.array([row[0] for row in scores_df.collect()])
    )
    assert np.mean(np.square(random_scores), axis=0) == pytest.approx(
        [0.5, 0.5, 1, 1], abs=0.2
    )
    assert (
        low_entropy_scores[0] > 5
        and single_class_scores[1] > 5
        and sequential_scores[2] < -5
        and sequential_scores[3] > 5
    )


def test_fdr_filter_uses_step_up_procedure_weighted_by_token_length(spark):
    hypothesis_families = [
        [(0, 30, 0.04)],
        [(0, 30, 0.04), (0, 30, 0.9)],
        [(0, 30, 0.04), (0, 30, 0.04)],
        [(0, 20, 0.02), (0, 400, 0.9)],
        [(0, 400, 0.03), (0, 20, 0.9)],
        [],
    ]
    schema = "tested array<struct<start:int,end:int,p_value:double>>"
    candidates_df = spark.createDataFrame(
        [(family,) for family in hypothesis_families], schema
    )
    discovery_counts = candidates_df.select(
        size(filter_by_fdr(col("tested"), 0.05))
    ).collect()
    assert [count for (count,) in discovery_counts] == [1, 0, 2, 0, 1, 0]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [(None, "passwd: hunter2", None)] * 2
    results = find_secrets(
        create_documents_df(spark, rows, secrets="old", value="mine", start=1)
    ).collect()
    assert [(listed(row.secrets), row.value) for row in results] == [
        ("assign:0:15", "mine")
    ] * 2
    assert find_secrets(create_documents_df(spark, [])).collect() == []
