"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import random
import re

import pytest

from pitlake.llm.personal_data import find_personal_data, mask_spans, find_pii_spans
from pitlake.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    digest,
    write_documents_table,
    create_documents_df,
    listed,
    generate_text,
)


def figures(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(figures(text)))
    ]
    return (
        13 <= len(weighted_digits) <= 19
        and sum(figures(str(weighted_digits))) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(figures(text)) <= 15),
}


def test_basic_pii_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "4111111111111111",
        "+1",
        "(55)",
        "255.",
        "256",
        "0007.",
        "1.2.",
        "-",
        " ",
        " order ",
    ]
    fragments += ["ana", "@", "x.org", "@x.org", ".", "🙂", "٣", "\n", "+49 30 1234567"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(500)),
    ]
    rows = sorted(
        personal_data_spans(
            spark, write_documents_table(tmp_path, enumerate(texts))
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        expected_spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PII_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        expected_counts = [
            sum(span[0] == kind for span in expected_spans) for kind in PII_PATTERNS
        ]
        assert row[1:6] == (*expected_counts, digest(listed(expected_spans)))
        assert row.spans.startswith(listed(expected_spans))
    assert all(sum(row[f"n_{kind}"] for row in rows) > 5 for kind in PII_PATTERNS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay GB82 WEST 1234 5698 7654 32 now", "pay [IBAN] now"),
        ("BE68 5390 0754 7034 EUR", "[IBAN] EUR"),
        ("pay GB82 WEST 1234 5698 7654 33 now", None),
        ("4111 1111 1111 1111", "[CARD]"),
        ("4111 1111 1111 1112", None),
        ("in 2024 4111 1111 1111 1111", "in 2024 [PAN]"),
        ("+1 (202) 555-0100 4111111111111111", "[TEL] [PAN]"),
        ("from 2001:db8::8a2e:7334.", "from [HOST]."),
        ("at 12:30:45 sharp", None),
        ("nº 111.444.777-35", "nº [CPF]"),
        ("nº 111.444.777-36", None),
        ("CPF 11144477735", "CPF [CPF]"),
        ("item 11144477735", None),
        ("SSN: 078-05-1120", "SSN: [SSN]"),
        ("part 078-05-1120", None),
        ("call 202 555 0100", "call [TEL]"),
        ("call about order 202 555 0100", None),
        ("root@192.0.2.1 or +192.0.2.100 12", "[EMAIL] or [PHONE]"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert mask_spans(text, find_pii_spans(text)) == (expected or text)


def test_context_keywords_adjust_confidence_score():
    texts = [
        "version 192.0.2.1",
        "see 192.0.2.1",
        "server 192.0.2.1",
        f"server{' ' * 60}192.0.2.1",
    ]
    assert [find_pii_spans(text)[0].score for text in texts] == [0.5, 0.7, 1.0, 0.7]
    assert find_pii_spans(texts[0], min_score=0.6) == []


def test_detects_pii_after_very_long_character_runs():
    text = f"{'a' * 500_000} {'7' * 500_000} {generate_text(1, 50_000)} ana@example.org"
    assert [span[:3] for span in find_pii_spans(text)] == [
        ("email", len(text) - 15, len(text))
    ]


def test_handles_duplicates_nulls_column_collisions_and_empty_input(spark):
    rows = [(None, "to a@b.co", None)] * 2 + [(1, None), (2, "")]
    results = find_personal_data(
        create_documents_df(spark, rows, Masked_Text="old", score=7)
    ).collect()
    assert [row.masked_text for row in results] == [
        "to [EMAIL]",
        "to [EMAIL]",
        None,
        "",
    ]
    assert [(len(row.personal_data), row.score) for row in results] == [(1, 7)] * 2 + [
        (0, 7)
    ] * 2
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
