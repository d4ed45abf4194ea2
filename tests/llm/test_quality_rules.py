"""Tests for the quality rules. The navigation, boilerplate and spam texts are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
import pytest

from pitlake.llm.__main__ import main
from pitlake.llm.quality_rules import (
    QualityThresholds,
    broken_rule,
    clean_lines,
    evaluate_quality,
)
from pitlake.llm.queries import line_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    create_documents_df,
    generate_text,
    load_sample_documents,
    split_words,
)


def reference_statistics(text: str) -> tuple:
    words = split_words(text)
    starts_by_trigram = defaultdict(list)
    for start in range(len(words) - 2):
        starts_by_trigram[tuple(words[start : start + 3])].append(start)
    duplicate_starts = [
        start
        for starts in starts_by_trigram.values()
        if len(starts) > 1
        for start in starts
    ]
    duplicate_positions = {
        start + offset for start in duplicate_starts for offset in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(duplicate_positions),
        len(words) < 50 or 100 * len(duplicate_positions) > 50 * len(words),
    )


def test_statistics_match_reference_on_edge_case_long_and_sample_texts(
    spark, data_dir, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), "a a a a", "x\n \nx\n \nx "]
    texts += [text for _, text, _ in load_sample_documents(data_dir, "sf0.001")]
    rows = sorted(
        line_quality(spark, write_documents_table(tmp_path, enumerate(texts))).collect()
    )
    assert [row[1:7] for row in rows] == [
        reference_statistics(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


@pytest.mark.parametrize(
    "line, rule",
    [
        ("Home | Shop | Help | Basket", "navigation"),
        ("  Read More\r", "navigation"),
        ("© 2031 Acme. All Rights Reserved.", "boilerplate"),
        ("cheap tyres best tyres buy tyres", "punctuation"),
        ("BUY!! NOW!! PLEASE!!", "punctuation"),
        ("odd### words$$$ here.%%%", "punctuation"),
        ("Why?", None),
        ("He said “it costs $5 & up.”", None),
        ("A sentence ends here. Another is cut", None),
        ("If a > b, the larger of the two numbers is a.", None),
        ("これは文です。", None),
        (generate_text(1, 45, line_words=45) + " It discusses a privacy policy.", None),
    ],
)
def test_reports_first_violated_rule_for_line(line, rule):
    assert broken_rule(line.encode(), line.encode().split()) == rule


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text():
    body = generate_text(2, 80)
    menu = "Home | Shop | Help"
    result = evaluate_quality(
        f"{menu}\n{body}\n\nWe use cookies.\n{body[:40]}.".encode()
    )
    assert result.kept and result.clean_text == f"{body}\n\n{body[:40]}."
    assert (result.n_navigation_lines, result.n_boilerplate_lines) == (1, 1)

    mostly_menu_result = evaluate_quality(
        f"{body}\n{' | '.join(split_words(generate_text(3, 80)))}".encode()
    )
    assert not mostly_menu_result.base_failed and not mostly_menu_result.kept


def test_thresholds_are_inclusive():
    assert (
        evaluate_quality(generate_text(4, 50).encode()).kept
        and not evaluate_quality(generate_text(4, 49).encode()).kept
    )
    assert evaluate_quality(b"abcde.\nwxyz", QualityThresholds(min_words=1)).kept
    assert not evaluate_quality(b"abcd.\nwxyz", QualityThresholds(min_words=1)).kept
    assert not evaluate_quality(
        b"a b c d e f a b c g h i", QualityThresholds(min_words=1)
    ).base_failed


def test_cli_results_agree_with_labels(spark, data_dir, tmp_path):
    main(
        [
            "line_quality",
            "--tables",
            str(data_dir / "sf0.01"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    results = pd.read_parquet(tmp_path / "out").query("n_words >= 50")
    labelled_results = results.merge(
        pd.read_parquet(data_dir / "sf0.01" / "labels.parquet")
    )
    pass_rate = labelled_results.groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05


def test_handles_duplicates_nulls_column_collisions_and_empty_input(spark):
    rows = [(None, generate_text(5, 60), None)] * 2 + [(1, None)]
    results = clean_lines(
        create_documents_df(spark, rows, kept="old", line="mine")
    ).collect()
    assert [(row.kept, row.line) for row in results] == [(True, "mine")] * 2 + [
        (False, "mine")
    ]
    assert clean_lines(create_documents_df(spark, [])).collect() == []
