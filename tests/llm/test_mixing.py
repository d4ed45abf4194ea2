from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pitlake.llm.mixing import (
    round_robin_weights,
    weights_by_source,
    plan_mix,
    explode_copies,
)
from pitlake.llm.queries import pareto_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import sort_rows


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets, capping at 3x source size and redistributing until convergence."""
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - 3 * sum(
            sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            s
            for s in sizes.keys() - capped
            if budget_per_weight * weights[s] > 3 * sizes[s]
        }
        if not over_cap:
            return {
                s: 3 * sizes[s] if s in capped else budget_per_weight * weights[s]
                for s in sizes
            }
        capped |= over_cap


def test_sampled_source_size_is_within_half_a_document_of_target(
    spark, at_scale, tmp_path
):
    rng = random.Random(1)
    doc_counts = {"B": 400, "a": 12, "b": 60, "é": 150, "￮": 30, "🙂": 90, None: 40}
    docs = [
        ("w " * rng.randint(1, 80), s) for s, n in doc_counts.items() for _ in range(n)
    ]
    docs += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        ("", "void"),
        (generate_text(0, 3000), "B"),
    ]
    input_dir = write_documents_table(
        tmp_path, [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    )
    rows = sorted(pareto_mix(spark, input_dir).collect())
    assert rows == sorted(pareto_mix(at_scale, input_dir).collect())
    assert [row.size for row in rows] == [len(split_words(text)) for text, _ in docs]

    sources = [*sorted({source for _, source in docs} - {None}), None]
    rows_by_source = {
        s: [row for row, doc in zip(rows, docs) if doc[1] == s] for s in sources
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_reference_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        abs_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert abs_error <= max(row.size for row in source_rows) / 2
        base_copies = int(targets[source] / (sizes[source] or 1))
        assert {row.copies for row in source_rows} <= {
            base_copies,
            min(base_copies + 1, 3),
        }


def test_documents_are_sampled_in_proportion_to_preference(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'web' AS source"
    )
    preference = lit([None, 1.0, 2.0, 3.0])[(col("doc_id") % 4).cast("int")]
    plan_df = plan_mix(
        docs_df, weights_by_source({"web": 1}), total_share=1.3, preference=preference
    )
    copies = plan_df.orderBy("doc_id").toPandas().copies.to_numpy().reshape(-1, 4)
    assert copies.sum() == 26_000
    assert np.allclose(copies.mean(axis=0), [1.0, 1.2, 1.4, 1.6], atol=0.02)


def test_handles_ties_nulls_long_texts_unlisted_sources_and_column_collisions(spark):
    rows = [(None, "a b", None)] * 4 + [(1, "c " * 400_000, "other"), (2, None, None)]
    docs_df = create_documents_df(
        spark, rows, size="old", rank="mine", weight="mine", origin="mine"
    )
    mixed_df = explode_copies(
        plan_mix(docs_df, weights_by_source({None: 1.0}), max_copies=2)
    )
    assert sort_rows(
        mixed_df.select("doc_id", "size", "copy", "rank", "weight")
    ) == sort_rows(
        [(None, 2, copy, "mine", "mine") for copy in (1, 2) * 4]
        + [(2, 0, copy, "mine", "mine") for copy in (1, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(create_documents_df(spark, []), round_robin_weights([1.0])).collect()
        == []
    )
