"""Tests for the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest

from pitlake.llm.quality_classifier import features, fit_linear_svm, score, train
from pitlake.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents_table,
    create_documents_df,
    generate_text,
    load_sample_documents,
)

LABELS = "doc_id long, label int"


def make_low_quality_text(seed: int) -> str:
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = pd.read_parquet(data_dir / "sf0.01" / "labels.parquet")
    scores = (
        quality_scores(spark, str(data_dir / "sf0.01")).orderBy("doc_id").toPandas()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    positive_rate = (
        scores.merge(labels).query("held_out").groupby("quality").predicted.mean()
    )
    assert positive_rate[1] > 0.97 and positive_rate[0] < 0.1

    labels.loc[labels.doc_id.isin(scores.doc_id[scores.held_out]), "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    input_dir = write_documents_table(
        tmp_path, [row[:2] for row in reversed(load_sample_documents(data_dir))]
    )
    assert quality_scores(spark, input_dir).orderBy("doc_id").toPandas().equals(scores)


def test_coordinate_descent_maximizes_margin():
    indices = [np.array([0]), np.array([1]), np.array([0])]
    values = [np.array([1.0]), np.array([1.0]), np.array([5.0])]
    weights, bias = fit_linear_svm(
        indices, values, np.array([1.0, -1.0, 1.0]), cost=100.0
    )
    assert [*weights[:2], bias] == pytest.approx([1, -1, 0], abs=0.05)
    weights, bias = fit_linear_svm(
        indices[:2], values[:2], np.array([1.0, -1.0]), cost=0.25
    )
    assert [*weights[:2], bias] == pytest.approx([0.25, -0.25, 0])


def test_ratios_use_full_training_set_and_ignore_invalid_labels(at_scale):
    rows = [
        (
            i,
            (
                make_low_quality_text(i) + " spam"
                if i % 3 == 0
                else generate_text(i, 60) + " ham"
            ),
        )
        for i in range(90)
    ]
    valid_labels = [(i, int(i % 3 > 0)) for i in range(90)]
    edge_case_labels = [
        (None, 0),
        (90, None),
        (91, 0),
        (91, 1),
        (92, 7),
        *valid_labels[:5],
    ]
    docs_df = create_documents_df(
        at_scale,
        rows + [(doc_id, "ham") for doc_id in (None, 90, 91, 92)],
        label=0,
        ticket=0,
    )
    full_model = train(docs_df, at_scale.createDataFrame(valid_labels, LABELS))
    sampled_model = train(
        docs_df,
        at_scale.createDataFrame(valid_labels + edge_case_labels, LABELS),
        sample_docs=20,
    )
    assert np.array_equal(full_model.ratios, sampled_model.ratios)
    assert (
        full_model.ratios[features(b"ham")] > 3
        and full_model.ratios[features(b"spam")] < -3
    )
    assert not np.array_equal(full_model.weights, sampled_model.weights)

    unseen_rows = [
        (None, generate_text(200, 100_000)),
        (None, make_low_quality_text(201)),
        (None, make_low_quality_text(201)),
    ]
    unseen_rows += enumerate(EDGE_CASE_TEXTS)
    scores = [
        row.score
        for row in score(
            create_documents_df(at_scale, unseen_rows, score="old"), sampled_model
        ).collect()
    ]
    assert scores[0] > 0.5 > scores[1] == scores[2]
    assert scores[3] == scores[4] and all(0 <= value <= 1 for value in scores)


def test_empty_training_set_gives_neutral_score(spark):
    model = train(create_documents_df(spark, []), spark.createDataFrame([], LABELS))
    assert (
        score(create_documents_df(spark, [(1, "anything")]), model).first().score == 0.5
    )
    assert score(create_documents_df(spark, []), model).collect() == []
