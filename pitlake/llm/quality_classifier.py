"""Score text quality with a naive Bayes support vector machine (Wang and Manning, 2012).

Each text is represented as a set of hashed n-gram features. Features are scaled by their log-count
ratio between good and bad texts, and a linear model with hinge loss is fitted on those vectors by
dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    octet_length,
    xxhash64,
    zeroifnull,
)

from pitlake.llm.batches import (
    as_utf8,
    split_batches,
    find_run_starts,
    with_computed_columns,
)
from pitlake.sources.workspace import materialize, release

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
SAMPLE_DOCS, SAMPLE_BYTES = 10_000, 32 << 20
# Broadcast up to this many labels (about 30 bytes each) to avoid shuffling the texts.
MAX_BROADCAST_LABELS = 1_000_000

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+|\n")
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_SHAPE_NGRAM_SIZE = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_EPOCHS, _TOLERANCE = 100, 0.05
# A text on the margin of its class scores 0.05 or 0.95.
_SCORE_SLOPE = 3.0


class QualityModel(NamedTuple):
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        indices = features(text)
        margin = (
            float(self.weights[indices] @ _normalize_features(self.ratios, indices))
            + self.bias
        )
        return (1 + np.tanh(_SCORE_SLOPE * margin / 2)) / 2


def features(text: bytes) -> np.ndarray:
    """Return the distinct hashes of the text's unigrams, bigrams and character-shape n-grams.

    Shapes such as ``aa. Aaaa`` distinguish prose from lists and all-caps text, even for
    out-of-vocabulary words.
    """
    tokens = np.fromiter(map(xxhash.xxh3_64_intdigest, _TOKEN.findall(text)), np.uint64)
    num_shapes = max(len(text) - _SHAPE_NGRAM_SIZE + 1, 0)
    shapes = (
        np.ndarray(
            num_shapes, np.uint64, text.translate(_CHAR_SHAPE_TABLE), strides=(1,)
        )
        * _HASH_MULTIPLIER
    )
    ngrams = np.concatenate(
        [tokens, tokens[:-1] * _HASH_MULTIPLIER + tokens[1:], shapes]
    )
    indices = np.sort((ngrams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
    return indices[find_run_starts(indices)]


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on the texts whose ``doc_id`` has a ``label``: 1 for good or 0 for bad.

    Log-count ratios are computed over all labelled texts. The linear model is fitted on a
    deterministic random sample of whole texts, capped at ``sample_docs`` texts and ``sample_bytes``
    in total.

    Null ids, other label values and ids with conflicting labels are ignored. Labels are
    deduplicated, as are documents in the sample. A null text is treated as empty. With no labelled
    texts, every score is 0.5. No other column is read.
    """
    valid_labels = materialize(
        labels.where(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("mean"))
        .where("mean IN (0, 1)")
        .select("doc_id", col("mean").cast("int").alias("label"))
    )
    can_broadcast = valid_labels.count() <= MAX_BROADCAST_LABELS
    examples = docs.select("doc_id", "text").join(
        broadcast(valid_labels) if can_broadcast else valid_labels, "doc_id"
    )
    ratios = _log_count_ratios(examples)
    sample = _sample_examples(examples, sample_docs, sample_bytes)
    release(valid_labels)
    rows = [indices.values.to_numpy() for indices in sample["features"]]
    signs = sample["label"].to_numpy() * 2.0 - 1
    return QualityModel(
        ratios,
        *fit_linear_svm(
            rows, [_normalize_features(ratios, r) for r in rows], signs, cost
        ),
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where 0.5 or more classifies the text as good.

    Each score depends only on the row's full text, so duplicate rows get the same score.
    A null text is treated as empty and scored by the bias alone. Empty input gives an empty result.
    """
    return with_computed_columns(
        docs,
        lambda texts: [[model.score(text) for text in as_utf8(texts)]],
        "score double",
    )


def fit_linear_svm(
    rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the L2 penalty plus ``cost`` times the hinge loss.

    Each step solves the dual problem for one sparse row, clipping its Lagrange multiplier to
    ``[0, cost]``. The bias is the weight of a constant feature equal to 1.
    """
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [1 + float(row @ row) for row in values]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost) - alphas[i]
            if step:
                alphas[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                max_step = max(max_step, abs(step) * hessian_diag[i])
        if max_step < _TOLERANCE:
            break
    return weights.astype(np.float32), float(bias)


def _normalize_features(ratios: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """L2-normalize the feature values so that short and long texts are comparable."""
    values = ratios[indices]
    return values / (np.linalg.norm(values) or 1)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each feature's log-count ratio between good and bad texts.

    At most one row per feature is collected to the driver, regardless of corpus size.
    """
    counts = (
        examples.select("text", "label")
        .mapInArrow(_count_features_by_class, "feature int, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    indices, bad_counts, good_counts = (column.to_numpy() for column in counts.columns)
    # Smooth in proportion to the class totals so that an uninformative n-gram stays at zero.
    totals = np.array([bad_counts.sum(), good_counts.sum()]) + 1.0
    bad_prior, good_prior = totals / totals.min()
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[indices] = np.log1p(good_counts / good_prior) - np.log1p(
        bad_counts / bad_prior
    )
    return ratios


def _count_features_by_class(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, NUM_FEATURES), np.int64)
    for chunk in split_batches(batches):
        for text, label in zip(as_utf8(chunk["text"]), chunk["label"].to_pylist()):
            counts[label][features(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [seen.astype(np.int32), *counts[:, seen]], ["feature", "bad", "good"]
    )


def _sample_examples(examples: DataFrame, max_docs: int, max_bytes: int) -> pa.Table:
    """Return ``features`` and ``label`` for the texts with the lowest hashes, within both limits."""
    hashed = examples.withColumn("ticket", xxhash64("doc_id", "text"))
    sample_keys = (
        hashed.select("ticket", zeroifnull(octet_length("text")).alias("bytes"))
        .where(col("bytes") <= max_bytes)
        .distinct()
        .orderBy("ticket")
        .limit(max_docs)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy("ticket")))
        .where(col("bytes") <= max_bytes)
    )
    sample = hashed.join(broadcast(sample_keys), "ticket", "semi").dropDuplicates(
        ["ticket"]
    )
    featurized = with_computed_columns(
        sample,
        lambda texts: [list(map(features, as_utf8(texts)))],
        "features array<int>",
    )
    return featurized.select("ticket", "label", "features").toArrow().sort_by("ticket")
