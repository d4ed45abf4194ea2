"""Run each corpus operator with its production settings on a folder of Parquet tables.

The results are audit records: one row per document or vector, with digests in place of texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pitlake.llm import bpe, personal_data, quality_classifier, secret_scan
from pitlake.llm.embedding_dedup import find_near_duplicate_vectors
from pitlake.llm.expressions import text_or_empty, split_words
from pitlake.llm.mixing import round_robin_weights, plan_mix
from pitlake.llm.quality_rules import clean_lines
from pitlake.llm.sharding import assign_shards
from pitlake.llm.simhash import find_near_duplicate_groups
from pitlake.llm.substrings import remove_repeated_passages
from pitlake.sources.tables import get_table_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(folder, name))


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards whose row counts differ by at most one."""
    content = text_or_empty().cast("binary")
    records = _read_texts(spark, folder).select(
        "doc_id",
        (length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credentials: known patterns and random-looking tokens."""
    scanned = secret_scan.find_secrets(_read_texts(spark, folder))
    return scanned.select(
        "doc_id", *_span_summary_columns(col("secrets"), secret_scan.PATTERN_KINDS)
    )


def lattice_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate embeddings with a cosine similarity of at least 0.9.

    Reports each embedding's links, its group, and whether it is the group's representative.
    """
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_docs(_read_texts(spark, folder), tokenizer_dir).drop("token_ids")


def tokenize_docs(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, returning the ``bpe_round_trip`` columns plus ``token_ids``.

    The rank file is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary = bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return bpe.round_trip(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
        "token_ids",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document by deduplicating 13-grams against earlier documents."""
    deduplicated_text = array_join(split_words(col("kept_text")), " ")
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(deduplicated_text).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, removed line counts, and whether it is kept."""
    return clean_lines(_read_texts(spark, folder)).drop("text", "clean_text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the ids from training."""
    docs = _read_texts(spark, folder)
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~is_held_out)
    model = quality_classifier.train(
        docs, labels.selectExpr("doc_id", "quality AS label")
    )
    return quality_classifier.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def pareto_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: addresses and card, phone, account and identity numbers."""
    scanned = personal_data.find_personal_data(_read_texts(spark, folder))
    summary_columns = _span_summary_columns(
        col("personal_data"), personal_data.BASE_KINDS
    )
    return scanned.select("doc_id", *summary_columns)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _span_summary_columns(spans: Column, base_kinds: tuple[str, ...]) -> list[Column]:
    """Build columns for the count per base kind, a digest of those spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        items = transform(
            selected, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
