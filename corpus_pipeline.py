"""Turn raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the tables directory. All stages
but the last preserve the input columns, whatever their names, and pass nulls through. Stages that
modify the text also update ``n_chars``. Texts are never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from pitlake.llm.mixing import round_robin_weights, plan_mix, explode_copies
from pitlake.llm.personal_data import find_personal_data
from pitlake.llm.quality_rules import clean_lines
from pitlake.llm.queries import SOURCE_WEIGHTS, read_table, tokenize_docs
from pitlake.llm.simhash import drop_near_duplicates
from pitlake.session import build_session
from pitlake.sources.workspace import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Strip boilerplate and noise, and drop documents that are short or consist mostly of either.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and a document
    exactly at a threshold is kept.
    """
    return _unpack_columns(
        clean_lines(_pack_columns(docs)).where("kept"), docs, edited="clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Null and empty texts are duplicates of each other. Null ids sort last. If rows are identical or
    share an id, only one is kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII (addresses and personal numbers) with placeholders. No rows are dropped.

    Null and empty texts are unchanged, and duplicate rows are masked identically.
    """
    return _unpack_columns(
        find_personal_data(_pack_columns(docs)), docs, edited="masked_text"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample sources to their weights. A document appears up to three times, with the same id.

    A null source is treated as its own source, and null or empty texts have zero weight. Duplicate
    rows tie in the sampling order and are sampled equally often.
    """
    mix_plan = plan_mix(
        _pack_columns(docs, "doc_id", "source"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return _unpack_columns(explode_copies(mix_plan), docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each row's id and token ids, with hashes of the token ids and of the decoded text.

    Null and empty texts have no tokens. Duplicate rows are preserved.
    """
    return tokenize_docs(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operators cannot overwrite them."""
    packed = struct(*(f"`{name}`" for name in docs.drop("text").columns))
    return docs.select("text", *required_cols, packed.alias("others"))


def _unpack_columns(
    packed_df: DataFrame, original_df: DataFrame, edited: str | None = None
) -> DataFrame:
    overrides = {"text": col(edited or "text")}
    if edited and "n_chars" in original_df.columns:
        overrides["n_chars"] = length(edited).cast(
            original_df.schema["n_chars"].dataType
        )
    return packed_df.select(
        *(
            overrides.get(name, col("others")[name]).alias(name)
            for name in original_df.columns
        )
    )


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new Parquet folder")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)
