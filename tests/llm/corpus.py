"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Covers null and blank texts, each kind of whitespace, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no\xa0break or\x1cfield\x85separator splits",
    "ÀÉ Straße İstanbul 漢字 🙂🙂 é",
    "\0nul\0 \r\nwindows\r\n\r\nwindows\r\n",
]


def generate_text(seed: int, num_words: int, line_words: int = 20) -> str:
    """Generate seeded random text made of synthetic words, with each line ending in a period."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu ze ção ü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, num_words, line_words)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans: Iterable[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: object
) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, source) rows, plus any constant columns."""
    return spark.createDataFrame(_table(rows, **extra_columns))


def write_documents_table(output_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def load_sample_documents(data_dir: Path, scale_factor: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(data_dir / scale_factor / "documents.parquet")
    return list(
        zip(*(table[name].to_pylist() for name in ("doc_id", "text", "source")))
    )


def least_connected(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def _table(rows: Iterable[tuple], **extra_columns: object) -> pa.Table:
    rows = [(*row, "web")[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return pa.table(
        columns
        | {name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()}
    )
