"""Detection of spelling variants, which split one label into several groups in reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from pitlake.functions.text import folded
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent value only in case, accents or punctuation.

    The result maps ``spelling`` to ``usual_spelling`` and can be used as a correction lookup table.
    Rows are aggregated first, so only distinct values are normalized and compared.
    """
    label_keys = ["column_name", "folded"]
    count = col("count")
    value_counts = materialize(
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .count()
    )
    spellings = value_counts.withColumn("folded", folded(col("spelling"))).dropna(
        subset="folded"
    )
    canonical_spellings = spellings.groupBy(*label_keys).agg(
        min_by("spelling", struct(-count, "spelling")).alias("usual_spelling"),
        F.max(count).alias("usual_rows"),
    )
    return (
        skew_aware_join(spellings, canonical_spellings, label_keys)
        .where(col("spelling") != col("usual_spelling"))
        .select(
            "column_name",
            "spelling",
            count.alias("row_count"),
            "usual_spelling",
            "usual_rows",
        )
    )
