"""Reports on rejected rows, derived from the same rules that the cleaning step applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from pitlake.operators.dedup import mark_chosen
from pitlake.operators.frames import alias_columns, explode_records
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.cleaning.cleaners import Cleaner
from pitlake.sources.workspace import materialize


def find_rejected_rows(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return all rejected raw rows, including duplicates, with the first applicable ``reason``.

    Valid rows with a unique key are never rejected, so only the few remaining rows are ranked.
    """
    key = cleaner.entity.key
    columns = cleaner.entity.columns
    rows = cleaner.blanks_as_null(raw.select(*columns))
    flagged = skew_aware_join(rows, _find_duplicate_keys(rows, key), [key], "left")
    has_null_key = col(key).isNull()
    failed_rule = col("broken")
    candidates = (
        cleaner.typed(flagged.withColumn("raw", struct(*columns)))
        .withColumn("broken", cleaner.broken_rule())
        .where(has_null_key | col("repeated") | failed_rule.isNotNull())
        .select("raw.*", failed_rule)
    )
    reason = (
        when(has_null_key, "null_key")
        .when(~col("chosen"), "duplicate_key")
        .otherwise(failed_rule)
    )
    classified = mark_chosen(candidates, key).select(*columns, reason.alias("reason"))
    return classified.dropna(subset="reason")


def funnel(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count input, dropped and output rows for each cleaning rule in a single pass."""
    entity = cleaner.entity
    row_count = col("copies")
    has_key = col(entity.key).isNotNull()
    drop_counts = {
        "null_key": F.sum(when(~has_key, row_count)),
        "duplicate_key": F.sum(when(has_key, row_count - 1)),
        **{
            reason: count_if(has_key & (col("broken") == reason))
            for reason in cleaner.rules
        },
    }
    totals = (
        cleaner.typed(cleaner.tally(raw))
        .withColumn("broken", cleaner.broken_rule())
        .agg(F.sum(row_count).alias("raw_rows"), *alias_columns(drop_counts))
        .fillna(0)
    )
    steps, rows_out = [], col("raw_rows")
    for rule_no, reason in enumerate(drop_counts, start=1):
        rows_in = rows_out
        rows_out = rows_out - col(reason)
        steps.append(
            {
                "entity": lit(entity.name),
                "rule_no": lit(rule_no),
                "reason": lit(reason),
                "rows_in": rows_in,
                "rows_dropped": col(reason),
                "rows_out": rows_out,
            }
        )
    return totals.select(explode_records(steps))


def key_conflicts(raw: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Report duplicate keys and the columns in which their rows differ.

    ``good_copy_lost`` flags keys for which deduplication selects an invalid row over a valid one.
    """
    entity = cleaner.entity
    non_key_columns = entity.columns[1:]

    def get_name_if_conflicting(name: str) -> Column:
        # Empty strings were already converted to null, so "" is a safe null sentinel here.
        value = coalesce(col("raw")[name], lit(""))
        return when(F.min(value) != F.max(value), name)

    rows = cleaner.keyed_rows(raw)
    duplicates = skew_aware_join(
        rows, _find_duplicate_keys(rows, entity.key), [entity.key], "semi"
    )
    versions = duplicates.groupBy(*entity.columns).count()
    return (
        cleaner.typed(versions.withColumn("raw", struct(*non_key_columns)))
        .withColumn("valid", cleaner.broken_rule().isNull())
        .groupBy(lit(entity.name).alias("entity"), col(entity.key).alias("row_key"))
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *map(get_name_if_conflicting, non_key_columns)).alias(
                "differing_columns"
            ),
            (bool_or("valid") & ~min_by("valid", "raw")).alias("good_copy_lost"),
        )
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that occur more than once. Reads only the key column; the result is small."""
    keys = df.groupBy(key).agg((count("*") > 1).alias("repeated"))
    return materialize(keys.where("repeated"))
