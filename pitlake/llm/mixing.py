"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The
remaining 0.4 is sampled without replacement: documents are ranked by random odds divided by their
inclusion odds, then selected in ascending order until the sample's word budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pitlake.llm.expressions import text_or_empty, split_words
from pitlake.operators.ordered import OrderedGroups, RunningSum
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize, release


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up the weight of each ``source``, defaulting to 0 for unlisted sources."""
    cases = (when(col("source").eqNullSafe(name), w) for name, w in weights.items())
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[index % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target`` and number of ``copies``.

    A budget of ``total_share`` times the total word count is allocated to sources by ``weight``, an
    expression over ``source``. Targets are capped at ``max_copies`` times the source size, and the
    excess is redistributed by weight. Each source's selected word count is within half a document
    of its target. The probability of sampling an extra copy is proportional to ``preference``,
    which defaults to the square root of the size to favour whole articles over fragments. The text
    is read twice so that only sizes and ranks need sorting.

    A null source is treated as its own source. Null and empty texts have size 0. A null or negative
    weight or preference counts as 0. The random draw depends only on the seed, ID (which may be
    null) and text, so reruns are deterministic. Rows with equal rank, such as duplicates, are
    included or excluded together and count as one document for the bound above. Empty input
    produces empty output.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError("need a share of 0 or more, and at least one copy")
    prepared_docs = _add_sampling_columns(docs, preference, seed)
    doc_stats = materialize(prepared_docs.drop("row"))
    quotas = materialize(
        _compute_source_quotas(doc_stats, weight, total_share, max_copies)
    )

    ranked = skew_aware_join(doc_stats, quotas, ["origin"]).withColumn(
        "rank", _pareto_rank()
    )
    rank_groups = ranked.where("sample_size > 0").groupBy(
        "origin", "rank", "sample_size"
    )
    ordered_ranks = OrderedGroups.of(
        rank_groups.agg(F.sum("size").alias("size")), ["origin"], ["rank"]
    )
    rank_cutoffs = (
        ordered_ranks.measure(filled=RunningSum(col("size")))
        .rows.where("filled - size / 2 <= sample_size")
        .groupBy("origin")
        .agg(F.max("rank").alias("last_rank"))
    )
    quotas_with_cutoffs = materialize(quotas.join(rank_cutoffs, "origin", "left"))
    release(doc_stats, quotas, ordered_ranks.sliced)

    is_sampled = coalesce(_pareto_rank() <= col("last_rank"), lit(False))
    copies = col("certain_copies") + is_sampled.cast("int")
    return skew_aware_join(prepared_docs, quotas_with_cutoffs, ["origin"]).select(
        "row.*", "size", "source_size", "target", copies.alias("copies")
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per copy, numbered from 1 in the ``copy`` column."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return mix_plan.withColumn("copy", explode(copy_numbers))


def _add_sampling_columns(
    docs: DataFrame, preference: Column | None, seed: int
) -> DataFrame:
    """Pack each document into a ``row`` struct and add the columns used for sampling.

    The source is wrapped in the ``origin`` struct to make it a null-safe join key.
    """
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    uniform = (hash_bits + 0.5) / 2.0**52
    passthrough_columns = docs.drop("size", "source_size", "target", "copies").columns
    prepared_docs = docs.select(
        struct(*(f"`{name}`" for name in passthrough_columns)).alias("row"),
        struct("source").alias("origin"),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
        (uniform / (1 - uniform)).alias("random_odds"),
        lit(preference).cast("double").alias("preference"),
    )
    resolved_preference = (
        sqrt("size") if preference is None else nanvl("preference", lit(0.0))
    )
    return prepared_docs.withColumn(
        "preference", greatest(resolved_preference, lit(0.0))
    )


def _compute_source_quotas(
    doc_stats: DataFrame, weight: Column, total_share: float, max_copies: int
) -> DataFrame:
    """Compute one quota row per source, redistributing excess by closed-form water-filling.

    Sort the sources in the order they reach their caps. For each, assume all preceding sources are
    capped and the rest share the remaining budget. The water level is the largest resulting
    allocation per unit of weight.
    """
    size = col("source_size")
    cap = col("source_size") * max_copies
    sources = (
        doc_stats.groupBy("origin")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum(expr("size * preference").cast("decimal(38,9)"))
            .cast("double")
            .alias("mass"),
        )
        .withColumn("source", col("origin.source"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    saturation_window = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    preceding_frame = saturation_window.rowsBetween(start, -1)
    full_frame = saturation_window.rowsBetween(start, end)
    remaining_words = total_share * F.sum(size).over(full_frame) - _sum_or_zero(
        cap, preceding_frame
    )
    remaining_weight = F.sum("weight").over(full_frame) - _sum_or_zero(
        col("weight"), preceding_frame
    )
    level = zeroifnull(F.max("level").over(full_frame))
    return (
        sources.withColumn(
            "level", when(col("weight") > 0, remaining_words / remaining_weight)
        )
        .withColumn("target", least(col("weight") * level, cap))
        .withColumn(
            "certain_copies", zeroifnull(try_divide("target", size)).cast("int")
        )
        .withColumn("sample_size", col("target") - col("certain_copies") * size)
        .select(
            "origin", "source_size", "mass", "target", "certain_copies", "sample_size"
        )
    )


def _sum_or_zero(value: Column, frame: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(frame), lit(0))


def _pareto_rank() -> Column:
    """Compute the Pareto sampling rank: zero at inclusion probability 1, infinity at 0."""
    uncapped_prob = zeroifnull(
        try_divide(col("preference") * col("sample_size"), "mass")
    )
    inclusion_prob = least(uncapped_prob, lit(1.0))
    rank = try_divide(col("random_odds") * (1 - inclusion_prob), inclusion_prob)
    return coalesce(rank, lit(float("inf")))
