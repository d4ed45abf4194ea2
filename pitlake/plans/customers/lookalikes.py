"""Fuzzy matching of likely duplicate customers that are not linked by contact details.

Two records match if their names differ by at most one typo within one word, and they agree on
city, license plate, or vehicle model and year. Blocking avoids an all-pairs comparison: each
record generates every single-character deletion of its name. Names that differ by one deletion,
insertion, substitution or transposition share a variant, so grouping by variant finds every match.

Matches are scored by how unlikely their field agreements are among unrelated records (Fellegi and
Sunter, 1969). Larger tables have more chance name collisions, so a given score needs more evidence.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log2,
    min_by,
    overlay,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitlake.functions.text import folded
from pitlake.operators.frames import explode_records
from pitlake.operators.skew import skew_aware_join
from pitlake.sources.workspace import materialize

# Assumed probability that each field agrees between true duplicates (the m-probability).
_MATCH_FIELD_WEIGHTS = {"city": 0.9, "plate": 0.1, "vehicle": 0.1}
# Assumed duplicate rate, and the penalty in bits for a typo in a name.
_REPEAT_SHARE, _SLIP_BITS = 0.1, 3
# Manually entered names may have remarks after a dash and use particles (DA, DE, E) inconsistently.
_NAME_REMARK_PATTERN = r"(?s)\s-\s.*"
_NAME_PARTICLE_PATTERN = r" (?:D[AEO]S?|E)(?= )"


def find_fuzzy_matches(customers: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the best match for each record that matches one with a lower ``person_id``.

    ``score`` is the estimated match probability and ``name_distance`` is the edit distance. Only
    the record with the lowest person ID in each block is a candidate, so a large group with the
    same name produces one row per record rather than one per pair.
    """
    records = materialize(
        customers.select("cliente_id", *_normalize_match_fields())
        .dropna(subset="name")
        .join(identities.select("cliente_id", "person_id"), "cliente_id")
    )
    block_members = _with_blocking_keys(
        _filter_shared_variants(_generate_name_variants(records))
    )
    block_representatives = block_members.groupBy("listing").agg(
        min_by("cliente_id", struct("person_id", "cliente_id")).alias("matched_id"),
        F.min("person_id").alias("matched_person_id"),
        count("*").alias("listed"),
    )
    candidate_pairs = (
        skew_aware_join(block_members, block_representatives, ["listing"])
        .where(col("person_id") != col("matched_person_id"))
        .groupBy("cliente_id", "matched_id", "matched_person_id")
        .agg(F.min(col("namesakes") - col("listed")).alias("unrelated_namesakes"))
    )
    matches = _compare_candidate_pairs(candidate_pairs, records)
    sort_key = struct(-col("score"), "name_distance", "matched_id")
    return (
        matches.groupBy("cliente_id")
        .agg(min_by(struct(*matches.columns[1:]), sort_key).alias("best"))
        .select("cliente_id", "best.*")
    )


def _normalize_match_fields() -> list[Column]:
    name = regexp_replace(
        folded(regexp_replace("nome", _NAME_REMARK_PATTERN, "")),
        _NAME_PARTICLE_PATTERN,
        "",
    )
    vehicle = concat(folded(col("modelo_veiculo")), col("ano_veiculo").cast("string"))
    return [
        name.alias("name"),
        folded(col("cidade")).alias("city"),
        replace(folded(col("placa")), lit(" ")).alias("plate"),
        vehicle.alias("vehicle"),
    ]


def _generate_name_variants(records: DataFrame) -> DataFrame:
    """Emit a row with a ``variant`` hash for each full name and each single-character deletion.

    The name hash is the XOR of its token hashes, so the cost of replacing one token is independent
    of the length of the name.
    """
    tokens = split("name", " ")
    token = col("word")
    position = col("place")
    token_hashes = transform(tokens, lambda text, index: xxhash64(text, index))
    name_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    # The first token gets an extra deletion position past its end, which yields the unchanged name.
    deletion_positions = sequence(lit(1), length(token) + (position == 0).cast("int"))
    other_tokens_hash = col("hash").bitwiseXOR(xxhash64(token, position))
    variant_hash = other_tokens_hash.bitwiseXOR(
        xxhash64(overlay(token, lit(""), "gap", 1), position)
    )
    return (
        records.withColumn("hash", name_hash)
        .select("*", posexplode(tokens).alias("place", "word"))
        .withColumn("gap", explode(deletion_positions))
        .select(
            "cliente_id",
            "person_id",
            *_MATCH_FIELD_WEIGHTS,
            variant_hash.alias("variant"),
        )
    )


def _filter_shared_variants(variants: DataFrame) -> DataFrame:
    """Keep the few variants shared by multiple people, hashing IDs to reduce shuffle size."""
    person_hash = xxhash64("person_id")
    variant_stats = variants.groupBy("variant").agg(
        (F.min(person_hash) != F.max(person_hash)).alias("several"),
        count("*").alias("namesakes"),
    )
    shared_variants = materialize(variant_stats.where("several").drop("several"))
    return materialize(skew_aware_join(variants, shared_variants, ["variant"]))


def _with_blocking_keys(variants: DataFrame) -> DataFrame:
    """Emit one blocking key (``listing``) per variant and combination of non-null match fields."""
    field_hashes = (
        when(concat(*fields).isNotNull(), xxhash64(lit("".join(fields)), *fields))
        for size in range(len(_MATCH_FIELD_WEIGHTS))
        for fields in combinations(_MATCH_FIELD_WEIGHTS, size + 1)
    )
    return variants.withColumn(
        "piece", explode(array_compact(array(*field_hashes)))
    ).select(
        "cliente_id",
        "person_id",
        "namesakes",
        xxhash64("variant", "piece").alias("listing"),
    )


def _with_rarity_weights(records: DataFrame, record_count: int) -> DataFrame:
    """Add a ``bits`` struct of IDF weights per field; a name sums those of its distinct tokens."""
    field_entries = (
        {"kind": lit(field), "values": array(field)} for field in _MATCH_FIELD_WEIGHTS
    )
    field_values = (
        records.select(
            "cliente_id",
            explode_records(
                [{"kind": lit("name"), "values": split("name", " ")}, *field_entries]
            ),
        )
        .select("cliente_id", "kind", explode(array_distinct("values")).alias("value"))
        .dropna()
    )
    idf = log2(record_count / col("count"))
    idf_sums = (
        F.sum(when(col("kind") == field, idf)).alias(field)
        for field in ["name", *_MATCH_FIELD_WEIGHTS]
    )
    return (
        skew_aware_join(
            field_values,
            field_values.groupBy("kind", "value").count(),
            ["kind", "value"],
        )
        .groupBy("cliente_id")
        .agg(struct(*idf_sums).alias("bits"))
        .join(records, "cliente_id")
    )


def _compute_match_score(candidate: Column, record_count: int) -> Column:
    """Estimate the match probability from the prior duplicate rate and expected chance matches.

    Chance matches combine the observed name collisions outside the block with the number expected
    from token frequencies. A misspelled token is rare but uninformative, so the more common
    spelling determines the name weight.
    """
    name_weights = col("bits.name"), candidate["bits"]["name"]
    typo_penalty = when(col("name") != candidate["name"], _SLIP_BITS).otherwise(0)
    field_weights = (
        when(
            col(field) == candidate[field],
            candidate["bits"][field] + math.log2(m_probability),
        )
        .when(col(field) != candidate[field], math.log2(1 - m_probability))
        .otherwise(0.0)
        for field, m_probability in _MATCH_FIELD_WEIGHTS.items()
    )
    expected_collisions = record_count * F.pow(
        2, -least(*name_weights, greatest(*name_weights) - typo_penalty)
    )
    chance_matches = (col("unrelated_namesakes") + expected_collisions) * F.pow(
        2, -reduce(add, field_weights)
    )
    return F.round(_REPEAT_SHARE / (_REPEAT_SHARE + chance_matches), 9)


def _compare_candidate_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Compare and score candidate pairs, dropping false positives caused by hash collisions."""
    record_count = records.count()
    records = materialize(_with_rarity_weights(records, record_count))
    candidates = records.select(
        col("cliente_id").alias("matched_id"),
        struct("name", *_MATCH_FIELD_WEIGHTS, "bits").alias("other"),
    )
    candidate = col("other")
    matching_fields = (
        when(col(field) == candidate[field], field) for field in _MATCH_FIELD_WEIGHTS
    )
    return (
        skew_aware_join(pairs.join(records, "cliente_id"), candidates, ["matched_id"])
        .select(
            "cliente_id",
            "person_id",
            "matched_id",
            "matched_person_id",
            levenshtein("name", candidate["name"], threshold=2).alias("name_distance"),
            concat_ws(",", *matching_fields).alias("evidence"),
            _compute_match_score(candidate, record_count).alias("score"),
        )
        .where((col("name_distance") >= 0) & (col("evidence") != ""))
    )
