"""Tests for customer identity resolution. All names and contact details are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pitlake.plans.cleaning import cleaned
from pitlake.plans.cleaning.cleaners import CUSTOMERS
from pitlake.plans.customers.identity import resolve_identities
from pitlake.plans.customers.lookalikes import find_fuzzy_matches
from tests.rows import clean, customer
from tests.support import sort_rows, reference_connected_components, collect_tuples


def assign_distinct_person_ids(customers_df):
    return customers_df.select("cliente_id", col("cliente_id").alias("person_id"))


def brute_force_groups(processed_dir: str) -> list[set]:
    customer_match_keys = []
    for record in pd.read_parquet(f"{processed_dir}/clientes").fillna("").itertuples():
        match_keys = [("self", record.cliente_id)]
        for column in ("cpf", "telefone"):
            digits = re.sub("[^0-9]", "", getattr(record, column))
            match_keys += [(column, digits)] if digits.strip("0") else []
        match_keys += (
            [("email", record.email.strip(" ").lower())] if "@" in record.email else []
        )
        customer_match_keys += [
            (record.cliente_id, match_key) for match_key in match_keys
        ]
    return reference_connected_components(customer_match_keys)


def test_links_identifiers_transitively_and_ignores_placeholders(spark):
    rows = [
        customer("a", cpf="111.222-33"),
        customer("b", cpf="11122233", email=" Ana@Shop.example"),
        customer("c", email="ana@shop.example"),
        customer("d", telefone="11122233"),
        *(
            customer(key, cpf="000.000-00", telefone="não tem", email="none")
            for key in "ef"
        ),
    ]
    assert sort_rows(resolve_identities(clean(spark, CUSTOMERS, rows))) == [
        *((key, "a", 3) for key in "abc"),
        *((key, key, 1) for key in "def"),
    ]


def test_resolved_identities_match_brute_force(spark, processed):
    processed_dir = processed("sf0.01")
    groups = brute_force_groups(processed_dir)
    expected = [(key, min(group), len(group)) for group in groups for key in group]
    assert sort_rows(
        resolve_identities(cleaned.customers(spark, processed_dir))
    ) == sort_rows(expected)


def test_fuzzy_match_allows_one_name_typo_and_requires_shared_attribute(at_scale):
    def make_customer(key: str, name: str, **overrides: str) -> tuple:
        return customer(
            key, nome=name, **{"cidade": key, "modelo_veiculo": key} | overrides
        )

    rows = [
        make_customer(
            "a", "Marta da Conceição Reis", cidade="São Tomé", placa="ZZA-1B23"
        ),
        make_customer(
            "accents", "MARTA CONCEICAO REIS - ligar antes", cidade="sao  tome"
        ),
        make_customer("dropped", "Mrta Conceição Reis", placa="zza1b23"),
        make_customer("swapped", "Marta Conceição Ries", modelo_veiculo="A"),
        make_customer("namesake", "Marta da Conceição Reis"),
        make_customer("sister", "Berta da Conceição Reis", cidade="São Tomé"),
        *(
            make_customer(key, "  ", cidade="São Tomé")
            for key in ("blank", "blank too")
        ),
    ]
    customers_df = clean(at_scale, CUSTOMERS, rows)
    matches_df = find_fuzzy_matches(
        customers_df, assign_distinct_person_ids(customers_df)
    )
    result_df = matches_df.select(
        "cliente_id", "matched_id", "name_distance", "evidence"
    )
    assert sort_rows(result_df) == [
        ("accents", "a", 0, "city"),
        ("dropped", "a", 1, "plate"),
        ("swapped", "a", 2, "vehicle"),
    ]


def test_same_name_customers_get_one_match_each_unless_already_linked(spark):
    customers_df = clean(spark, CUSTOMERS, [customer(f"{n:03}") for n in range(300)])
    identities_df = assign_distinct_person_ids(customers_df).replace(
        "001", "000", "person_id"
    )
    matches_df = find_fuzzy_matches(customers_df, identities_df).select(
        "cliente_id", "matched_id"
    )
    assert sort_rows(matches_df) == [(f"{n:03}", "000") for n in range(2, 300)]


def test_returns_best_match_and_scores_rare_evidence_higher(spark):
    rows = [
        customer(f"{n:02}", modelo_veiculo=f"M{n}", cidade=f"V{n % 2}")
        for n in range(40)
    ]
    rows += [customer("again", modelo_veiculo="M30", cidade="V0")]
    customers_df = clean(spark, CUSTOMERS, rows)
    matches = (
        find_fuzzy_matches(customers_df, assign_distinct_person_ids(customers_df))
        .orderBy("cliente_id")
        .collect()
    )
    *other_matches, best_match = matches
    assert (best_match.matched_id, best_match.evidence) == ("30", "city,vehicle")
    assert max(match.score for match in other_matches) < best_match.score < 0.5


def pairs_within_groups(groups: list[set]) -> set:
    return {(a, b) for group in groups for a in group for b in group if a < b}


def fuzzy_match_pairs(customers_df) -> set:
    matches_df = find_fuzzy_matches(
        customers_df, assign_distinct_person_ids(customers_df)
    ).where("score >= 0.5")
    matches = collect_tuples(matches_df.select("cliente_id", "matched_id"))
    return pairs_within_groups(
        reference_connected_components(
            [(key, match) for match in matches for key in match]
        )
    )


@pytest.fixture(scope="module")
def sample_pairs(spark, processed) -> set:
    return fuzzy_match_pairs(cleaned.customers(spark, processed("sf0.01")))


def test_fuzzy_matching_has_high_recall_without_contact_details(
    processed, sample_pairs
):
    linked_pairs = pairs_within_groups(brute_force_groups(processed("sf0.01")))
    assert len(sample_pairs & linked_pairs) >= 0.9 * len(linked_pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_false_positive_rate_stays_low_as_customer_table_grows(spark, processed, scale):
    """Contact details cannot identify false positives: they miss the duplicates fuzzy matching targets.

    Permuting the names preserves name and attribute frequencies, but leaves only chance matches.
    """
    records = pq.read_table(f"{processed(scale)}/clientes").sort_by("cliente_id")
    permuted_names = records["nome"].take(
        np.random.default_rng(1).permutation(len(records))
    )
    permuted_df = spark.createDataFrame(
        records.drop_columns("nome").append_column("nome", permuted_names)
    )
    assert len(fuzzy_match_pairs(permuted_df)) <= len(records) / 500
