"""Edge case tests for each cleaning rule. The corrupted values are synthetic."""

from __future__ import annotations

import unicodedata
from datetime import date

import pytest

from pitlake.entities import ORDENS
from pitlake.plans.cleaning.cleaners import (
    CLEANERS,
    CUSTOMERS,
    MOVEMENTS,
    ORDERS,
    SPARES,
)
from pitlake.plans.quality import rejects
from tests.awkward import generate_edge_case_tables
from tests.rows import clean, customer, stock_movement, order, raw, spare
from tests.support import sort_rows, collect_tuples


def test_customers_require_name_and_valid_vehicle_year(spark):
    rows = [
        customer(
            "1",
            nome=" joão ",
            cidade=" sÃO d'oeste-SUL",
            estado="qa ",
            ano_veiculo="1990",
        ),
        customer("2", nome="  ", ano_veiculo="2025.9", data_cadastro="01/02/2021"),
        *(customer(year, ano_veiculo=year) for year in ["1989", "2026", "n/d"]),
        customer("nameless", nome=""),
        customer(None),
        customer(""),
    ]
    columns = ["cliente_id", "nome", "cidade", "estado", "ano_veiculo", "data_cadastro"]
    assert sort_rows(clean(spark, CUSTOMERS, rows).select(*columns)) == [
        ("1", "JOÃO", "São D'oeste-sul", "QA", 1990, date(2021, 1, 1)),
        ("2", "", "Vila", "QA", 2025, None),
    ]


def test_spares_require_positive_cost_and_nonnegative_margin(spark):
    rows = [
        spare("at cost", preco_venda="10", estoque_atual="sob consulta"),
        spare("tie", preco_custo="8", preco_venda="8.0004", estoque_atual="-2"),
        spare("loss", preco_venda="9.99"),
        spare("free", preco_custo="0"),
        spare("unreadable", preco_venda="NaN"),
    ]
    cleaned_df = clean(spark, SPARES, rows).select(
        "peca_id", "estoque_atual", "margem_pct"
    )
    assert sort_rows(cleaned_df) == [("at cost", None, 0.0), ("tie", -2, 0.01)]


def test_derives_total_duration_and_month_for_valid_orders(spark):
    rows = [
        order(
            "1",
            valor_servico="1.005",
            valor_peca="n/d",
            mecanico=" Bia",
            status=" Concluído\t",
        ),
        order(
            "2", valor_peca="-150", data_entrada="2023-12-31", data_saida="2023-12-31"
        ),
        order("leaves early", data_saida="2024-01-09"),
        order("undated", data_saida=None),
        order("free", valor_servico="0"),
        order("nobody's", cliente_id=""),
    ]
    columns = [
        "ordem_id",
        "mecanico",
        "status",
        "valor_total",
        "dias_servico",
        "ano",
        "mes",
    ]
    assert sort_rows(clean(spark, ORDERS, rows).select(*columns)) == [
        ("1", " Bia", "Concluído\t", 1.01, 2, 2024, 1),
        ("2", "Bia", "Concluído", -50.0, 0, 2023, 12),
    ]


def test_quantity_is_negated_only_for_exact_outbound_type(spark):
    movement_types = [
        " Saída ",
        "SAÍDA",
        unicodedata.normalize("NFD", "Saída"),
        "Ajuste",
        None,
    ]
    rows = [
        stock_movement(str(n), tipo=movement_type, quantidade="2.9", data="ontem")
        for n, movement_type in enumerate(movement_types)
    ]
    cleaned_df = clean(
        spark, MOVEMENTS, [*rows, stock_movement("half", quantidade="0.5")]
    )
    assert sort_rows(cleaned_df.select("mov_id", "quantidade_signed", "ano")) == [
        (str(n), signed_quantity, None)
        for n, signed_quantity in enumerate([-2, 2, 2, 2, 2])
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_first_row_by_code_point_with_nulls_first(spark, step):
    rows = [
        *(order("null", mecanico=name) for name in ["Ana", ""]),
        *(order("text", valor_servico=price) for price in ["9", "10"]),
        *(
            order("wide", mecanico=name)
            for name in ["\N{WRENCH}", "\N{FULLWIDTH TILDE}"]
        ),
    ]
    cleaned_df = clean(spark, ORDERS, rows[::step]).select(
        "ordem_id", "mecanico", "valor_servico"
    )
    assert sort_rows(cleaned_df) == [
        ("null", None, 100.0),
        ("text", "Bia", 10.0),
        ("wide", "\N{FULLWIDTH TILDE}", 100.0),
    ]


def test_reports_key_conflict_when_invalid_duplicate_displaces_valid_row(spark):
    raw_df = raw(
        spark, ORDENS, [order("1"), order("1"), order("1", valor_servico="-1")]
    )
    assert ORDERS.clean(raw_df).isEmpty()
    conflicts_df = rejects.key_conflicts(raw_df, ORDERS)
    assert collect_tuples(conflicts_df) == [
        ("ordens", "1", 3, 2, "valor_servico", True)
    ]


@pytest.mark.parametrize("cleaner", CLEANERS, ids=lambda cleaner: cleaner.entity.name)
def test_valid_and_quarantined_rows_reconcile_with_raw_table(spark, cleaner):
    entity = cleaner.entity
    raw_df = raw(spark, entity, generate_edge_case_tables(seed=2)[entity.name])
    valid_df = cleaner.deduplicate(raw_df).join(
        cleaner.clean(raw_df), entity.key, "semi"
    )
    quarantined_df = rejects.find_rejected_rows(raw_df, cleaner).drop("reason")
    combined_rows = collect_tuples(valid_df) + collect_tuples(quarantined_df)
    assert sort_rows(combined_rows) == sort_rows(cleaner.blanks_as_null(raw_df))
