"""Tests that queries without a SQL spec handle edge-case, minimal and empty tables."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

import pitlake
from pitlake.parallel import run_in_parallel
from pitlake.registry import get_all_queries
from tests.awkward import generate_edge_case_tables, write_tables
from tests.rows import customer, stock_movement, order

SQL_QUERY_NAMES = {path.stem for path in Path(pitlake.__path__[0]).rglob("*.sql")}
NULLABLE_COLUMNS = {"servico", "nome"}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    train_order = order("1", data_entrada="2023-05-05")
    holdout_order = order("2", data_entrada="2025-08-01")
    datasets = {
        "awkward": generate_edge_case_tables(),
        "minimal": {
            "clientes": [customer("C1")],
            "ordens": [train_order, holdout_order],
            "estoque": [stock_movement("1", tipo="Saída")],
        },
        "unseen": {
            "ordens": [holdout_order],
            "estoque": [stock_movement("1", tipo="Saída", data="2025-11-01")],
        },
        "empty": {},
    }
    # The edge-case customers share names only by coincidence, so add one true duplicate pair.
    datasets["awkward"]["clientes"] += [
        customer(key, nome="Iara Luz", cidade="Foz") for key in "XY"
    ]
    return {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in datasets.items()
    }


@pytest.mark.parametrize("name", sorted(get_all_queries().keys() - SQL_QUERY_NAMES))
def test_results_have_no_unexpected_nulls_or_non_finite_values(spark, folders, name):
    query = get_all_queries()[name]
    results = run_in_parallel(
        spark, lambda input_dir: query(spark, input_dir).collect(), folders
    )
    assert results["awkward"]
    for row in (row for rows in results.values() for row in rows):
        for column, value in row.asDict().items():
            assert value is not None or column in NULLABLE_COLUMNS, row
            assert not isinstance(value, float) or math.isfinite(value), row
