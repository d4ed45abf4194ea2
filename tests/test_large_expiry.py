"""Tests for customer data expiry above the broadcast threshold. All personal data is synthetic."""

from __future__ import annotations

from pitlake.jobs import queries
from pitlake.specs import load_spec_sql
from tests.awkward import write_tables
from tests.rows import customer, order
from tests.support import assert_matches_sql, files


def test_expiry_query_matches_sql_spec_on_compressed_lake(
    at_scale, tmp_path, monkeypatch
):
    customers = [customer(f"C{n % 40}", cpf=f"made-up-{n}") for n in range(50)] + [
        customer(None)
    ]
    orders = [order(str(n), cliente_id=f"C{n % 20 * 2}") for n in range(2000)]
    input_dir = write_tables(tmp_path / "in", clientes=customers, ordens=orders)
    monkeypatch.setattr(queries, "new_folder", lambda _, layer: str(tmp_path / layer))
    result_df = queries.customer_data_expiry(at_scale, input_dir)
    assert_matches_sql(result_df, load_spec_sql("customer_data_expiry"), input_dir)
    landed_bytes = sum(map(len, files(tmp_path / "raw" / "ordens").values()))
    assert landed_bytes < sum(len(",".join(row)) for row in orders) / 3
    assert not list((tmp_path / "raw" / "clientes").glob("*.gz"))
