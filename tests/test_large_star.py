"""Tests for the star schema with dimension tables above the broadcast threshold."""

from __future__ import annotations

import pytest

from pitlake.jobs import queries
from pitlake.jobs.star_schema import DIMENSIONS, FACT_TABLE
from pitlake.operators import costs, skew
from pitlake.sources.workspace import materialize
from pitlake.specs import load_spec_sql
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    sort_rows,
    large_table_session,
    measure_shuffle_bytes,
)


def test_orders_are_not_materialized_between_joins(at_scale, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path / "in", **generate_edge_case_tables())
    materialized_columns = []

    def materialize_spy(df):
        materialized_columns.extend(df.columns)
        return materialize(df)

    monkeypatch.setattr(costs, "materialize", materialize_spy)
    monkeypatch.setattr(queries, "new_folder", lambda _, layer: str(tmp_path / layer))
    orders = queries.orders_star_schema(at_scale, input_dir)
    assert_matches_sql(orders, load_spec_sql("orders_star_schema"), input_dir)
    assert "ordem_id" not in materialized_columns
    fact_df = at_scale.read.parquet(str(tmp_path / "star" / FACT_TABLE))
    assert fact_df.columns[0] == "ordem_id"
    assert fact_df.columns[-4:] == [dimension.key for dimension in DIMENSIONS]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_salt", [0, skew.ROWS_PER_SALT])
def test_lookup_join_shuffles_only_rows_with_rare_keys(
    spark, monkeypatch, how, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    session = large_table_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    key_exprs = {
        "a": "if(id < 900, id, nullif(id % 20, 3))",
        "b": "if(id % 25 = 0, id div 20, id % 7)",
    }
    column_exprs = (f"{expr} AS {key}" for key, expr in key_exprs.items())
    fact_df = materialize(
        session.range(20_000).selectExpr(*column_exprs, "sha2(string(id), 512) AS text")
    )
    actual = expected = fact_df
    for key in key_exprs:
        dim_df = materialize(
            session.range(1, 800).selectExpr(f"id AS {key}", f"-id AS of_{key}")
        )
        actual = skew.lookup_join(actual, dim_df, key, how, fact_df)
        expected = expected.join(dim_df, key, how)
    assert measure_shuffle_bytes(session, actual.collect) < 20_000 * 128 / 3
    assert actual.columns == expected.columns
    assert sort_rows(actual) == sort_rows(expected)
