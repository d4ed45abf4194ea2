"""Tests for jobs that modify the lake in place or add outputs. All personal data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitlake.entities import CLIENTES, PECAS
from pitlake.jobs import compaction, expiry
from pitlake.jobs.landing import land_tables, load_deliveries
from pitlake.jobs.refresh import refresh_lake
from pitlake.jobs.star_schema import DIMENSIONS, FACT_TABLE, publish_star
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.plans.workshop.change_feed import build_change_feed
from pitlake.sources.raw import read_raw
from pitlake.sources.tables import FILE_SCHEMA, MESSAGE_SCHEMA
from tests.awkward import write_tables
from tests.rows import clean, customer, message, order
from tests.support import Stopped, files, sort_rows, collect_tuples


def read_data_files_as_text(directory: Path) -> str:
    """Return the contents of all data files under a directory as a single string."""
    return "".join(
        (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else data.decode()
        )
        for path, data in files(directory).items()
    )


def test_anonymization_resumes_after_failure_and_removes_expired_pii(
    spark, tmp_path, monkeypatch
):
    customers = [
        customer("gone", nome="Secret One", cpf="secret-1"),
        customer("gone", nome="Secret Two"),
        customer(None, nome="Secret Three", data_cadastro="2025-01-01"),
        customer("new", email="new@example.org", data_cadastro="2024-01-01"),
        *[customer("back", cpf="kept")] * 2,
    ]
    order_dates = {"gone": "2023-12-31", "back": "2024-01-01"}
    orders = [
        order(key, cliente_id=key, data_entrada=day) for key, day in order_dates.items()
    ]
    lake = tmp_path / "lake"
    layers = [str(lake / name) for name in ("raw", "processed", "results")]
    land_tables(
        spark,
        write_tables(tmp_path / "in", clientes=customers, ordens=orders),
        layers[0],
    )
    refresh_lake(spark, *layers)
    unrelated_files = {
        path: data for path, data in files(lake).items() if "clientes" not in str(path)
    }

    def truncate_raw_and_fail(df, raw_path, entity):
        df.limit(0).write.csv(f"{raw_path}/{entity.name}", "overwrite")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(expiry, "write_raw", truncate_raw_and_fail)
        expiry.anonymize_inactive_customers(spark, *layers, date(2024, 1, 1))
    assert expiry.anonymize_inactive_customers(spark, *layers, date(2024, 1, 1)) == 1

    assert sort_rows(
        read_raw(spark, layers[0], CLIENTES).select(*CLIENTES.columns[:3])
    ) == [
        (None, "ANONIMIZADO", None),
        *[("back", "Ana", "kept")] * 2,
        ("gone", "ANONIMIZADO", None),
        ("new", "Ana", None),
    ]
    assert "secret" not in read_data_files_as_text(lake).lower()
    assert "gone,1,100.0" in read_data_files_as_text(lake / "results")
    assert "kept" not in read_data_files_as_text(lake / "raw" / "_expiry")
    assert unrelated_files.items() <= files(lake).items()


def test_compaction_merges_small_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    table_path, target_bytes = str(tmp_path), 100_000
    df = spark.range(12_000).selectExpr("md5(string(id)) AS key", "2024 AS ano")
    for month, (num_rows, num_files) in enumerate(
        [(12_000, 30), (40, 8), (40, 1)], start=1
    ):
        month_df = (
            df.limit(num_rows).selectExpr("*", f"{month} AS mes").repartition(num_files)
        )
        month_df.write.parquet(table_path, "append", ["ano", "mes"])
    rows_before = sort_rows(spark.read.parquet(table_path))
    march_files = files(tmp_path / "ano=2024" / "mes=3")

    def truncate_february_and_fail(*_):
        df.limit(0).drop("ano").write.parquet(
            f"{table_path}/ano=2024/mes=2", "overwrite"
        )
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(compaction, "_in_even_files", truncate_february_and_fail)
        compaction.compact_months(spark, table_path, target_bytes)
    compaction.compact_months(spark, table_path, target_bytes)

    assert sort_rows(spark.read.parquet(table_path)) == rows_before
    stats = (
        compaction.get_file_size_stats(spark, table_path, target_bytes)
        .orderBy("mes")
        .collect()
    )
    assert [(month.files, month.small_files) for month in stats] == [
        (4, 0),
        (1, 1),
        (1, 1),
    ]
    assert stats[0].largest_bytes <= 2 * target_bytes
    compacted_files = files(tmp_path / "ano=2024")
    assert march_files.items() <= compacted_files.items()
    assert compaction.compact_months(spark, table_path, target_bytes) == 0
    assert files(tmp_path / "ano=2024") == compacted_files


def test_load_deliveries_detects_csv_layout_per_file(spark, tmp_path):
    reversed_header = ",".join(reversed(PECAS.columns))
    contents = {
        "pecas/semicolons.csv": f'{PECAS.header.replace(",", ";")}\nP1;"a;b";Freio, ABS;F;1;2;3',
        "pecas/reordered.csv": f"obs,{reversed_header}\r\nx,3,4,1,F,Freio,Anel,P2",
        "pecas/headless.csv": "P3,Cabo,Freio,F,1,3,3\n\nP4,Eixo,Freio,F,1,5",
        "pecas/again.csv": "P3,Cabo,Freio,F,1,3,3",
        "pecas/twice.csv": f"{PECAS.header},nome\nP5,Anel,Freio,F,1,2,3,Anel",
        "pecas/short.csv": "P6,Anel,Freio,F,1,2",
        "notas/other.csv": "P7,Anel,Freio,F,1,2,3",
        "pecas/void.csv": None,
    }
    file_rows = [
        (path, datetime(2025, 1, 1 + i), contents[path])
        for i, path in enumerate(contents)
    ]
    row_counts = load_deliveries(
        spark.createDataFrame(file_rows, FILE_SCHEMA), str(tmp_path)
    )
    assert row_counts == {
        "clientes": 0,
        "pecas": 4,
        "ordens": 0,
        "estoque": 0,
        "set_aside": 4,
    }
    spares_df = spark.read.parquet(str(tmp_path / "pecas"))
    assert sort_rows(spares_df.select("peca_id", "nome", "margem_pct", "caminho")) == [
        ("P1", "a;b", 100.0, "pecas/semicolons.csv"),
        ("P2", "Anel", 300.0, "pecas/reordered.csv"),
        ("P3", "Cabo", 200.0, "pecas/headless.csv"),
        ("P4", "Eixo", 400.0, "pecas/headless.csv"),
    ]


def test_star_schema_joins_preserve_all_orders_and_exclude_customer_pii(
    spark, processed, tmp_path
):
    row_counts = publish_star(spark, processed("sf0.001"), str(tmp_path))
    joined_df = spark.read.parquet(str(tmp_path / FACT_TABLE))
    for dimension in DIMENSIONS:
        dim_df = spark.read.parquet(str(tmp_path / dimension.table))
        surrogate_keys = sorted(
            key for (key,) in collect_tuples(dim_df.select(dimension.key))
        )
        assert surrogate_keys == list(range(row_counts[dimension.table]))
        joined_df = joined_df.join(dim_df, dimension.key)
    orders_df = spark.read.parquet(f"{processed('sf0.001')}/ordens")
    assert joined_df.count() == row_counts[FACT_TABLE] == orders_df.count()
    pii_columns = {"nome", "cpf", "telefone", "email", "placa"}
    assert not pii_columns & set(
        spark.read.parquet(str(tmp_path / "dim_customer")).columns
    )


def test_change_feed_orders_by_send_time_and_skips_duplicates(spark):
    messages = [
        message(1, 5, "1", status="Cancelado", mecanico=None, valor_servico="130.5"),
        message(2, 1, "1", valor_servico="100.00", status=" Concluído"),
        *[message(3, 2, "1", valor_servico="130.5")] * 2,
        message(4, 3, "1", valor_servico="-1"),
        message(5, 0, "2"),
    ]
    orders_df = clean(spark, ORDERS, [order("1"), order("silent")])
    changes_df = build_change_feed(
        orders_df, spark.createDataFrame(messages, MESSAGE_SCHEMA)
    )
    columns = ["change_type", "changed_columns", "was_concluded", "revenue_change"]
    assert sort_rows(changes_df.select("envio_id", *columns, "before.valor_total")) == [
        (1, "update", "mecanico,status", True, -130.5, 130.5),
        (3, "update", "valor_servico", True, 30.5, 100.0),
        (5, "insert", None, False, 100.0, None),
    ]
