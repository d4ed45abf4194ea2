"""Tests for batch jobs on persistent storage: reruns, crash recovery and input validation."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitlake.entities import ORDENS
from pitlake.jobs import catalog
from pitlake.jobs.clean import clean_lake
from pitlake.jobs.landing import land_tables
from pitlake.jobs.order_book import OrdersTable, OrdersTableWithRevenue
from pitlake.jobs.refresh import refresh_lake
from pitlake.plans.cleaning.cleaners import ORDERS
from pitlake.sources import keyed_table
from pitlake.sources.raw import read_raw
from pitlake.sources.tables import MESSAGE_SCHEMA
from tests.awkward import write_tables
from tests.rows import clean, customer, message, stock_movement, order, spare
from tests.support import Stopped, files, sort_rows, collect_tuples

JANUARY, FEBRUARY, MARCH = (2024 * 12 + month for month in range(3))


def land(spark, lake_dir: Path, *orders: tuple) -> list[str]:
    other_tables = {
        "clientes": [customer("C1")],
        "pecas": [spare("P1")],
        "estoque": [stock_movement("M1")],
    }
    layer_dirs = [str(lake_dir / layer) for layer in ("raw", "processed", "results")]
    land_tables(
        spark,
        write_tables(lake_dir / "tables", ordens=list(orders), **other_tables),
        layer_dirs[0],
    )
    return layer_dirs


def test_refresh_after_crash_leaves_no_stale_data(spark, tmp_path):
    refresh_lake(spark, *land(spark, tmp_path, order("old", servico="Stale")))
    orders = [order("1"), order("1"), order("2"), order("3", valor_servico="0")]
    layer_dirs = land(spark, tmp_path, *orders)
    raw_files = files(tmp_path / "raw")

    def simulate_crash(layer, row_counts):
        raise Stopped

    with pytest.raises(Stopped):
        refresh_lake(spark, *layer_dirs, on_layer_done=simulate_crash)
    (tmp_path / "results" / "receita_por_servico" / "part-9.csv").write_text(
        "servico\nhalf a li"
    )
    rows_written = refresh_lake(spark, *layer_dirs)

    assert (
        len(rows_written) == 10
        and rows_written.pop("ordens") == 2
        and set(rows_written.values()) == {1}
    )
    result_df = catalog.run_sql(
        spark, *layer_dirs[1:], "SELECT * FROM receita_por_servico"
    )
    assert collect_tuples(result_df) == [("Freio", 2, 200.0, 100.0, 2.0)]
    assert files(tmp_path / "raw") == raw_files


@pytest.mark.parametrize(
    "header",
    [
        ORDENS.header.replace("mecanico,servico", "servico,mecanico"),
        f"{ORDENS.header},obs",
        "ordem_id",
    ],
)
def test_invalid_header_fails_and_preserves_previous_output(spark, tmp_path, header):
    raw_dir, processed_dir, _ = land(
        spark, tmp_path, order("1"), order("1"), order(None)
    )
    assert clean_lake(spark, raw_dir, processed_dir)["ordens"] == (3, 1)
    before = files(tmp_path / "processed" / "ordens")
    (tmp_path / "raw" / "ordens" / "extra.csv").write_text(f"{header}\n2,C1\n")
    with pytest.raises(Exception, match="CSV header"):
        clean_lake(spark, raw_dir, processed_dir)
    assert files(tmp_path / "processed" / "ordens") == before


def test_invalid_header_preserves_previous_output_with_aqe_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    raw_dir, processed_dir, _ = land(session, tmp_path, order("1"))
    assert clean_lake(session, raw_dir, processed_dir)["ordens"] == (1, 1)
    before = files(tmp_path / "processed" / "ordens")
    (tmp_path / "raw" / "ordens" / "extra.csv").write_text("ordem_id\n2\n")
    with pytest.raises(Exception, match="CSV header"):
        clean_lake(session, raw_dir, processed_dir)
    assert files(tmp_path / "processed" / "ordens") == before


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_all_orders_from_external_csv_with_quoted_newline(
    spark, tmp_path, line_end
):
    lines = [
        ORDENS.header,
        ",".join(order("1", servico='"Freio\nurgente"')),
        ",".join(order("2")),
    ]
    (tmp_path / "ordens").mkdir()
    (tmp_path / "ordens" / "export.csv").write_bytes(
        line_end.join([*lines, ""]).encode()
    )
    orders_df = ORDERS.clean(read_raw(spark, str(tmp_path), ORDENS))
    assert sort_rows(orders_df.select("ordem_id", "servico", "pagamento")) == [
        ("1", "Freio\nurgente", "Pix"),
        ("2", "Freio", "Pix"),
    ]


def test_refresh_rejects_overlapping_input_and_output_before_writing(spark, tmp_path):
    raw_dir, processed_dir, _ = land(spark, tmp_path, order("1"))
    with pytest.raises(ValueError, match="raw and results"):
        refresh_lake(spark, raw_dir, processed_dir, raw_dir)
    assert not Path(processed_dir).exists()


def test_landing_rejects_table_with_missing_columns(spark, tmp_path):
    tables_dir = write_tables(tmp_path / "tables")
    pq.write_table(pa.table({"peca_id": ["P1"]}), f"{tables_dir}/pecas.parquet")
    with pytest.raises(
        ValueError, match="pecas.parquet lacks the columns nome, categoria"
    ):
        land_tables(spark, tables_dir, str(tmp_path / "raw"))


def test_registered_tables_expose_refreshed_data_to_other_sessions(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shop LOCATION '{tmp_path}/database'")
    query = (
        "SELECT mes, ordem_id, receita_total "
        "FROM shop.ordens JOIN shop.receita_mensal USING (ano, mes)"
    )
    for month, by_month in enumerate([False, True, True], start=1):
        layer_dirs = land(spark, tmp_path, order("1", data_entrada=f"2024-{month}-05"))
        refresh_lake(spark, *layer_dirs, by_month=by_month)
        assert len(catalog.register_tables(spark, *layer_dirs[1:], "shop")) == 10
        assert collect_tuples(spark.newSession().sql(query)) == [(month, "1", 100.0)]


def test_registering_never_drops_a_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}/database'")
    spark.range(3).write.saveAsTable("taken.clientes")
    raw_dir, processed_dir, results_dir = land(spark, tmp_path, order("1"))
    clean_lake(spark, raw_dir, processed_dir)
    with pytest.raises(ValueError, match="taken.clientes is not an external table"):
        catalog.register_tables(spark, processed_dir, results_dir, "taken")
    assert spark.table("taken.clientes").count() == 3


@pytest.fixture
def book(spark, tmp_path) -> OrdersTableWithRevenue:
    table = OrdersTableWithRevenue(spark, str(tmp_path))
    table.load(
        clean(spark, ORDERS, [order("jan"), order("mar", data_entrada="2024-03-05")])
    )
    return table


def apply_messages(spark, table: OrdersTable, *messages: tuple) -> list[int]:
    return table.apply(spark.createDataFrame(list(messages), MESSAGE_SCHEMA))


def state(table: OrdersTableWithRevenue) -> tuple[list, list]:
    return (
        sort_rows(table.orders().select("ordem_id", "mes", "envio_id")),
        sort_rows(table.revenue().select("mes", "receita_total")),
    )


PARTITION_MOVE_MESSAGE = message(
    7, 10, "jan", data_entrada="2024-02-01", valor_servico="250"
)
EXPECTED_AFTER_MOVE = ([("jan", 2, 7), ("mar", 3, None)], [(2, 250.0), (3, 100.0)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, book):
    unaffected_dirs = [
        tmp_path / table / "ano=2024" / "mes=3"
        for table in ("ordens", "receita_mensal")
    ]
    before = list(map(files, unaffected_dirs))
    assert apply_messages(spark, book, PARTITION_MOVE_MESSAGE) == [JANUARY, FEBRUARY]
    assert state(book) == EXPECTED_AFTER_MOVE
    assert list(map(files, unaffected_dirs)) == before


def test_upsert_ignores_replayed_stale_and_invalid_messages(spark, book):
    apply_messages(spark, book, PARTITION_MOVE_MESSAGE)
    older = message(8, 9, "jan")
    lower_id = message(6, 10, "jan")
    invalid = message(9, 11, "jan", cliente_id="")
    assert (
        apply_messages(spark, book, PARTITION_MOVE_MESSAGE, invalid)
        == apply_messages(spark, book, older, lower_id)
        == []
    )
    assert state(book) == EXPECTED_AFTER_MOVE


def test_cancelled_order_is_removed_from_revenue(spark, book):
    cancellation = message(1, 0, "mar", data_entrada="2024-03-05", status="Cancelado")
    assert apply_messages(spark, book, cancellation) == [MARCH]
    assert state(book) == ([("jan", 1, None), ("mar", 3, 1)], [(1, 100.0)])


def test_upsert_rewrites_only_affected_file_within_partition(spark, tmp_path):
    table = OrdersTableWithRevenue(spark, str(tmp_path), rows_per_file=10)
    table.load(clean(spark, ORDERS, [order(f"{number:02}") for number in range(40)]))
    before = files(tmp_path / "ordens")
    apply_messages(spark, table, message(1, 0, "15", valor_servico="200"))
    after = files(tmp_path / "ordens")
    assert len(before) == 4 and after.keys() == before.keys()
    assert sum(after[path] != before[path] for path in before) == 1
    assert not files(tmp_path / "journal" / "rows")
    assert collect_tuples(table.revenue().select("total_ordens", "receita_total")) == [
        (40, 4100.0)
    ]


def test_inserts_fill_last_file_before_creating_another(spark, tmp_path):
    table = OrdersTable(spark, str(tmp_path), rows_per_file=3)
    table.load(clean(spark, ORDERS, [order("0")]))
    for batch, expected_files in enumerate([1, 1, 2]):
        apply_messages(
            spark,
            table,
            *(message(2 * batch + n, batch, str(batch + n)) for n in (0, 1)),
        )
        assert len(files(tmp_path / "ordens")) == expected_files
    assert sort_rows(table.orders().select("envio_id")) == [(0,), (2,), (4,), (5,)]


def test_upsert_recovers_from_crash_between_file_replacements(
    spark, tmp_path, book, monkeypatch
):
    original_replace_file = keyed_table.replace_file

    def replace_file_then_crash(*args):
        original_replace_file(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(keyed_table, "replace_file", replace_file_then_crash)
        apply_messages(spark, book, PARTITION_MOVE_MESSAGE)

    reopened_table = OrdersTableWithRevenue(spark, str(tmp_path))
    assert apply_messages(spark, reopened_table, PARTITION_MOVE_MESSAGE) == []
    assert state(reopened_table) == EXPECTED_AFTER_MOVE
