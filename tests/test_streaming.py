"""Tests for streaming tables with late-arriving data and recovery from mid-batch failures."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pitlake.entities import ESTOQUE, ORDENS
from pitlake.plans.cleaning.cleaners import CUSTOMERS, ORDERS
from pitlake.sources.keyed_table import KeyedTable
from pitlake.sources.tables import FILE_SCHEMA, MESSAGE_SCHEMA
from pitlake.streaming.feeds import read_feed, replay_as_stream, start_foreach_batch
from pitlake.streaming.file_ingest import LiveOrders
from pitlake.streaming.hourly_activity import LiveHourlyActivity
from pitlake.streaming.order_totals import LiveKpis, LiveRevenueByState
from pitlake.streaming.snapshots import SnapshotStore
from pitlake.streaming.stalled_orders import LiveStalledOrders
from pitlake.streaming.stock_balance import LiveStockBalance
from tests.rows import FEED_START, clean, customer, message, stock_movement, order, raw
from tests.support import Stopped, sort_rows


@pytest.fixture
def follow(spark, tmp_path):
    """Return a factory for functions that feed rows to a streaming table and return its contents.

    Each delivery is processed twice, each time by a new query. The first query fails after all
    its writes but before Spark commits the batch, so the second one replays it.
    """
    feed_path = str(tmp_path / "feed")
    table_path = str(tmp_path / "table")

    def make_deliver(table_cls, schema, *table_args):
        class FailingTable(table_cls):
            def apply(self, batch, batch_id):
                super().apply(batch, batch_id)
                raise Stopped

        def deliver(*rows: tuple) -> list[tuple]:
            spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(
                feed_path, "append"
            )
            stream_df = read_feed(spark, feed_path, schema, files_per_batch=1)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                FailingTable(spark, table_path, *table_args).catch_up(stream_df)
            return sort_rows(
                table_cls(spark, table_path, *table_args).catch_up(stream_df)
            )

        return deliver

    return make_deliver


def test_correction_reassigns_order_between_mechanics(spark, follow):
    orders_df = clean(
        spark, ORDERS, [order("1"), order("2", mecanico="Ana", status="Em andamento")]
    )
    deliver = follow(LiveKpis, MESSAGE_SCHEMA, orders_df)
    expected = [
        ("mechanic", None, 1, 1, 100.0, 50.01, 50.01),
        ("mechanic", "Bia", 1, 1, 100.0, 100.0, 100.0),
        ("total", None, 2, 2, 100.0, 150.01, 75.01),
    ]
    assert deliver(message(1, 5, "2", mecanico=None, valor_servico="50.01")) == expected
    assert deliver(message(2, 4, "2", status="Cancelado")) == expected


def test_correcting_extreme_amount_preserves_precision_of_totals(spark, follow):
    orders_df = clean(spark, ORDERS, [order("1"), order("2", valor_servico="1e25")])
    deliver = follow(LiveKpis, MESSAGE_SCHEMA, orders_df)
    _, total = deliver(message(1, 0, "2", valor_servico="1.25"))
    assert total == ("total", None, 2, 2, 100.0, 101.25, 50.63)


def test_customer_correction_retracts_revenue_from_previous_state(spark, follow):
    deliver = follow(
        LiveRevenueByState, MESSAGE_SCHEMA, clean(spark, CUSTOMERS, [customer("C1")])
    )
    assert deliver(message(1, 0, "1")) == [(date(2024, 1, 10), "QA", 1, 100.0)]
    assert deliver(message(2, 1, "1", cliente_id="C9")) == [
        (date(2024, 1, 10), None, 1, 100.0)
    ]


def test_late_duplicate_only_increments_delivery_count(follow):
    deliver = follow(LiveHourlyActivity, MESSAGE_SCHEMA)
    later_row = (FEED_START + timedelta(hours=900), 1, 1, 1, 0)
    assert deliver(message(1, 0.5, "1"), message(2, 900, None)) == [
        (FEED_START, 1, 1, 0, 1),
        later_row,
    ]
    assert deliver(message(1, 0.5, "1")) == [(FEED_START, 2, 1, 0, 1), later_row]


def test_event_time_triggers_stall_alert_and_late_message_retracts_it(follow):
    deliver = follow(LiveStalledOrders, MESSAGE_SCHEMA)
    assert (
        deliver(message(1, 0, "1", status="Em andamento"), message(2, 72, "other"))
        == []
    )
    assert deliver(message(3, 73, None)) == [(1, "1", "Em andamento", FEED_START, None)]
    assert deliver(message(4, 2, "1")) == []


def test_lower_sorting_duplicate_replaces_movement_and_its_date(follow):
    deliver = follow(LiveStockBalance, ESTOQUE.raw_schema)
    outbound = stock_movement("2", tipo="Saída", quantidade="3", data="2024-05-01")
    assert deliver(stock_movement("1"), outbound) == [
        ("P1", 2, 1, 3, -2, date(2024, 5, 1))
    ]
    assert deliver(
        stock_movement("1"), stock_movement("2", peca_id="P0", data=None)
    ) == [
        ("P0", 1, 1, 0, 1, None),
        ("P1", 1, 1, 0, 1, date(2024, 1, 10)),
    ]


def test_lower_sorting_duplicate_in_later_file_replaces_or_deletes_order(follow):
    def make_file_row(name: str, *orders: tuple) -> tuple:
        return (
            f"ordens/{name}.csv",
            FEED_START,
            "\n".join([ORDENS.header, *map(",".join, orders)]),
        )

    deliver = follow(LiveOrders, FILE_SCHEMA)
    assert [row[0] for row in deliver(make_file_row("a", order("1"), order("2")))] == [
        "1",
        "2",
    ]
    later_file = make_file_row(
        "b", order("1", data_entrada="2023-06-01"), order("2", valor_servico="-1")
    )
    assert [(row[0], *row[-2:]) for row in deliver(later_file)] == [("1", 2023, 6)]


def test_message_ids_are_stored_once_in_rocksdb_regardless_of_session_config(
    spark, tmp_path, follow
):
    deliver = follow(LiveHourlyActivity, MESSAGE_SCHEMA)
    deliver(*[message(message_id, 0.5, "1") for message_id in (1, 2, 3)] * 4)
    checkpoint = tmp_path / "table" / "checkpoint"
    assert "RocksDBStateStoreProvider" in (checkpoint / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert [operator.name for operator in (checkpoint / "state").iterdir()] == ["0"]
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert sort_rows(state_df.select("key.message.envio_id")) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_failed_commit_preserves_previous_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.commit(spark.range(1), batch_id=0)
    with pytest.raises(Exception, match="crash"):
        snapshots.commit(
            spark.range(1).selectExpr("int(raise_error('crash')) AS id"), batch_id=1
        )
    assert sort_rows(snapshots.latest()) == [(0,)]
    for value in (7, 8):
        snapshots.commit(spark.range(value, value + 1), batch_id=1)
    assert sort_rows(snapshots.latest()) == [(7,)]


def test_retry_after_partial_commit_does_not_double_count(spark, tmp_path, monkeypatch):
    table = LiveStockBalance(spark, str(tmp_path))
    batch_df = raw(spark, ESTOQUE, [stock_movement("1")])
    table.initialize(batch_df.limit(0))
    original_commit = KeyedTable.commit

    def fail_on_copies_commit(self, changes):
        if self.folder.endswith("copies"):
            raise Stopped
        original_commit(self, changes)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "commit", fail_on_copies_commit)
        table.apply(batch_df, 0)
    table.apply(batch_df, 0)
    assert sort_rows(table.read()) == [("P1", 1, 1, 0, 1, date(2024, 1, 10))]


def test_replay_emits_each_row_exactly_once_across_batches(spark, tmp_path):
    batches = []
    stream_df = replay_as_stream(spark.range(100, numPartitions=2), batches=3)
    query = start_foreach_batch(
        stream_df, lambda df, _: batches.append(df.collect()), str(tmp_path)
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))
