"""Backfill each live table by replaying a folder of raw tables in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import ESTOQUE
from pitlake.plans.cleaning import cleaned
from pitlake.sources.tables import read_entity, read_files, read_messages
from pitlake.sources.workspace import materialize, new_folder
from pitlake.streaming.feeds import replay_as_stream
from pitlake.streaming.file_ingest import LiveOrders
from pitlake.streaming.hourly_activity import LiveHourlyActivity
from pitlake.streaming.order_totals import LiveKpis, LiveRevenueByState
from pitlake.streaming.stalled_orders import LiveStalledOrders
from pitlake.streaming.stock_balance import LiveStockBalance


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all delivered files as a stream and return the processed orders."""
    table = LiveOrders(spark, new_folder(spark, "ingest"))
    return table.catch_up(replay_as_stream(read_files(spark, folder)))


def stream_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs, overall and per mechanic, after applying all messages."""
    table = LiveKpis(spark, new_folder(spark, "kpis"), cleaned.orders(spark, folder))
    return table.catch_up(replay_as_stream(read_messages(spark, folder)))


def stream_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed-order revenue from the message feed, by entry date and customer state."""
    customers = materialize(
        cleaned.customers(spark, folder).select("cliente_id", "estado")
    )
    table = LiveRevenueByState(spark, new_folder(spark, "revenue"), customers)
    return table.catch_up(replay_as_stream(read_messages(spark, folder)))


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of the feed's deliveries, messages, invalid messages and completions."""
    table = LiveHourlyActivity(spark, new_folder(spark, "activity"))
    return table.catch_up(replay_as_stream(read_messages(spark, folder)))


def stream_stalled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return unretracted alerts for orders left open with no messages for over three days."""
    table = LiveStalledOrders(spark, new_folder(spark, "alerts"))
    return table.catch_up(replay_as_stream(read_messages(spark, folder)))


def stream_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all raw movements as a stream and return each part's stock balance."""
    table = LiveStockBalance(spark, new_folder(spark, "balances"))
    return table.catch_up(replay_as_stream(read_entity(spark, folder, ESTOQUE)))
