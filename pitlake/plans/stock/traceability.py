"""Join orders to stock movements by spare part and date, since movements have no order ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitlake.functions.status import STOCK_IN, is_completed
from pitlake.operators.dedup import max_row_per_key
from pitlake.operators.skew import asof_join
from pitlake.plans.stock.balances import issues

_SPARE_KEY = "peca_utilizada"


def find_orders_without_issue(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Find completed orders whose spare part was not issued from check-in through check-out."""
    completed_orders = (
        orders.where(is_completed())
        .dropna(subset=_SPARE_KEY)
        .select(
            "ordem_id",
            _SPARE_KEY,
            "mecanico",
            "data_entrada",
            "data_saida",
            "valor_peca",
        )
    )
    issue_dates = (
        issues(movements)
        .select("peca_id", "data")
        .distinct()
        .toDF(_SPARE_KEY, "issued_on")
    )
    return (
        asof_join(
            completed_orders,
            issue_dates,
            [_SPARE_KEY],
            "data_entrada",
            "issued_on",
            "forward",
        )
        .where(col("issued_on").isNull() | (col("issued_on") > col("data_saida")))
        .drop("issued_on")
    )


def trace_suppliers(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Match each order's spare part to its latest delivery on or before the check-in date."""
    orders_with_spare = orders.dropna(subset=_SPARE_KEY).select(
        "ordem_id", _SPARE_KEY, "data_entrada"
    )
    deliveries = (
        movements.where(col("tipo") == STOCK_IN)
        .dropna(subset="data")
        .withColumnsRenamed({"peca_id": _SPARE_KEY, "data": "received_on"})
        .select(_SPARE_KEY, "received_on", "mov_id", "fornecedor")
    )
    latest_per_day = max_row_per_key(deliveries, [_SPARE_KEY, "received_on"])
    matched = asof_join(
        orders_with_spare,
        latest_per_day,
        [_SPARE_KEY],
        "data_entrada",
        "received_on",
        "backward",
    )
    return matched.select("ordem_id", _SPARE_KEY, "mov_id", "fornecedor", "received_on")
