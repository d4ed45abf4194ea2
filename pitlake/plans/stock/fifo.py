"""Match stock issues to receipts in FIFO (first in, first out) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    zeroifnull,
)

from pitlake.operators.costs import materialize_if_expensive
from pitlake.operators.ordered import OrderedGroups, RunningSum
from pitlake.operators.series import latest
from pitlake.operators.skew import asof_join
from pitlake.plans.stock.balances import issues

_MAX_UNIT_POSITION = 2**63 - 1


def compute_fifo_aging(movements: DataFrame) -> DataFrame:
    """Compute the remaining units, depletion date and days in stock for each receipt.

    Received and issued units are accumulated per spare part. A receipt is depleted on the first
    day that cumulative issues reach the cumulative quantity received, including that receipt.
    """
    receipt_cols = ["mov_id", "peca_id", "data", "quantidade"]
    dated_movements = materialize_if_expensive(
        movements.dropna(subset="data").select(*receipt_cols, "quantidade_signed")
    )
    receipts = dated_movements.where(col("quantidade_signed") > 0).select(*receipt_cols)
    cumulative_receipts = OrderedGroups.of(
        receipts, ["peca_id"], ["data", "mov_id"]
    ).measure(last_unit=RunningSum(col("quantidade")))
    matched = asof_join(
        cumulative_receipts.rows,
        _compute_cumulative_issues(dated_movements),
        ["peca_id"],
        "last_unit",
        "reaches",
        "forward",
    )
    unissued_units = col("last_unit") - zeroifnull("issued")
    aging_end_date = coalesce("used_up_on", latest(dated_movements, "data"))
    return matched.select(
        *receipt_cols,
        least(greatest(unissued_units, lit(0)), "quantidade").alias("units_left"),
        "used_up_on",
        datediff(aging_end_date, "data").alias("shelf_days"),
    )


def _compute_cumulative_issues(movements: DataFrame) -> DataFrame:
    """Return daily cumulative issues per part, plus an undated sentinel for undepleted receipts."""
    daily_issues = (
        issues(movements)
        .groupBy("peca_id", col("data").alias("used_up_on"))
        .agg(F.sum("quantidade").alias("issued"))
    )
    running_total = F.sum("issued").over(
        Window.partitionBy("peca_id").orderBy("used_up_on")
    )
    sentinel_rows = daily_issues.groupBy("peca_id").agg(
        F.sum("issued").alias("issued"), lit(_MAX_UNIT_POSITION).alias("reaches")
    )
    cumulative = daily_issues.withColumns(
        {"issued": running_total, "reaches": running_total}
    )
    return cumulative.unionByName(sentinel_rows, allowMissingColumns=True)
