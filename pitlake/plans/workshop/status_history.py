"""Order status history and transitions, derived from order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, struct

from pitlake.operators.ordered import Lead, GroupSum, OrderedGroups, Lag, RunningSum
from pitlake.plans.cleaning.messages import (
    VERSION_COLUMNS,
    hours_between,
    clean_messages,
)


def build_status_history(messages: DataFrame) -> DataFrame:
    """Return one row per run of an order's consecutive messages with the same status."""
    return _find_status_runs(messages).select(
        "ordem_id",
        col("run_no").cast("int"),
        "status",
        col("enviado_em").alias("valid_from"),
        col("next.enviado_em").alias("valid_to"),
        (coalesce("next.place", col("sent") + 1) - col("place")).alias("messages"),
    )


def summarize_status_transitions(messages: DataFrame) -> DataFrame:
    """Count each status transition, with the mean and maximum hours spent in the source status."""
    hours_in_status = hours_between("enviado_em", "next.enviado_em")
    return (
        _find_status_runs(messages)
        .where(col("next").isNotNull())
        .groupBy(
            col("status").alias("from_status"), col("next.status").alias("to_status")
        )
        .agg(
            count("*").alias("changes"),
            avg(hours_in_status).alias("mean_hours"),
            F.max(hours_in_status).alias("max_hours"),
        )
    )


def _find_status_runs(messages: DataFrame) -> DataFrame:
    """Return the first message of each status run. A run ends at ``next``, the next run's start."""
    deduplicated = (
        clean_messages(messages)
        .select("ordem_id", *VERSION_COLUMNS, "status")
        .distinct()
    )
    one, status = lit(1), struct("status")
    return (
        OrderedGroups.of(deduplicated, ["ordem_id"], VERSION_COLUMNS)
        .measure(before=Lag(status), place=RunningSum(one), sent=GroupSum(one))
        .where(~col("before").eqNullSafe(status))
        .measure(
            run_no=RunningSum(one), next=Lead(struct("enviado_em", "place", "status"))
        )
        .rows
    )
