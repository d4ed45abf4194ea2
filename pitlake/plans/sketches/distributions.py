"""Approximate quantiles and frequent items, computed in a single pass with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from pitlake.functions.status import is_completed

# The rank error of a quantile is at most the group size divided by this value.
_RANK_ACCURACY = 1_000
# Tracking this many items limits the count error to 0.03 percent of total usage.
_MAX_ITEMS_TRACKED = 10_000


def estimate_ticket_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order value and p90 duration per service and year."""
    ticket_quantiles = percentile_approx(
        "valor_total", [0.5, 0.9, 0.99], _RANK_ACCURACY
    )
    return (
        orders.where(is_completed())
        .groupBy("servico", "ano")
        .agg(
            count("*").alias("total_ordens"),
            ticket_quantiles[0].alias("ticket_p50"),
            ticket_quantiles[1].alias("ticket_p90"),
            ticket_quantiles[2].alias("ticket_p99"),
            percentile_approx("dias_servico", 0.9, _RANK_ACCURACY).alias("days_p90"),
        )
    )


def estimate_frequent_spares(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate which spares account for at least ``min_share`` of each year's usage.

    The threshold is 10 percent below ``min_share`` so that sketch error causes no false negatives.
    As a result, some spares just below ``min_share`` may be included.
    """
    threshold = 0.9 * min_share
    top_spares = call_function(
        "approx_top_k",
        col("peca_utilizada"),
        lit(math.ceil(1 / threshold)),
        lit(_MAX_ITEMS_TRACKED),
    )
    return (
        orders.dropna(subset="peca_utilizada")
        .groupBy("ano")
        .agg(count("*").alias("year_uses"), top_spares.alias("leaders"))
        .select("ano", inline("leaders").alias("peca_id", "total_uso"), "year_uses")
        .where(col("total_uso") >= col("year_uses") * threshold)
    )
