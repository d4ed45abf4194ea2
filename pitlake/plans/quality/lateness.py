"""Lateness metrics for shop messages that arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pitlake.operators.ordered import OrderedGroups, RunningMax
from pitlake.plans.cleaning.messages import VERSION_COLUMNS, hours_between

# Maps each output column to the delay, in hours, that a message must exceed to be counted.
_DELAY_THRESHOLD_HOURS = {"over_an_hour": 1, "over_a_day": 24, "over_a_week": 168}


def compute_daily_lateness(messages: DataFrame) -> DataFrame:
    """Return late message counts and the maximum delay for each send date.

    Message IDs are assigned in order of first arrival. A message's delay is how far its send time
    lags the latest send time seen so far.
    """
    arrivals = OrderedGroups.of(
        messages.select(*VERSION_COLUMNS).distinct(), [], ["envio_id"]
    )
    delay = hours_between("enviado_em", "newest")
    return (
        arrivals.measure(newest=RunningMax(col("enviado_em")))
        .rows.groupBy(col("enviado_em").cast("date").alias("sent_on"))
        .agg(
            count("*").alias("messages"),
            *(
                count_if(delay > hours).alias(name)
                for name, hours in _DELAY_THRESHOLD_HOURS.items()
            ),
            F.max(delay).alias("max_hours"),
        )
    )
