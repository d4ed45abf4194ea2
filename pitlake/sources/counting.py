"""Count rows during a write to avoid recomputing the DataFrame."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

_log = logging.getLogger(__name__)


def write_and_count(
    df: DataFrame, folder: str, write_fn: Callable[[DataFrame, str], None]
) -> int:
    """Write ``df`` to ``folder`` using ``write_fn``, then log and return the row count."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")), folder)
    row_count = observation.get["rows"]
    _log.info("wrote %d rows to %s", row_count, folder)
    return row_count
