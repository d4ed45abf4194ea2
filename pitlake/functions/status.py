"""Order statuses and stock movement types used by the shops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, substring

# Values of ordens.status.
COMPLETED = "Concluído"
IN_PROGRESS = "Em andamento"
WAITING_FOR_PART = "Aguardando peça"
CANCELLED = "Cancelado"
_COMPLETED_PREFIX = "concl"

# Values of estoque.tipo.
STOCK_IN = "Entrada"
STOCK_OUT = "Saída"


def is_completed() -> Column:
    """Check for an exact match on the canonical completed status. Used by the batch reports."""
    return col("status") == COMPLETED


def has_completed_prefix() -> Column:
    """Check whether the status starts with "concl", ignoring case. Used by the dashboard."""
    return lower(substring("status", 1, len(_COMPLETED_PREFIX))) == _COMPLETED_PREFIX


def is_open() -> Column:
    """Check whether the order is in progress or waiting for a part."""
    return col("status").isin(IN_PROGRESS, WAITING_FOR_PART)
