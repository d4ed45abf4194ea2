"""Convert calendar months to sequential month numbers and labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, format_string, pmod

MONTH_COLUMNS = ("ano", "mes")


def month_number() -> Column:
    """Convert ``ano`` and ``mes`` to a sequential number that increases by 1 each month."""
    return col("ano") * 12 + col("mes") - 1


def date_to_month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def year_and_month(month_num: Column) -> list[Column]:
    """Convert a month number back to ``ano`` and ``mes`` columns."""
    return [
        floor(month_num / 12).cast("int").alias("ano"),
        (pmod(month_num, 12) + 1).alias("mes"),
    ]


def month_label() -> Column:
    """Format ``ano`` and ``mes`` as ``YYYY-MM``."""
    return format_string("%04d-%02d", "ano", "mes")
