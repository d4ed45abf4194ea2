"""Date range, mechanic and status filters that apply to every card."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pitlake.functions.months import month_number, date_to_month_number
from pitlake.operators.frames import explode_records

# Source column for each single-select filter.
_CHOICE_COLUMNS = {"mechanic": "mecanico", "status": "status"}


@dataclass(frozen=True)
class Filters:
    """Optional dashboard filters. The date range is inclusive and applies to ``data_entrada``."""

    since: date | None = None
    until: date | None = None
    mechanic: str | None = None
    status: str | None = None

    def condition(self) -> Column:
        """Return a predicate that matches orders passing all active filters.

        The date range is also applied to ``ano`` and ``mes`` to enable partition pruning by month.
        """
        order_date, predicates = col("data_entrada"), []
        if self.since is not None:
            predicates += [
                order_date >= self.since,
                month_number() >= date_to_month_number(self.since),
            ]
        if self.until is not None:
            predicates += [
                order_date <= self.until,
                month_number() <= date_to_month_number(self.until),
            ]
        if self.mechanic is not None:
            predicates.append(col("mecanico") == self.mechanic)
        if self.status is not None:
            predicates.append(col("status") == self.status)
        return reduce(operator.and_, predicates, lit(True))


NO_FILTERS = Filters()


def get_filter_choices(orders: DataFrame) -> DataFrame:
    """Return each mechanic and status filter value with its order count and date range."""
    choices = (
        {"filter": lit(name), "choice": col(column)}
        for name, column in _CHOICE_COLUMNS.items()
    )
    return (
        orders.select("data_entrada", explode_records(choices))
        .dropna(subset="choice")
        .groupBy("filter", "choice")
        .agg(
            count("*").alias("total_ordens"),
            F.min("data_entrada").alias("first_day"),
            F.max("data_entrada").alias("last_day"),
        )
    )
