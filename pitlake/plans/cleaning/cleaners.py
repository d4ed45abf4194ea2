"""Cleaning rules for the four entities.

Each entity's rules are declared once and shared by the batch job, streams and quality reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    initcap,
    month,
    trim,
    upper,
    when,
    year,
    zeroifnull,
)

from pitlake.entities import CLIENTES, ESTOQUE, ORDENS, PECAS, Entity
from pitlake.functions import money, parsing
from pitlake.functions.status import STOCK_OUT
from pitlake.operators.dedup import deduplicate_by_key
from pitlake.operators.frames import with_columns_once


@dataclass(frozen=True)
class Cleaner:
    """Deduplication, parsing and validation for one entity.

    ``parsers`` convert raw columns to their target types. ``rules`` maps each rejection reason, in
    evaluation order, to a SQL predicate that a parsed row must satisfy; a null result fails.
    ``finish`` returns the normalized and derived columns to apply to valid rows.
    """

    entity: Entity
    parsers: Mapping[str, Callable[[Column], Column]]
    rules: Mapping[str, str]
    finish: Callable[[], dict[str, Column]]

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate, then validate. A key is dropped if its selected row is invalid."""
        return self.valid_rows(self.deduplicate(raw_df))

    def blanks_as_null(self, raw_df: DataFrame) -> DataFrame:
        """Replace empty strings with null, since CSV cannot distinguish the two."""
        return raw_df.withColumns(self._without_blanks)

    def keyed_rows(self, raw_df: DataFrame) -> DataFrame:
        """Drop rows with a missing key and replace empty strings with null."""
        return self.blanks_as_null(raw_df.where(col(self.entity.key) != ""))

    def deduplicate(self, raw_df: DataFrame) -> DataFrame:
        """Keep the raw row that sorts first per key, since exports have no version information."""
        keyed_df = self.keyed_rows(raw_df.selectExpr(self.entity.columns))
        return deduplicate_by_key(keyed_df, self.entity.key)

    def tally(self, raw_df: DataFrame) -> DataFrame:
        """Like ``deduplicate``, but add a ``copies`` count and one extra row for missing keys."""
        normalized_df = self.blanks_as_null(raw_df.selectExpr(self.entity.columns))
        return deduplicate_by_key(normalized_df, self.entity.key, counted=True)

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse numeric and date columns; unparseable values become null."""
        return with_columns_once(df, self._parsed)

    def broken_rule(self) -> Column:
        """Return the first rule that a parsed row violates, or null if the row is valid."""
        return coalesce(
            *(
                when(~expr(rule).eqNullSafe(True), reason)
                for reason, rule in self.rules.items()
            )
        )

    def valid_rows(self, keyed_df: DataFrame) -> DataFrame:
        """Parse, validate and normalize each row independently; extra columns pass through."""
        predicate = " AND ".join(f"({rule})" for rule in self.rules.values())
        return self.typed(keyed_df).where(predicate).withColumns(self._finished)

    # Cache these expressions: every report uses them, and building them takes many JVM calls.
    @cached_property
    def _without_blanks(self) -> dict[str, Column]:
        return {name: parsing.empty_as_null(col(name)) for name in self.entity.columns}

    @cached_property
    def _parsed(self) -> dict[str, Column]:
        return {name: parse(col(name)) for name, parse in self.parsers.items()}

    @cached_property
    def _finished(self) -> dict[str, Column]:
        return self.finish()


def _trim_columns(*names: str) -> dict[str, Column]:
    return {name: trim(name) for name in names}


def _extract_year_month(date_col: str) -> dict[str, Column]:
    return {"ano": year(date_col), "mes": month(date_col)}


def _derive_customer_columns() -> dict[str, Column]:
    case_funcs = {"nome": upper, "cidade": initcap, "estado": upper}
    return {name: case_func(trim(name)) for name, case_func in case_funcs.items()}


def _derive_spare_columns() -> dict[str, Column]:
    margin = money.margin_percent(col("preco_custo"), col("preco_venda"))
    return {**_trim_columns("nome", "categoria"), "margem_pct": margin}


def _derive_order_columns() -> dict[str, Column]:
    return {
        **_trim_columns("servico", "status", "pagamento"),
        "valor_total": money.rounded_sum(
            col("valor_servico"), zeroifnull("valor_peca")
        ),
        "dias_servico": datediff("data_saida", "data_entrada"),
        **_extract_year_month("data_entrada"),
    }


def _derive_movement_columns() -> dict[str, Column]:
    sign = when(trim("tipo") == STOCK_OUT, -1).otherwise(1)
    return {
        **_trim_columns("tipo"),
        "quantidade_signed": sign * col("quantidade"),
        **_extract_year_month("data"),
    }


CUSTOMERS = Cleaner(
    CLIENTES,
    parsers={"ano_veiculo": parsing.whole, "data_cadastro": parsing.date},
    rules={
        "null_name": "nome IS NOT NULL",
        "bad_year": "ano_veiculo BETWEEN 1990 AND 2025",
    },
    finish=_derive_customer_columns,
)
SPARES = Cleaner(
    PECAS,
    parsers={
        "preco_custo": parsing.number,
        "preco_venda": parsing.number,
        "estoque_atual": parsing.whole,
    },
    rules={
        "bad_cost": "preco_custo > 0",
        "bad_price": "preco_venda > 0",
        "price_below_cost": "preco_venda >= preco_custo",
    },
    finish=_derive_spare_columns,
)
ORDERS = Cleaner(
    ORDENS,
    parsers={
        "valor_servico": parsing.number,
        "valor_peca": parsing.number,
        "data_entrada": parsing.date,
        "data_saida": parsing.date,
    },
    rules={
        "null_customer": "cliente_id IS NOT NULL",
        "bad_value": "valor_servico > 0",
        "bad_dates": "data_saida >= data_entrada",
    },
    finish=_derive_order_columns,
)
MOVEMENTS = Cleaner(
    ESTOQUE,
    parsers={"quantidade": parsing.whole, "data": parsing.date},
    rules={"null_spare": "peca_id IS NOT NULL", "bad_quantity": "quantidade > 0"},
    finish=_derive_movement_columns,
)

CLEANERS = (CUSTOMERS, SPARES, ORDERS, MOVEMENTS)
