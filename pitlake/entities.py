"""The four entities that the shops export, with their raw and processed schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_WHOLE = IntegerType()
_AMOUNT = DoubleType()
_DAY = DateType()


@dataclass(frozen=True, eq=False)
class Entity:
    """A table defined by its CSV header. Raw columns are strings, and the first is the primary key.

    ``processed_types`` gives the types of the columns that cleaning casts or adds.
    """

    name: str
    header: str
    processed_types: Mapping[str, DataType]

    @property
    def columns(self) -> list[str]:
        return self.header.split(",")

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def has_months(self) -> bool:
        """Whether the processed schema has the ``ano`` and ``mes`` partition columns."""
        return "mes" in self.processed_types

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(name, _TEXT) for name in self.columns])

    @property
    def processed_schema(self) -> StructType:
        types = {**dict.fromkeys(self.columns, _TEXT), **self.processed_types}
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )


# CSV headers of the exports: customers, parts, service orders and stock movements.
CLIENTES = Entity(
    "clientes",
    "cliente_id,nome,cpf,telefone,email,cidade,estado,"
    "marca_veiculo,modelo_veiculo,ano_veiculo,placa,data_cadastro",
    {"ano_veiculo": _WHOLE, "data_cadastro": _DAY},
)
PECAS = Entity(
    "pecas",
    "peca_id,nome,categoria,fornecedor,preco_custo,preco_venda,estoque_atual",
    {
        "preco_custo": _AMOUNT,
        "preco_venda": _AMOUNT,
        "estoque_atual": _WHOLE,
        "margem_pct": _AMOUNT,
    },
)
ORDENS = Entity(
    "ordens",
    "ordem_id,cliente_id,mecanico,servico,valor_servico,peca_utilizada,valor_peca,"
    "data_entrada,data_saida,status,pagamento",
    {
        "valor_servico": _AMOUNT,
        "valor_peca": _AMOUNT,
        "data_entrada": _DAY,
        "data_saida": _DAY,
        "valor_total": _AMOUNT,
        "dias_servico": _WHOLE,
        "ano": _WHOLE,
        "mes": _WHOLE,
    },
)
ESTOQUE = Entity(
    "estoque",
    "mov_id,peca_id,tipo,quantidade,fornecedor,data,responsavel",
    {
        "quantidade": _WHOLE,
        "data": _DAY,
        "quantidade_signed": _WHOLE,
        "ano": _WHOLE,
        "mes": _WHOLE,
    },
)

# Customer PII columns other than the name.
CONTACT_COLUMNS = ("cpf", "telefone", "email", "placa")

ENTITIES = (CLIENTES, PECAS, ORDENS, ESTOQUE)
