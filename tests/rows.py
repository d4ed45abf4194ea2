"""Builders for raw test rows, with valid defaults that tests can override."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import CLIENTES, ESTOQUE, ORDENS, PECAS, Entity
from pitlake.plans.cleaning.cleaners import Cleaner

FEED_START = datetime(2026, 1, 1)


def _row(
    entity: Entity, defaults: str, key: str | None, overrides: dict[str, str | None]
) -> tuple:
    values = dict(zip(entity.columns, [key, *defaults.split(",")], strict=True))
    assert overrides.keys() <= values.keys()
    return tuple((values | overrides).values())


def customer(key: str | None, **overrides: str | None) -> tuple:
    return _row(CLIENTES, "Ana,,,,Vila,QA,Make,Model,2015,,2021-01-01", key, overrides)


def spare(key: str | None, **overrides: str | None) -> tuple:
    return _row(PECAS, "Anel,Freio,F1,10,20,5", key, overrides)


def order(key: str | None, **overrides: str | None) -> tuple:
    overrides.setdefault("data_saida", overrides.get("data_entrada", "2024-01-12"))
    return _row(
        ORDENS, "C1,Bia,Freio,100,P1,0,2024-01-10,,Concluído,Pix", key, overrides
    )


def stock_movement(key: str | None, **overrides: str | None) -> tuple:
    return _row(ESTOQUE, "P1,Entrada,1,F1,2024-01-10,Bia", key, overrides)


def message(
    message_id: int, offset_hours: float, key: str | None, **overrides: str | None
) -> tuple:
    return (
        message_id,
        FEED_START + timedelta(hours=offset_hours),
        *order(key, **overrides),
    )


def raw(spark: SparkSession, entity: Entity, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, entity.raw_schema)


def clean(spark: SparkSession, cleaner: Cleaner, rows: list[tuple]) -> DataFrame:
    return cleaner.clean(raw(spark, cleaner.entity, rows))
