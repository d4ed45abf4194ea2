"""Publish an orders fact table and four dimensions, without customer names or contact details."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pitlake.entities import CLIENTES, CONTACT_COLUMNS, ORDENS, PECAS, Entity
from pitlake.operators.ordered import OrderedGroups, RunningSum
from pitlake.operators.skew import lookup_join
from pitlake.parallel import run_in_parallel
from pitlake.sources.counting import write_and_count
from pitlake.sources.locations import child, require_disjoint_paths
from pitlake.sources.parquet import overwrite
from pitlake.sources.processed import read_processed

FACT_TABLE = "fact_orders"


class Dimension(NamedTuple):
    """A dimension on the orders' ``column``, with an optional entity supplying its attributes."""

    name: str
    column: str
    register: Entity | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def value(self) -> str:
        return self.register.key if self.register else self.column


CUSTOMER_DIM = Dimension("customer", "cliente_id", CLIENTES)
PART_DIM = Dimension("spare", "peca_utilizada", PECAS)
DIMENSIONS = (
    CUSTOMER_DIM,
    PART_DIM,
    Dimension("mechanic", "mecanico"),
    Dimension("service", "servico"),
)


def publish_star(
    spark: SparkSession, processed_path: str, target_path: str
) -> dict[str, int]:
    """Overwrite the five Parquet tables under ``target_path`` and return their row counts.

    Surrogate keys start at 1 and follow the code point order of the natural keys; 0 is reserved for
    null. Values missing from the master data also get a dimension row, so inner joins to all four
    dimensions return every order exactly once.
    """
    require_disjoint_paths(spark, processed=processed_path, target=target_path)

    def write_dimension(dimension: Dimension) -> int:
        dim_df = _build_dimension(spark, processed_path, dimension)
        return write_and_count(dim_df, child(target_path, dimension.table), overwrite)

    row_counts = run_in_parallel(
        spark, write_dimension, {dimension.table: dimension for dimension in DIMENSIONS}
    )
    fact_df = orders = read_processed(spark, processed_path, ORDENS)
    # Join small dimensions first, so shuffles for larger ones move surrogate keys, not strings.
    for dimension in sorted(
        DIMENSIONS, key=lambda dimension: row_counts[dimension.table]
    ):
        dim_df = spark.read.parquet(child(target_path, dimension.table))
        lookup_df = dim_df.select(
            col(dimension.value).alias(dimension.column), dimension.key
        )
        fact_df = lookup_join(fact_df, lookup_df, dimension.column, "left", orders)
        fact_df = fact_df.drop(dimension.column).fillna(0, dimension.key)
    surrogate_keys = [dimension.key for dimension in DIMENSIONS]
    fact_df = fact_df.select(*fact_df.drop(*surrogate_keys).columns, *surrogate_keys)
    return row_counts | {
        FACT_TABLE: write_and_count(fact_df, child(target_path, FACT_TABLE), overwrite)
    }


def _build_dimension(
    spark: SparkSession, processed_path: str, dimension: Dimension
) -> DataFrame:
    natural_keys = (
        read_processed(spark, processed_path, ORDENS)
        .select(dimension.column)
        .toDF(dimension.value)
    )
    members = natural_keys.dropna().distinct()
    if dimension.register:
        pii_columns = (
            ("nome", *CONTACT_COLUMNS) if dimension.register is CLIENTES else ()
        )
        master_df = read_processed(spark, processed_path, dimension.register).drop(
            *pii_columns
        )
        members = members.join(master_df, dimension.value, "full")
    ordered_members = OrderedGroups.of(members, [], [dimension.value])
    keyed_members = ordered_members.measure(**{dimension.key: RunningSum(lit(1))}).rows
    unknown_member = spark.range(1, numPartitions=1).toDF(dimension.key)
    return unknown_member.unionByName(keyed_members, allowMissingColumns=True)
