"""Anonymize long-inactive customers in every layer, leaving all metrics unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from pitlake.entities import CLIENTES, CONTACT_COLUMNS, ORDENS
from pitlake.functions import parsing
from pitlake.jobs.publish import plan_results
from pitlake.operators.frames import union_all
from pitlake.operators.skew import skew_aware_join
from pitlake.plans.cleaning.cleaners import CUSTOMERS
from pitlake.sources.journal import Journal
from pitlake.sources.locations import child, require_disjoint_paths
from pitlake.sources.parquet import overwrite, read_parquet
from pitlake.sources.processed import read_processed, write_processed
from pitlake.sources.raw import read_raw, write_raw
from pitlake.sources.results import write_report
from pitlake.sources.workspace import materialize, release

ANONYMIZED_NAME = "ANONIMIZADO"
# The only result table that contains customer names.
CUSTOMER_RANKING_TABLE = "clientes_recorrentes"


def anonymize_inactive_customers(
    spark: SparkSession, raw: str, processed: str, results: str, cutoff: date
) -> int:
    """Anonymize customers with no registration or order on or after ``cutoff``; return the count.

    The raw customers table is rewritten and the other two layers are rebuilt from it, as in a
    refresh, so a later refresh cannot restore the PII. Rows with a null key cannot be verified as
    active and are also anonymized. The new rows are staged in ``<raw>/_expiry`` until all layers
    are updated. If interrupted, rerun this job before landing more customers.
    """
    require_disjoint_paths(spark, raw=raw, processed=processed, results=results)

    def publish() -> None:
        staged_df = read_parquet(spark, CLIENTES.raw_schema, journal.rows)
        write_raw(staged_df, raw, CLIENTES)
        write_processed(CUSTOMERS.clean(staged_df), processed, CLIENTES)
        write_report(
            plan_results(spark, processed)[CUSTOMER_RANKING_TABLE],
            child(results, CUSTOMER_RANKING_TABLE),
        )

    journal = Journal(spark, child(raw, "_expiry"), publish)
    journal.recover()
    raw_customers = CUSTOMERS.blanks_as_null(read_raw(spark, raw, CLIENTES))
    orders = read_processed(spark, processed, ORDENS)
    anonymized_df = materialize(
        _anonymize_customers(
            _find_inactive_customers(
                CUSTOMERS.deduplicate(raw_customers), orders, cutoff
            )
        )
    )
    key = CLIENTES.key
    has_key = isnotnull(CLIENTES.key)
    active_df = skew_aware_join(
        raw_customers.where(has_key), anonymized_df.select(key), [key], "anti"
    )
    overwrite(
        union_all(
            [
                active_df,
                anonymized_df,
                _anonymize_customers(raw_customers.where(~has_key)),
            ]
        ),
        journal.rows,
    )
    journal.commit()
    journal.empty()
    anonymized_count = anonymized_df.count()
    release(anonymized_df)
    return anonymized_count


def _find_inactive_customers(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    is_new = (parsing.date(col("data_cadastro")) >= cutoff).eqNullSafe(True)
    active_ids = (
        orders.where(col("data_entrada") >= cutoff).select("cliente_id").distinct()
    )
    return customers.where(~is_new).join(active_ids, "cliente_id", "anti")


def _anonymize_customers(customers: DataFrame) -> DataFrame:
    """Null out contact columns. Names get a placeholder, since cleaning rejects null names."""
    masked_name = when(isnotnull("nome"), ANONYMIZED_NAME)
    null_contacts = dict.fromkeys(CONTACT_COLUMNS, lit(None).cast("string"))
    return customers.withColumns({"nome": masked_name, **null_contacts})
