"""Data quality reports over a folder of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import CLIENTES, ENTITIES, ESTOQUE, ORDENS, PECAS
from pitlake.operators.frames import union_all
from pitlake.parallel import run_in_parallel
from pitlake.plans.cleaning import cleaned
from pitlake.plans.cleaning.cleaners import CLEANERS, CUSTOMERS, SPARES, Cleaner
from pitlake.plans.quality import consistency, lateness, profiles, rejects, spellings
from pitlake.sources.deliveries import parse_delivered_rows
from pitlake.sources.tables import read_entity, read_files, read_messages

# Foreign key columns and the dimension tables they reference.
_ORDER_REFERENCES = {"cliente_id": CLIENTES, "peca_utilizada": PECAS}
_MOVEMENT_REFERENCES = {"peca_id": PECAS}
# Free-text order columns that reports use as grouping keys.
_ORDER_LABELS = ["mecanico", "servico", "status", "pagamento"]


def raw_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order rows from delivered files with a valid header, flagging wrong field counts."""
    return parse_delivered_rows(read_files(spark, folder), ORDENS)


def raw_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw column's inferred type and its value counts by type."""
    return union_all(
        profiles.infer_types(read_entity(spark, folder, entity), entity)
        for entity in ENTITIES
    )


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count input, dropped and output rows per entity and cleaning rule."""
    return _union_entity_reports(spark, folder, rejects.funnel)


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys, their conflicting columns and valid rows lost to deduplication."""
    return _union_entity_reports(spark, folder, rejects.key_conflicts)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in orders and movements with no matching cleaned customer or spare."""
    reference_counts = [
        consistency.count_references(
            cleaned.orders(spark, folder), ORDENS, _ORDER_REFERENCES
        ),
        consistency.count_references(
            cleaned.movements(spark, folder), ESTOQUE, _MOVEMENT_REFERENCES
        ),
    ]
    dimension_ids = [
        consistency.get_dimension_ids(
            read_entity(spark, folder, cleaner.entity), cleaner
        )
        for cleaner in (CUSTOMERS, SPARES)
    ]
    return consistency.find_orphan_references(
        union_all(reference_counts), union_all(dimension_ids)
    )


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile three monthly revenue totals.

    Differences come from status spelling variants and unregistered customers.
    """
    return consistency.reconcile_revenue(
        cleaned.orders(spark, folder), cleaned.customers(spark, folder)
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map mechanic, service, status and payment variants to their most frequent spelling."""
    return spellings.find_spelling_variants(
        cleaned.orders(spark, folder), _ORDER_LABELS
    )


def message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure message lateness per day, to show when a day's live metrics become stable."""
    return lateness.compute_daily_lateness(read_messages(spark, folder))


def _union_entity_reports(
    spark: SparkSession,
    folder: str,
    report_fn: Callable[[DataFrame, Cleaner], DataFrame],
) -> DataFrame:
    def build_entity_report(cleaner: Cleaner) -> DataFrame:
        return report_fn(read_entity(spark, folder, cleaner.entity), cleaner)

    cleaners_by_entity = {cleaner.entity.name: cleaner for cleaner in CLEANERS}
    return union_all(
        run_in_parallel(spark, build_entity_report, cleaners_by_entity).values()
    )
