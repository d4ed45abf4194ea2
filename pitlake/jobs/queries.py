"""Run each job end to end on a folder of raw tables and return its stored output.

Layers are written to a fresh working folder, so the jobs run in full without modifying the real
lake. The CLI runs the same jobs against persistent locations.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif, zeroifnull

from pitlake.entities import CLIENTES, CONTACT_COLUMNS, ENTITIES, Entity
from pitlake.functions import money, parsing
from pitlake.functions.months import month_label
from pitlake.functions.status import COMPLETED
from pitlake.jobs import catalog, clean, expiry, landing, publish, star_schema
from pitlake.jobs.order_book import OrdersTable, OrdersTableWithRevenue
from pitlake.jobs.refresh import refresh_lake
from pitlake.operators.frames import explode_records, union_all
from pitlake.operators.skew import lookup_join
from pitlake.parallel import run_in_parallel
from pitlake.plans.cleaning import cleaned
from pitlake.plans.cleaning.cleaners import CLEANERS, CUSTOMERS, ORDERS, SPARES, Cleaner
from pitlake.plans.dashboard.cards import CARDS
from pitlake.plans.dashboard.filters import NO_FILTERS, Filters
from pitlake.plans.dashboard.queries import FEATURED_MECHANIC
from pitlake.plans.quality.profiles import profile_text_columns
from pitlake.plans.revenue.trends import compute_restatement
from pitlake.plans.workshop.change_feed import build_change_feed
from pitlake.plans.workshop.status_history import build_status_history
from pitlake.sources.locations import child
from pitlake.sources.parquet import overwrite_table
from pitlake.sources.processed import read_processed, write_processed
from pitlake.sources.raw import read_raw
from pitlake.sources.results import read_numbered_report
from pitlake.sources.tables import read_entity, read_files, read_messages
from pitlake.sources.workspace import materialize, new_folder
from pitlake.streaming.feeds import replay_as_stream, start_foreach_batch

EXPORTED_VIEWS = {
    "none": NO_FILTERS,
    "all": Filters(date(2024, 1, 1), date(2025, 6, 30), FEATURED_MECHANIC, COMPLETED),
}
FEATURED_YEAR = Filters(
    date(2025, 1, 1), date(2025, 12, 31), FEATURED_MECHANIC, COMPLETED
)
ACTIVE_SINCE = date(2024, 1, 1)

# Queries both layers for each service's revenue share and its order count across all statuses.
SERVICE_SHARES_SQL = """
    SELECT servico, total_ordens, receita_total,
           try_divide(receita_total, (SELECT round(sum(receita_total), 2) FROM receita_mensal))
               AS revenue_share,
           all_orders
    FROM receita_por_servico
    JOIN (SELECT servico, count(*) AS all_orders FROM ordens GROUP BY servico) USING (servico)
    WHERE servico <> ''
"""

# The column summed as a control total to validate each processed table.
_CONTROL_COLUMNS = {
    "clientes": "ano_veiculo",
    "pecas": "margem_pct",
    "ordens": "valor_total",
    "estoque": "quantidade_signed",
}


def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the four entities as CSV, then read them back and profile every column."""
    raw_path = new_folder(spark, "raw")
    landing.land_tables(spark, folder, raw_path)
    return union_all(
        profile_text_columns(read_raw(spark, raw_path, entity), entity)
        for entity in ENTITIES
    )


def clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land and clean the four entities; return input and output row counts and control totals."""
    raw_path = new_folder(spark, "raw")
    processed_path = new_folder(spark, "processed")
    landing.land_tables(spark, folder, raw_path)
    counts = clean.clean_lake(spark, raw_path, processed_path)

    def summarize_entity(entity: Entity) -> DataFrame:
        control_col = col(_CONTROL_COLUMNS[entity.name]).cast("double")
        return read_processed(spark, processed_path, entity).agg(
            lit(entity.name).alias("entity"),
            lit(counts[entity.name].rows_read).cast("bigint").alias("rows_read"),
            count("*").alias("rows_written"),
            zeroifnull(money.total(control_col)).alias("control_total"),
        )

    return union_all(map(summarize_entity, ENTITIES))


def delivered_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load external shops' files in any layout and return each stored row with its source file."""
    processed_path = new_folder(spark, "processed")
    landing.load_deliveries(read_files(spark, folder), processed_path)
    return union_all(
        spark.read.parquet(child(processed_path, entity.name)).select(
            lit(entity.name).alias("entity"),
            col(entity.key).alias("row_key"),
            col(entity.columns[1]).alias("second_value"),
            col(_CONTROL_COLUMNS[entity.name]).cast("double").alias("control_value"),
            "caminho",
        )
        for entity in ENTITIES
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning and return each row's key and rejection reason."""
    quarantine_path = new_folder(spark, "quarantine")
    clean.quarantine(spark, partial(read_entity, spark, folder), quarantine_path)
    return union_all(
        spark.read.parquet(child(quarantine_path, entity.name)).select(
            lit(entity.name).alias("entity"), col(entity.key).alias("row_key"), "reason"
        )
        for entity in ENTITIES
    )


def analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six results and return the label, volume and amount of every output line."""
    processed_path = _build_processed_layer(spark, folder, CUSTOMERS, SPARES, ORDERS)
    results_path = new_folder(spark, "results")
    publish.publish_results(spark, processed_path, results_path)

    def read_result_lines(name: str, plan: DataFrame) -> DataFrame:
        label, (volume_col, amount_col, *_) = _get_label_and_measures(plan)
        return read_numbered_report(
            spark, child(results_path, name), plan.schema
        ).select(
            lit(name).alias("result"),
            "line_no",
            nullif(label, lit("")).alias("label"),
            col(volume_col).alias("volume"),
            col(amount_col).alias("amount"),
        )

    return union_all(
        read_result_lines(*result)
        for result in publish.plan_results(spark, processed_path).items()
    )


def sql_over_results(
    spark: SparkSession, folder: str, statement: str = SERVICE_SHARES_SQL
) -> DataFrame:
    """Write both layers, register their ten tables as views and run a SQL statement on them."""
    processed_path = _build_processed_layer(spark, folder, *CLEANERS)
    results_path = new_folder(spark, "results")
    publish.publish_results(spark, processed_path, results_path)
    return catalog.run_sql(spark, processed_path, results_path, statement)


def dashboard_refresh(
    spark: SparkSession, folder: str, views: Mapping[str, Filters] = EXPORTED_VIEWS
) -> DataFrame:
    """Export all cards for each view and return one row per exported measure value."""
    processed_path = _build_processed_layer(spark, folder, ORDERS)
    exports_path = new_folder(spark, "exports")

    def export_view(view: str) -> None:
        publish.publish_dashboard(
            spark, processed_path, child(exports_path, view), views[view]
        )

    def read_measures(view: str, name: str, plan: DataFrame) -> DataFrame:
        label, measures = _get_label_and_measures(plan)
        return read_numbered_report(
            spark, child(exports_path, view, name), plan.schema
        ).select(
            lit(view).alias("filter_set"),
            lit(name).alias("card"),
            "line_no",
            label.alias("label"),
            explode_records(
                {"measure": lit(m), "amount": col(m).cast("double")} for m in measures
            ),
        )

    run_in_parallel(spark, export_view, {view: view for view in views})
    cards = publish.plan_cards(spark, processed_path)
    return union_all(
        read_measures(view, *card) for view in views for card in cards.items()
    )


def card_export(
    spark: SparkSession,
    folder: str,
    card: str = "card_clientes_recorrentes",
    filters: Filters = FEATURED_YEAR,
) -> DataFrame:
    """Export one card, overwrite it with a filtered export and return the file's lines."""
    processed_path = _build_processed_layer(spark, folder, ORDERS)
    exports_path = new_folder(spark, "exports")
    for filter_set in (NO_FILTERS, filters):
        publish.export_card(spark, processed_path, exports_path, card, filter_set)
    schema = CARDS[card](read_processed(spark, processed_path, ORDERS.entity)).schema
    lines = read_numbered_report(spark, child(exports_path, card), schema)
    return lines.select("line_no", *schema.names)


def orders_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and return the order facts with customer state and part category."""
    processed_path = _build_processed_layer(spark, folder, CUSTOMERS, SPARES, ORDERS)
    star_path = new_folder(spark, "star")
    star_schema.publish_star(spark, processed_path, star_path)
    surrogate_keys = [dimension.key for dimension in star_schema.DIMENSIONS]
    columns = ["ordem_id", *surrogate_keys, "data_entrada", "status", "valor_total"]
    attributes = {star_schema.CUSTOMER_DIM: "estado", star_schema.PART_DIM: "categoria"}
    joined_df = fact_df = spark.read.parquet(
        child(star_path, star_schema.FACT_TABLE)
    ).select(*columns)
    for dimension, attribute in reversed(attributes.items()):
        dim_df = spark.read.parquet(child(star_path, dimension.table)).select(
            dimension.key, attribute
        )
        joined_df = lookup_join(joined_df, dim_df, dimension.key, "inner", fact_df)
    return joined_df.select(*columns, *attributes.values())


def customer_data_expiry(
    spark: SparkSession, folder: str, cutoff: date = ACTIVE_SINCE
) -> DataFrame:
    """Build the lake, anonymize inactive customers and return the PII remaining in each layer."""
    raw_path, processed_path, results_path = (
        new_folder(spark, name) for name in ("raw", "processed", "results")
    )
    landing.land_tables(spark, folder, raw_path, compressed=True)
    refresh_lake(spark, raw_path, processed_path, results_path)
    expiry.anonymize_inactive_customers(
        spark, raw_path, processed_path, results_path, cutoff
    )

    ranking = catalog.read_result_tables(spark, processed_path, results_path)[
        expiry.CUSTOMER_RANKING_TABLE
    ]
    layers = {
        "raw": read_raw(spark, raw_path, CLIENTES),
        "processed": read_processed(spark, processed_path, CLIENTES),
        "results": ranking.withColumns(dict.fromkeys(CONTACT_COLUMNS, lit(""))),
    }
    pii_columns = [CLIENTES.key, "nome", *CONTACT_COLUMNS]
    pii_exprs = [parsing.empty_as_null(col(name)).alias(name) for name in pii_columns]
    return union_all(
        layers[name].select(lit(name).alias("layer"), *pii_exprs) for name in layers
    )


def ordens_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the orders, upsert messages in batches and return each order with its latest message."""
    orders_table = OrdersTable(spark, new_folder(spark, "orders"))
    orders_table.load(cleaned.orders(spark, folder))
    _apply_messages(spark, folder, orders_table)
    return orders_table.orders().drop("enviado_em")


def receita_mensal_restated(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored monthly revenue before and after merging the messages."""
    orders_table = OrdersTableWithRevenue(spark, new_folder(spark, "orders"))
    orders_table.load(cleaned.orders(spark, folder))
    revenue_before = materialize(orders_table.revenue())
    orders_table.apply(read_messages(spark, folder))
    return compute_restatement(revenue_before, orders_table.revenue())


def ordens_status_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write each order's status history, with the start and end time of every status."""
    history = build_status_history(read_messages(spark, folder))
    return overwrite_table(history, target or new_folder(spark, "history"))


def ordens_change_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the order change feed with before and after images, and return it without them."""
    changes = build_change_feed(
        cleaned.orders(spark, folder), read_messages(spark, folder)
    )
    return overwrite_table(changes, target or new_folder(spark, "changes")).drop(
        "before", "after"
    )


def _build_processed_layer(spark: SparkSession, folder: str, *cleaners: Cleaner) -> str:
    processed_path = new_folder(spark, "processed")

    def clean_and_write(cleaner: Cleaner) -> int:
        entity = cleaner.entity
        return write_processed(
            cleaner.clean(read_entity(spark, folder, entity)), processed_path, entity
        )

    run_in_parallel(
        spark, clean_and_write, {cleaner.entity.name: cleaner for cleaner in cleaners}
    )
    return processed_path


def _apply_messages(spark: SparkSession, folder: str, book: OrdersTable) -> None:
    messages = replay_as_stream(read_messages(spark, folder), batches=2)
    checkpoint_path = new_folder(spark, "checkpoint")
    start_foreach_batch(
        messages, lambda batch, _: book.apply(batch), checkpoint_path
    ).awaitTermination()


def _get_label_and_measures(report: DataFrame) -> tuple[Column, list[str]]:
    """Return a report's row label (month or leading text column, if any) and measure columns."""
    first_col = report.columns[0]
    measures = [name for name, dtype in report.dtypes if dtype in ("bigint", "double")]
    if first_col == "ano":
        return month_label(), measures
    return (
        lit(None).cast("string") if first_col in measures else col(first_col)
    ), measures
