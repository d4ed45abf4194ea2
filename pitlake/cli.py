"""Run the lake's jobs, streams and reports. Locations are paths on any Hadoop file system."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitlake.entities import CLIENTES, ESTOQUE, ORDENS
from pitlake.jobs import catalog, publish
from pitlake.jobs.clean import clean_lake, quarantine
from pitlake.jobs.compaction import TARGET_BYTES, compact_months
from pitlake.jobs.expiry import anonymize_inactive_customers
from pitlake.jobs.landing import land_deliveries, land_tables, load_deliveries
from pitlake.jobs.order_book import OrdersTableWithRevenue
from pitlake.jobs.refresh import refresh_lake
from pitlake.jobs.star_schema import publish_star
from pitlake.plans.dashboard.cards import CARDS
from pitlake.plans.dashboard.filters import Filters
from pitlake.plans.quality.file_audit import audit_files
from pitlake.registry import get_all_queries
from pitlake.session import build_session
from pitlake.sources.deliveries import read_deliveries, stream_deliveries
from pitlake.sources.locations import require_disjoint_paths
from pitlake.sources.processed import read_processed
from pitlake.sources.raw import read_raw
from pitlake.sources.tables import MESSAGE_SCHEMA
from pitlake.streaming.feeds import read_feed
from pitlake.streaming.file_ingest import LiveOrders
from pitlake.streaming.hourly_activity import LiveHourlyActivity
from pitlake.streaming.order_totals import LiveKpis, LiveRevenueByState
from pitlake.streaming.stalled_orders import LiveStalledOrders
from pitlake.streaming.stock_balance import LiveStockBalance

_PATH_ARG_HELP = {
    "tables": "folder of raw Parquet tables; for most queries, also a processed layer",
    "raw": "raw layer: one CSV folder per entity",
    "processed": "processed layer: one Parquet folder per entity",
    "results": "results layer: one CSV folder per result",
    "deliveries": "delivered CSV files, in one subfolder per entity",
    "messages": "Parquet file or folder of order messages",
    "feed": "folder to follow: delivered CSV files for 'files', otherwise Parquet files",
    "table": "Parquet table partitioned by ano and mes",
    "target": "folder that this command owns and writes to",
}
_QUERY_OPTIONS = ("cutoff", "as_of", "until", "target")
_read_messages = partial(read_feed, schema=MESSAGE_SCHEMA)
# Stream name -> (table class, source reader, required processed entity or None).
_STREAMS = {
    "files": (LiveOrders, stream_deliveries, None),
    "kpis": (LiveKpis, _read_messages, ORDENS),
    "revenue": (LiveRevenueByState, _read_messages, CLIENTES),
    "activity": (LiveHourlyActivity, _read_messages, None),
    "stalled": (LiveStalledOrders, _read_messages, None),
    "stock": (LiveStockBalance, partial(read_feed, schema=ESTOQUE.raw_schema), None),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    spark = build_session(f"pitlake {args.command}")
    paths = {
        name: path
        for name in [*_PATH_ARG_HELP, "output"]
        if (path := getattr(args, name, None))
    }
    try:
        require_disjoint_paths(spark, **paths)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    args.run(spark, args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return command

    add_command("land", _land, "tables", "raw")
    add_command("land-deliveries", _land_deliveries, "deliveries", "raw")
    add_command("load-deliveries", _load_deliveries, "deliveries", "processed")
    clean = add_command("clean", _clean, "raw", "processed")
    add_command("analyze", _analyze, "processed", "results")
    refresh = add_command("refresh", _refresh, "raw", "processed", "results")
    for command in (clean, refresh):
        command.add_argument(
            "--by-month", action="store_true", help="partition the dated entities"
        )
        command.add_argument(
            "--split-files",
            action="store_true",
            help="for huge files without quoted line ends",
        )
    add_command("quarantine", _quarantine, "raw", "target")
    add_command("load-orders", _load_orders, "processed", "target")
    add_command("merge-orders", _merge_orders, "messages", "target")
    add_command("star", _star, "processed", "target")
    compact = add_command("compact", _compact, "table")
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_BYTES, help="size to aim for"
    )
    expire = add_command("expire", _expire, "raw", "processed", "results")
    expire.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, help="first active day"
    )

    dashboard = add_command("dashboard", _dashboard, "processed", "target")
    dashboard.add_argument("--card", choices=CARDS, help="export only this one")
    dashboard.add_argument(
        "--since", type=date.fromisoformat, help="first day of entry"
    )
    dashboard.add_argument("--until", type=date.fromisoformat, help="last day of entry")
    dashboard.add_argument("--mechanic", help="exact name")
    dashboard.add_argument("--status", help="exact status")

    register = add_command("register", _register, "processed", "results")
    register.add_argument("--database", default="default", help="an existing database")

    stream = add_command("stream", _stream, "feed", "target")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--processed", help="processed layer, for 'kpis' and 'revenue'")
    stream.add_argument(
        "--every", help="keep running, with a batch at this interval: '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    commands.add_parser("list", help="Name and describe all queries.")
    query = add_command("query", _query, "tables")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see 'list'"
    )
    query.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model's first unseen day"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="the day of a valuation or outlook"
    )
    query.add_argument("--until", type=date.fromisoformat, help="a forecast's last day")
    query.add_argument("--target", help="folder to replace with what the query stores")
    sql = add_command("sql", _sql, "processed", "results")
    sql.add_argument("statement")
    for command in (query, sql, add_command("audit", _audit, "deliveries")):
        command.add_argument(
            "--output", help="new Parquet folder for all rows; else shows some"
        )
    return parser


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write raw tables to the raw layer as CSV."""
    _print_row_counts("raw", land_tables(spark, args.tables, args.raw))


def _land_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Write delivered CSV files to a raw layer, quarantining those with an invalid header."""
    _print_row_counts("raw", land_deliveries(spark, args.deliveries, args.raw))


def _load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Clean delivered CSV files into a processed layer, recovering nonstandard layouts."""
    files = read_deliveries(spark, args.deliveries)
    _print_row_counts("processed", load_deliveries(files, args.processed))


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw layer into the processed layer."""
    row_counts = clean_lake(
        spark, args.raw, args.processed, args.by_month, args.split_files
    )
    for name, counts in row_counts.items():
        print(
            f"processed/{name}: {counts.rows_written} rows of {counts.rows_read} read"
        )


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Publish the six business results from the processed layer."""
    _print_row_counts(
        "results", publish.publish_results(spark, args.processed, args.results)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw layer, then publish the results."""
    layers = args.raw, args.processed, args.results
    refresh_lake(spark, *layers, args.by_month, _print_row_counts, args.split_files)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the raw rows rejected by cleaning, with the rejection reason."""
    _print_row_counts(
        "quarantine", quarantine(spark, partial(read_raw, spark, args.raw), args.target)
    )


def _load_orders(spark: SparkSession, args: Namespace) -> None:
    """Initialize the updatable orders table and its monthly revenue from the processed layer."""
    OrdersTableWithRevenue(spark, args.target).load(
        read_processed(spark, args.processed, ORDENS)
    )


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of messages into the updatable orders table."""
    months = OrdersTableWithRevenue(spark, args.target).apply(
        spark.read.parquet(args.messages)
    )
    print(f"{len(months)} months updated")


def _star(spark: SparkSession, args: Namespace) -> None:
    """Publish the orders as fact and dimension tables without customer names or contact details."""
    _print_row_counts("star", publish_star(spark, args.processed, args.target))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each monthly partition of a table."""
    print(f"{compact_months(spark, args.table, args.file_bytes)} months compacted")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Permanently anonymize customers inactive since the cutoff date, in every layer."""
    anonymized_count = anonymize_inactive_customers(
        spark, args.raw, args.processed, args.results, args.cutoff
    )
    print(f"{anonymized_count} customers erased")


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the dashboard cards as CSV, with optional filters."""
    filters = Filters(args.since, args.until, args.mechanic, args.status)
    if args.card:
        row_counts = publish.export_card(
            spark, args.processed, args.target, args.card, filters
        )
    else:
        row_counts = publish.publish_dashboard(
            spark, args.processed, args.target, filters
        )
    _print_row_counts("dashboard", row_counts)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming table from its feed, resuming from the last checkpoint."""
    table_cls, read_source, entity = _STREAMS[args.name]
    if entity and not args.processed:
        raise SystemExit(f"the stream '{args.name}' needs --processed")
    static_dfs = [read_processed(spark, args.processed, entity)] if entity else []
    source = read_source(spark, args.feed, files_per_batch=args.files_per_batch)
    table_cls(spark, args.target, *static_dfs).start(
        source, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one query by name."""
    query = get_all_queries()[args.name]
    options = {name: value for name in _QUERY_OPTIONS if (value := getattr(args, name))}
    if unsupported := [
        name for name in options if name not in inspect.signature(query).parameters
    ]:
        raise SystemExit(
            f"the query '{args.name}' takes no --{unsupported[0].replace('_', '-')}"
        )
    _write_or_show(query(spark, args.tables, **options), args.output)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the processed and result tables in the metastore for BI tools."""
    print(
        *catalog.register_tables(spark, args.processed, args.results, args.database),
        sep="\n",
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the processed and result tables."""
    _write_or_show(
        catalog.run_sql(spark, args.processed, args.results, args.statement),
        args.output,
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check delivered CSV files for invalid headers, ragged rows and duplicates."""
    _write_or_show(audit_files(read_deliveries(spark, args.deliveries)), args.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _print_row_counts(layer: str, written: Mapping[str, int]) -> None:
    for name, row_count in written.items():
        print(f"{layer}/{name}: {row_count} rows")
