"""Run the order warehouse's jobs. The exit code is 1 if a load or a rebuild was refused."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderhouse import schema
from orderhouse.operators import loads
from orderhouse.plans import (
    daily,
    database,
    landing,
    layers,
    loading,
    marts,
    reports,
    upkeep,
    warehouse,
)
from orderhouse.queries import all_queries
from orderhouse.session import build_session
from orderhouse.sources.jdbc import SqlTable
from orderhouse.sources.lake import STAGED_ORDERS, Lake
from orderhouse.sources.tables import (
    read_parquet,
    read_uploads,
    stream_parquet,
    stream_published,
)
from orderhouse.streaming import alerts, ingest
from orderhouse.streaming import reports as streamed

Command = Callable[[SparkSession, argparse.Namespace], bool | None]

_PREVIEW_ROWS = 40
_STREAMS = {
    "uploads": (ingest.stream_files_to_staging, schema.UPLOAD_SCHEMA),
    "records": (ingest.stream_stage_orders, schema.RAW_SCHEMA),
    "delivery-sla": (streamed.stream_delivery_sla, schema.STAGING_SCHEMA),
    "demand-windows": (streamed.stream_demand_windows, schema.STAGING_SCHEMA),
    "latest-orders": (streamed.stream_latest_orders, schema.STAGING_SCHEMA),
    "wait-alerts": (alerts.stream_wait_alerts, schema.STAGING_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.name == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{_get_docstring_summary(function)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderhouse").setLevel(logging.INFO)
    refused = args.command(build_session(), args)
    return int(bool(refused))


def run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Take uploads through landing, staging, checks, warehouse and marts."""
    result = daily.run_daily(
        spark, args.source, args.lake, args.catalog_prefix, args.date
    )
    _show_preview(result.daily_orders.orderBy("order_date", ascending=False))
    return _show_validation_results(result.load_verdicts) or bool(
        result.broken_constraints
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the shape of uploads without landing them."""
    shapes = landing.validate_uploads(read_uploads(spark, args.source, args.date))
    _show_preview(shapes.orderBy("missing_headers", ascending=False))


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store uploads in the raw zone, unchanged."""
    _show_preview(
        landing.land_order_files(
            _create_lake(spark, args), read_uploads(spark, args.source, args.date)
        )
    )


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the layers and tables that are absent, and migrate staging."""
    layers.create_layers(_create_lake(spark, args))
    layers.migrate_staging(_create_lake(spark, args))


def load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the landed files of the given dates, by default all, into staging."""
    return _show_validation_results(
        loading.load_files(_create_lake(spark, args), args.dates or None)
    )


def load_records(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a table of untyped records into staging."""
    lake = _create_lake(spark, args)
    records = read_parquet(spark, args.source, schema.RAW_SCHEMA)
    if not args.quarantine:
        return _show_validation_results(loading.load_records(lake, records))
    _show_preview(
        loading.load_with_quarantine(lake, records)
        .groupBy("load_date", "reasons")
        .count()
    )
    return False


def backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the dates of a table of records that have not been loaded yet."""
    lake = _create_lake(spark, args)
    records = read_parquet(spark, args.source, schema.RAW_SCHEMA)
    done = loading.backfill(lake, records, stop_after=args.stop_after)
    verdicts = loading.read_load_log(lake)
    return _show_validation_results(verdicts.filter(verdicts.load_date.isin(done)))


def load_database(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a table of untyped records into an external SQL database."""
    options = json.loads(args.connection.read_text(encoding="utf-8"))
    table = SqlTable(spark, options.pop("url"), args.table, options)
    records = read_parquet(spark, args.source, schema.RAW_SCHEMA)
    return _show_validation_results(database.load_database(table, records))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the quality report of staging."""
    lake = _create_lake(spark, args)
    findings = reports.run_quality_checks(lake, lake.staged_orders())
    _show_preview(findings.filter("check_name IN ('missing_field', 'numeric_range')"))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the whole warehouse from staging."""
    lake = _create_lake(spark, args)
    return bool(warehouse.rebuild_warehouse(lake, lake.staged_orders()))


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the given dates of staging, by default all, into the warehouse."""
    lake = _create_lake(spark, args)
    staged = lake.staging.snapshot()[STAGED_ORDERS]
    warehouse.merge_fact_orders(
        lake, staged.only(args.dates or staged.dates).read(), args.dates
    )
    if args.relabel:
        warehouse.upsert_dim_restaurant(lake, staged.read())


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the mart views and show their totals."""
    marts.publish_marts(_create_lake(spark, args))
    _show_preview(marts.mart_totals(_create_lake(spark, args)))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored daily report for the loads that changed."""
    _show_preview(
        marts.refresh_daily_orders(_create_lake(spark, args))
        .filter("refreshed")
        .orderBy("order_date")
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the many small folders that appends and streams leave behind."""
    streamed.compact_current_orders(_create_lake(spark, args))
    for store in _create_lake(spark, args).stores():
        upkeep.compact(store)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that no recent version needs. Nothing is deleted."""
    for store in _create_lake(spark, args).stores():
        for folder in upkeep.find_unused_folders(store, args.keep):
            print(folder)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the Parquet files that arrive in a folder, or the published staging of a lake."""
    start, columns = _STREAMS[args.stream]
    published = Lake(spark, args.source).staging.snapshot()
    if published.tables and columns == schema.STAGING_SCHEMA:
        rows = stream_published(published[STAGED_ORDERS])
    else:
        rows = stream_parquet(spark, args.source, columns)
    start(_create_lake(spark, args), rows, args.interval).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a lake or a folder of tables."""
    result = all_queries()[args.query](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_preview(result)


def _build_parser() -> argparse.ArgumentParser:
    lake, uploads, records, dates = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--catalog-prefix", default="", help="prefix of the catalog schemas"
    )
    uploads.add_argument(
        "source", help="Parquet table of uploads, or CSV files if --date is given"
    )
    uploads.add_argument(
        "--date", type=date.fromisoformat, help="load date of the CSV files"
    )
    records.add_argument("source", help="Parquet table of untyped records")
    dates.add_argument("dates", nargs="*", type=date.fromisoformat, help="load dates")

    parser = argparse.ArgumentParser(prog="orderhouse", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="command")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        own = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        own.set_defaults(command=command)
        return own

    add(run, uploads, lake)
    add(validate, uploads)
    add(land, uploads, lake)
    add(load, dates, lake)
    for command in (create, check, rebuild, publish, refresh, compact):
        add(command, lake)
    own = add(unused, lake)
    own.add_argument(
        "--keep", type=int, default=3, help="versions that must stay readable"
    )
    own = add(merge, dates, lake)
    own.add_argument(
        "--relabel", action="store_true", help="also update restaurants' labels"
    )
    own = add(load_records, records, lake)
    own.add_argument("--quarantine", action="store_true", help="set bad records aside")
    own = add(backfill, records, lake)
    own.add_argument(
        "--stop-after", type=int, metavar="DATES", help="stop after this many dates"
    )
    own = add(load_database, records)
    own.add_argument(
        "--connection", required=True, type=Path, help="JSON file of JDBC options"
    )
    own.add_argument(
        "--table", default=STAGED_ORDERS.name, help="table in the database"
    )
    own = add(stream, lake)
    own.add_argument("stream", choices=_STREAMS)
    own.add_argument("source", help="folder in which the files arrive, or a lake")
    own.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    own = add(query)
    own.add_argument(
        "query", choices=all_queries(), metavar="query", help="see the list command"
    )
    own.add_argument("data", help="a lake, or a folder of <table>.parquet")
    own.add_argument("--output", help="new folder for the whole result, as Parquet")
    commands.add_parser("list", help="List the named queries.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.catalog_prefix)


def _show_preview(rows: DataFrame) -> None:
    rows.show(_PREVIEW_ROWS, truncate=60)


def _show_validation_results(verdicts: DataFrame) -> bool:
    """Show the verdicts, rejections first, and say whether there were any."""
    _show_preview(verdicts.orderBy("status", "load_date", ascending=False))
    return not verdicts.filter(verdicts.status == loads.REJECTED).isEmpty()
