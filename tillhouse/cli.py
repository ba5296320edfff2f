"""The command line. Each command is one Spark application that ends with status 1 if the data is unfit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analyses import queries as analyses
from tillhouse.history import queries as history
from tillhouse.learning import queries as learning
from tillhouse.models import queries as models
from tillhouse.models import traces
from tillhouse.models.shop import Shop, register_view
from tillhouse.plans import build, drills, incremental, ingest
from tillhouse.plans import queries as plans
from tillhouse.plans.refresh import DailyRefresh
from tillhouse.plans.seed import seed, seeding_report
from tillhouse.quality import queries as quality
from tillhouse.quality.checks import QualityError
from tillhouse.rules import RULES_SETTING
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.session import create_session
from tillhouse.sources import queries as deliveries
from tillhouse.sources.csv_lines import RejectedLinesError
from tillhouse.sources.database import Database
from tillhouse.sources.locations import open_delivery, open_source
from tillhouse.sources.metastore import CatalogSchema
from tillhouse.sources.snapshots import folder_name, format_snapshot_id
from tillhouse.sources.warehouse import Warehouse, WarehouseConflictError
from tillhouse.streaming import queries as streams

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = _discover_queries(
    models, analyses, learning, quality, history, deliveries, plans, drills, traces
)
STREAMS = _discover_queries(streams)


def run_seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the six tables of a database, or else of the warehouse, with a folder of CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    target = Database(spark, args.database) if args.database else warehouse
    seed(
        args.source,
        target,
        warehouse,
        strict=args.strict,
        keep_extra=args.keep_extra,
        multiline=args.multiline,
    )
    _show(seeding_report(target, warehouse))


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the six source tables and load them into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest.ingest(
        open_source(spark, args.source, infer_schema=True), warehouse, args.snapshot_id
    )
    _show(ingest.ingestion_report(warehouse, args.snapshot_id))


def run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build and test the marts from the warehouse's raw tables, and publish those that pass."""
    if args.quarantine:
        _show(plans.refresh_with_quarantine(spark, args.warehouse, args.warehouse))
    else:
        build.require_published(
            _show(plans.build_models(spark, args.warehouse, args.warehouse)), "model"
        )


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """The daily run: ingest, build and catalog. Give a stopped run's snapshot id to resume it."""
    print(f"Snapshot id: {args.snapshot_id}")
    source = open_source(spark, args.source, infer_schema=True)
    report = DailyRefresh(
        source, Warehouse(spark, args.warehouse), args.snapshot_id
    ).run()
    build.require_published(_show(report), "table_name")


def run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new CSV files to the raw tables, and rebuild the marts' days and months that they touch."""
    rebuilt = incremental.ingest_delivery(
        Warehouse(spark, args.warehouse), open_delivery(spark, args.source)
    )
    for mart, periods in rebuilt.items():
        print(f"Rebuilt {len(periods)} periods of {mart}")


def run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll a raw table back to its last snapshot at or before a moment."""
    snapshot_id = ingest.restore(
        Warehouse(spark, args.warehouse), args.table, args.moment
    )
    print(
        f"Restored snapshot {snapshot_id}"
        if snapshot_id
        else "No snapshot is that old; nothing changed"
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live table up to date with the files that have landed."""
    _show(STREAMS[args.name](spark, args.source, args.warehouse, args.interval))


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit, model or single job, and print the result or store it."""
    query = QUERIES[args.name]
    writes = (
        {"output": args.warehouse}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, args.source, **writes)
    _show(
        Warehouse(spark, args.warehouse).store(args.store_as, result)
        if args.store_as
        else result
    )


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse's tables and staging views."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = warehouse.table_names()
    for table in tables:
        register_view(table, warehouse.read(table))
    if set(SOURCE_TABLES) <= set(tables):
        build.create_views(Shop(warehouse))
    _show(spark.sql(args.statement))


def run_expose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Offer the warehouse's tables, as they are now, to other tools as views in a catalog schema."""
    warehouse = Warehouse(spark, args.warehouse)
    schema = CatalogSchema(spark, args.schema)
    for table in warehouse.table_names():
        schema.expose(table, warehouse.table(table))


def run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of stopped streams and deliveries, and list the folders that no table uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in map(warehouse.table, warehouse.table_names()):
        table.compact()
        for folder in table.unused_folders():
            print(folder)
    for table in SOURCE_TABLES:
        for folder in warehouse.snapshots(table).unused_folders():
            print(folder)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.run is run_query and args.store_as and not args.warehouse:
        parser.error("--store-as needs --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        if args.rules:
            spark.conf.set(RULES_SETTING, args.rules.read_text(encoding="utf-8"))
        args.run(spark, args)
    except (
        QualityError,
        RejectedLinesError,
        WarehouseConflictError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, source: bool = True, choices: dict[str, Query] | None = None
    ):
        listing = [
            f"  {name:32}{query.__doc__.splitlines()[0]}"
            for name, query in (choices or {}).items()
        ]
        options = commands.add_parser(
            run.__name__.removeprefix("run_"),
            help=run.__doc__,
            description=run.__doc__,
            epilog="\n".join(listing),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(run=run)
        if choices:
            options.add_argument(
                "name",
                choices=choices,
                metavar="name",
                help="one of those listed below",
            )
        if source:
            options.add_argument(
                "--source",
                required=True,
                help="folder, warehouse, JDBC URL or catalog:<schema>",
            )
        options.add_argument(
            "--warehouse",
            required=run is not run_query,
            help="path or URI of the warehouse",
        )
        options.add_argument(
            "--rules",
            type=Path,
            help="JSON file with the shop's own labels, tags and pages",
        )
        return options

    seeding = command(run_seed)
    seeding.add_argument("--database", help="JDBC URL of the database to fill")
    seeding.add_argument(
        "--strict", action="store_true", help="fail on any rejected line or file"
    )
    seeding.add_argument(
        "--keep-extra",
        action="store_true",
        help="load columns that a table doesn't have, as text",
    )
    seeding.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )
    now = format_snapshot_id(datetime.now(UTC))
    for run in (run_refresh, run_ingest):
        command(run).add_argument(
            "--snapshot-id",
            type=folder_name,
            default=now,
            help="by default this UTC minute",
        )
    command(run_build, source=False).add_argument(
        "--quarantine",
        action="store_true",
        help="set aside the rows that could fail a test",
    )
    command(run_deliver)
    restoring = command(run_restore, source=False)
    restoring.add_argument("table", choices=SOURCE_TABLES)
    restoring.add_argument(
        "moment", type=datetime.fromisoformat, help="an ISO time, by default in UTC"
    )
    command(run_stream, choices=STREAMS).add_argument(
        "--interval", help="keep running, e.g. '5 minutes'"
    )
    command(run_query, choices=QUERIES).add_argument(
        "--store-as", help="warehouse table for the result"
    )
    command(run_sql, source=False).add_argument("statement")
    command(run_expose, source=False).add_argument("schema")
    command(run_compact, source=False)
    return parser


def _show(result: DataFrame) -> DataFrame:
    result.show(50, truncate=80)
    return result
