"""Command-line interface: ``python -m starmart COMMAND ...``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.batch import Batch
from starmart.jobs.catalog import all_jobs
from starmart.plans import adoption, loader, maintenance, publishing, status_changes
from starmart.plans.backfill import splice_extract
from starmart.plans.corrections import restate_order_figures
from starmart.plans.daily_drops import load_daily_drop
from starmart.plans.database_staging import load_from_database, stage_in_database
from starmart.plans.database_sync import publish_warehouse
from starmart.plans.end_to_end import run_drop
from starmart.plans.file_accounts import audit_staged_files
from starmart.plans.sales import sales_from_warehouse
from starmart.plans.staging import Staging, Typing
from starmart.plans.warehouse import Warehouse
from starmart.quality.profiles import detect_header_drift
from starmart.quality.stored import count_constraint_violations
from starmart.reports.standard import recent_loads
from starmart.schemas import AUDIT_LOG
from starmart.session import build_session
from starmart.sources.drop import Drop, Manifest, default_manifest
from starmart.sources.extracts import OPTIONAL_SOURCES, Sources, read_input
from starmart.sources.jdbc import Database
from starmart.sources.literals import create_literal_df
from starmart.sources.records import MAX_COLUMNS
from starmart.sources.scratch import freeing_intermediates, materialize

OPTIONAL_STEPS = {
    "returns": loader.RETURNS_STEPS,
    "summary": loader.SUMMARY_STEPS,
    "growing-calendar": loader.GROWING_CALENDAR_STEPS,
}
MAX_DISPLAY_ROWS = 50


@freeing_intermediates()
def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    result = args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_drop(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a folder of CSV files, load it as one batch and write the six standard reports."""
    options = _build_manifest(args), _steps(args), args.strict, args.max_columns
    return _read_recent_loads(
        run_drop(spark, args.drop, args.warehouse, args.load_time, *options)
    )


def _load_drop(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a folder of CSV files that holds one day's new rows, and load it as that day's extract."""
    return _read_recent_loads(
        load_daily_drop(
            spark,
            args.drop,
            args.warehouse,
            args.load_time,
            _build_manifest(args),
            _steps(args),
        )
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a folder of CSV files, and show which batch each source's table then holds."""
    staging = Staging(spark, args.staging)
    drop = Drop(spark, args.drop, _build_manifest(args))
    report = staging.stage(
        drop, Batch(args.load_time), Typing(args.typing), args.max_columns
    )
    return (
        staging.column_summary(report.staged)
        if args.by_column
        else staging.holdings(report)
    )


def _stage_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a folder of CSV files, and replace a database's staging tables with its good records."""
    drop = Drop(spark, args.drop, _build_manifest(args))
    stage_in_database(
        Staging(spark, args.staging),
        drop,
        Batch(args.load_time),
        _database(args),
        args.prefix,
    )


def _account(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a folder of CSV files, and show what became of each file and its records."""
    staging = Staging(spark, args.staging)
    drop = Drop(spark, args.drop, _build_manifest(args))
    batch = Batch(args.load_time)
    return audit_staged_files(staging, drop, batch, staging.stage(drop, batch))


def _check_headers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the CSV files of a folder whose header lacks, adds or reorders columns."""
    return detect_header_drift(Drop(spark, args.drop, _build_manifest(args)).headers())


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all raw tables of a data folder as one batch."""
    warehouse = Warehouse(spark, args.warehouse)
    loader.full_load(
        warehouse,
        _read_sources(spark, args),
        Batch(args.load_time),
        _steps(args),
        args.strict,
    )
    return _read_recent_loads(warehouse)


def _load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a database's staging tables, which are named like the sources, as one batch."""
    warehouse = Warehouse(spark, args.warehouse)
    load_from_database(
        warehouse,
        _database(args),
        Batch(args.load_time),
        args.prefix,
        _steps(args),
        args.strict,
    )
    return _read_recent_loads(warehouse)


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the extracts of a data folder that the warehouse lacks, each as a batch of its own."""
    warehouse = Warehouse(spark, args.warehouse)
    loader.catch_up(
        warehouse,
        _read_sources(spark, args),
        args.since,
        args.through,
        _steps(args),
        args.strict,
    )
    return _read_recent_loads(warehouse)


def _merge_updates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a data folder's order status changes into the loaded facts."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    batch = Batch(args.load_time)
    status_changes.merge_order_updates(
        warehouse, read_input(spark, args.data, "raw_order_updates"), batch
    )
    if args.returns:
        status_changes.sync_returns(warehouse, batch)
    return _read_recent_loads(warehouse)


def _restate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a data folder's late payments and reviews into the loaded facts."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    restate_order_figures(
        warehouse, Sources.read(spark, args.data), Batch(args.load_time)
    )
    return _read_recent_loads(warehouse)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Splice the customers and products of an extract that came after later ones into the histories."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    splice_extract(
        warehouse, _read_sources(spark, args), args.day, Batch(args.load_time)
    )
    return _read_recent_loads(warehouse)


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Undo the latest batch."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    maintenance.roll_back(warehouse, args.batch_time and Batch(args.batch_time))
    return _read_recent_loads(warehouse)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the facts into folders by purchase month."""
    maintenance.compact_facts(Warehouse.existing(spark, args.warehouse))


def _superseded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the warehouse's folders that no new reader will open, for a retention job to remove."""
    folders = maintenance.list_superseded_folders(
        Warehouse.existing(spark, args.warehouse)
    )
    return create_literal_df(
        spark, [[folder] for folder in folders], {"folder": "string"}
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored tables against their declared constraints, and fail if any is broken."""
    violations_df = materialize(
        count_constraint_violations(Warehouse.existing(spark, args.warehouse)).where(
            "violations > 0"
        )
    )
    if not violations_df.isEmpty():
        violations_df.show(MAX_DISPLAY_ROWS, truncate=False)
        raise SystemExit("the warehouse breaks its constraints")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the six standard reports on the warehouse."""
    return publishing.standard_report(
        Warehouse.existing(spark, args.warehouse), args.report, not args.all_versions
    )


def _publish_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the facts with their dimensions' attributes as one wide table."""
    publishing.write_star_extract(
        sales_from_warehouse(Warehouse.existing(spark, args.warehouse)), args.folder
    )


def _publish_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the star schema to a database for reporting tools, or add what is new to an earlier copy."""
    publish_warehouse(Warehouse.existing(spark, args.warehouse), _database(args))


def _adopt_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start a new warehouse from a star schema in a database, keeping its keys and history."""
    warehouse = Warehouse(spark, args.warehouse)
    adoption.import_database(warehouse, _database(args))
    return _read_recent_loads(warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse's tables, which have names like dw.fact_orders."""
    Warehouse.existing(spark, args.warehouse).register_views()
    return spark.sql(args.query)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job over a data folder."""
    return all_jobs()[args.job](spark, args.data)


def _read_recent_loads(warehouse: Warehouse) -> DataFrame:
    return recent_loads(warehouse.read(AUDIT_LOG))


def _read_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    return Sources.read(spark, args.data).without(*args.without)


def _database(args: argparse.Namespace) -> Database:
    return Database(
        args.url, json.loads(args.options.read_text("utf-8")) if args.options else {}
    )


def _build_manifest(args: argparse.Namespace) -> Manifest:
    return {**default_manifest(), **dict(entry.split("=", 1) for entry in args.files)}


def _steps(args: argparse.Namespace) -> loader.Steps:
    return {
        **loader.STAR_STEPS,
        **{
            spec: step
            for name in args.also
            for spec, step in OPTIONAL_STEPS[name].items()
        },
    }


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "drop": {"help": "folder of CSV files"},
        "data": {"help": "folder of Parquet tables such as raw_orders.parquet"},
        "warehouse": {"help": "the warehouse's folder"},
        "staging": {"help": "the staging tables' folder"},
        "folder": {"help": "where to write"},
        "url": {"help": "the database's JDBC URL"},
        "day": {"type": date.fromisoformat, "help": "the date of the missed extract"},
        "query": {"help": "a SELECT statement"},
        "--options": {
            "type": Path,
            "help": "JSON file of JDBC options, such as user and password",
        },
        "report": {"choices": publishing.STANDARD_REPORTS},
        "job": {"choices": all_jobs(), "metavar": "job", "help": "one of: %(choices)s"},
        "--load-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "batch time; default now",
        },
        "--batch-time": {
            "type": datetime.fromisoformat,
            "help": "load time of a batch whose undo stopped midway",
        },
        "--since": {
            "type": date.fromisoformat,
            "default": date.min,
            "help": "the first extract date to load",
        },
        "--through": {
            "type": date.fromisoformat,
            "default": date.max,
            "help": "the last extract date to load",
        },
        "--strict": {
            "action": "store_true",
            "help": "refuse the batch instead of quarantining bad rows",
        },
        "--returns": {
            "action": "store_true",
            "help": "then bring the returns in line with the facts",
        },
        "--also": {
            "action": "append",
            "default": [],
            "choices": OPTIONAL_STEPS,
            "help": "a further load step",
        },
        "--files": {
            "action": "append",
            "default": [],
            "metavar": "SOURCE=REGEX",
            "help": "a source's file names",
        },
        "--without": {
            "action": "append",
            "default": [],
            "choices": OPTIONAL_SOURCES,
            "help": "treat it as empty",
        },
        "--prefix": {
            "default": "",
            "help": "what the staging tables' names start with, such as a schema and a dot",
        },
        "--max-columns": {
            "type": int,
            "default": MAX_COLUMNS,
            "help": "refuse a drop with more column names",
        },
        "--typing": {
            "choices": [typing.value for typing in Typing],
            "default": Typing.DECLARED.value,
        },
        "--by-column": {
            "action": "store_true",
            "help": "count the nulls of every staged column instead",
        },
        "--all-versions": {
            "action": "store_true",
            "help": "also count facts that are bound to expired versions",
        },
    }
    commands = {
        "run-drop": (
            _run_drop,
            "drop warehouse --load-time --files --also --strict --max-columns",
        ),
        "load-drop": (_load_drop, "drop warehouse --load-time --files --also"),
        "stage": (
            _stage,
            "drop staging --load-time --files --typing --by-column --max-columns",
        ),
        "stage-database": (
            _stage_database,
            "drop staging url --options --prefix --load-time --files",
        ),
        "account": (_account, "drop staging --load-time --files"),
        "check-headers": (_check_headers, "drop --files"),
        "load": (_load, "data warehouse --load-time --also --strict --without"),
        "load-database": (
            _load_database,
            "url warehouse --options --prefix --load-time --also --strict",
        ),
        "catch-up": (
            _catch_up,
            "data warehouse --since --through --also --strict --without",
        ),
        "merge-updates": (_merge_updates, "data warehouse --load-time --returns"),
        "restate": (_restate, "data warehouse --load-time"),
        "backfill": (_backfill, "data warehouse day --load-time --without"),
        "roll-back": (_roll_back, "warehouse --batch-time"),
        "compact": (_compact, "warehouse"),
        "superseded": (_superseded, "warehouse"),
        "verify": (_verify, "warehouse"),
        "report": (_report, "warehouse report --all-versions"),
        "publish-extract": (_publish_extract, "warehouse folder"),
        "publish-database": (_publish_database, "warehouse url --options"),
        "adopt-database": (_adopt_database, "url warehouse --options"),
        "sql": (_sql, "warehouse query"),
        "job": (_job, "job data"),
    }
    parser = argparse.ArgumentParser(
        prog="starmart",
        description="Load, check and report on a star-schema warehouse.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or this machine",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
