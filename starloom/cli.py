"""Command-line interface to load workbooks, list a database's schema or run a job by name."""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

import starloom
from starloom.catalog.inventory import schema_listing_export
from starloom.registry.layout import warehouse_schemas
from starloom.registry.workbook_load import load_workbooks
from starloom.runtime.session import build_session
from starloom.runtime.settings import MissingSettingsError, require_settings
from starloom.sources.database import POSTGRES_SETTINGS, Database
from starloom.sources.errors import WarehouseConnectionError
from starloom.sources.folder_tables import FolderWarehouse
from starloom.sources.tables import write_table

log = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_INCOMPLETE = 1
EXIT_BAD_SETTINGS = 2
POSTGRES = "postgres"
LOCATION_HELP = (
    f"a folder, a JDBC URL, or '{POSTGRES}' for the database named by the PG* variables"
)
SCHEMA_HELP = "the database schema of the six tables, if not the account's default"
JOB_PACKAGES = (
    "catalog",
    "estimates",
    "history",
    "identity",
    "models",
    "orders",
    "quality",
    "registry",
    "reports",
    "streaming",
    "warehouse",
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Each package exports its jobs in `__all__`."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"starloom.{package_name}")
        jobs |= {name: getattr(package, name) for name in package.__all__}
    return jobs


def _validate_settings(**settings: str | None) -> None:
    """Validate the options and any required PG* environment variables before starting Spark."""
    if POSTGRES in settings.values():
        settings |= {name: os.environ.get(name) for name in POSTGRES_SETTINGS}
    require_settings(settings)


def _resolve_database(spark: SparkSession, location: str) -> Database | None:
    if location == POSTGRES:
        return Database.postgres(spark, os.environ)
    return Database(spark, location) if location.startswith("jdbc:") else None


def _resolve_target(
    spark: SparkSession, options: argparse.Namespace
) -> Database | FolderWarehouse:
    if database := _resolve_database(spark, options.target):
        return replace(
            database, schema=options.schema, staging_schema=options.staging_schema
        )
    return FolderWarehouse(spark, options.target)


def _create_warehouse(options: argparse.Namespace) -> int:
    _validate_settings(target=options.target)
    _resolve_target(build_session(), options).create(warehouse_schemas())
    return EXIT_OK


def _load_workbooks(options: argparse.Namespace) -> int:
    _validate_settings(input=options.input, target=options.target)
    spark = build_session()
    result = load_workbooks(
        spark, options.input, _resolve_target(spark, options), options.report
    )
    return EXIT_INCOMPLETE if result.tables.failures else EXIT_OK


def _list_schema(options: argparse.Namespace) -> int:
    _validate_settings(source=options.source, output=options.output)
    spark = build_session()
    schema_listing_export(
        spark,
        _resolve_database(spark, options.source) or options.source,
        options.output,
    )
    return EXIT_OK


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in find_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    return EXIT_OK


def _run_job(options: argparse.Namespace) -> int:
    _validate_settings(tables=options.tables, output=options.output)
    job = find_jobs()[options.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    job_kwargs = {"output_dir": options.output} if writes_tables else {}
    write_table(
        job(build_session(), options.tables, **job_kwargs), options.output, options.job
    )
    return EXIT_OK


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=starloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    create_parser = add_command(
        "create-warehouse", _create_warehouse, "create the six tables, if absent"
    )
    create_parser.add_argument("--target", help=LOCATION_HELP)
    create_parser.add_argument("--schema", help=SCHEMA_HELP)
    create_parser.set_defaults(staging_schema=None)

    load_parser = add_command(
        "load-workbooks", _load_workbooks, "append XLSX files to a warehouse"
    )
    load_parser.add_argument("--input", help="a folder of workbooks, or a single one")
    load_parser.add_argument("--target", help=LOCATION_HELP)
    load_parser.add_argument("--schema", help=SCHEMA_HELP)
    load_parser.add_argument(
        "--staging-schema", help="another schema, where tables may be created"
    )
    load_parser.add_argument(
        "--report", help="a folder for the report on refused files"
    )

    list_parser = add_command(
        "list-schema", _list_schema, "write each database's tables and columns"
    )
    list_parser.add_argument("--source", help=LOCATION_HELP)
    list_parser.add_argument("--output", help="a folder for the listings")

    add_command("jobs", _list_jobs, "show the jobs that 'run' knows")

    run_parser = add_command(
        "run", _run_job, "run one job and write its result as JOB.parquet"
    )
    run_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_parser.add_argument("--tables", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a folder for the result and whatever else the job writes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a table failed to load, or 2 for missing settings."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    options = _parser().parse_args(argv)
    try:
        return options.action(options)
    except MissingSettingsError as error:
        log.error("%s", error)
        return EXIT_BAD_SETTINGS
    except WarehouseConnectionError as error:
        log.error("%s", error)
        return EXIT_INCOMPLETE
