"""Load, explore and report on school enrollment returns with Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aulario import plans
from aulario.analytics import exploration, reports
from aulario.folders import Folder
from aulario.model.damage import audit_damage
from aulario.scratch import resolve_output_folder, store, unique_name
from aulario.session import build_session
from aulario.sources.csv_files import read_csv_release
from aulario.sources.deliveries import read_files
from aulario.streaming.files import FileIngestJob
from aulario.warehouse import inventory, loading, merges
from aulario.warehouse.database import Connection, DatabaseWarehouse
from aulario.warehouse.refresh import refresh_warehouse
from aulario.warehouse.repair import repair_dimensions
from aulario.warehouse.stores import CatalogWarehouse, ParquetWarehouse, Warehouse

_WAREHOUSE_HELP = (
    "a folder, or 'postgres' for the database that DB_NAME, DB_PASSWORD and optionally DB_USER, "
    "DB_HOST and DB_PORT describe"
)
_INPUT_HELP = "a semicolon-separated file, a folder of them or a glob"


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aulario").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (ValueError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``aulario.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            returns_df = job.__annotations__.get("return") == "DataFrame"
            if (
                job.__module__ == module_info.name
                and returns_df
                and not name.startswith("_")
            ):
                jobs[name] = job
    return jobs


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, validate and store delivered files."""
    warehouse = _open_warehouse(spark, args)
    audit_dir = _resolve_audit_folder(spark, args)
    if args.multiline:
        if args.strict or args.detect_utf8:
            raise ValueError(
                "--multiline can't be combined with --strict or --detect-utf8"
            )
        release = read_csv_release(spark, args.input, multiline=True)
        loading.load_star(
            warehouse, loading.prepare_release(release, audit_dir), args.resume
        )
    else:
        options = {
            "strict": args.strict,
            "resume": args.resume,
            "detect_utf8": args.detect_utf8,
        }
        loading.load_files(spark, args.input, warehouse, audit_dir, **options)
    _show(inventory.row_counts(rows_stored=warehouse.star()), args)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert institutions, replace revised years and append new years in a Parquet warehouse."""
    warehouse = _open_existing_parquet_warehouse(spark, args.warehouse)
    delivery = read_files(spark, args.input, detect_utf8=args.detect_utf8)
    audit_dir = _resolve_audit_folder(spark, args)
    records = loading.admit_files(delivery, audit_dir, args.strict).records
    merges.upsert_institutions(warehouse, records)
    for label in args.replace_year:
        merges.replace_year(warehouse, records, label)
    merges.append_new_years(warehouse, records)
    _show(inventory.row_counts(rows_stored=warehouse.star()), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a warehouse, with a release applied, as plain tables that any tool can read."""
    warehouse = _open_warehouse(spark, args, must_exist=True)
    database = args.database or args.catalog or "aulario"
    refreshed = refresh_warehouse(spark, warehouse, args.input, args.edition, database)
    _show(refreshed.changes.groupBy("action").count(), args)
    _show(inventory.row_counts(rows_stored=refreshed.warehouse.star()), args)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a Parquet warehouse's dimensions from a release to restore referential integrity."""
    warehouse = _open_existing_parquet_warehouse(spark, args.warehouse)
    delivery = read_files(spark, args.input, detect_utf8=args.detect_utf8)
    records = loading.admit_files(
        delivery, _resolve_audit_folder(spark, args), args.strict
    ).records
    _show(repair_dimensions(warehouse, records).groupBy("action").count(), args)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count data quality issues that a load would accept, and save the affected input lines."""
    delivery = read_files(spark, args.input, detect_utf8=args.detect_utf8)
    _show(audit_damage(delivery, args.folder).files.orderBy("file_id"), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish and print the teacher-load, gender-share and trend reports."""
    star = _open_warehouse(spark, args, must_exist=True).star()
    folder = resolve_output_folder(spark, args.output, "reports")
    for report in reports.publish(
        star, folder, args.label, args.province, args.start
    ).values():
        _show(report, args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query dim_ubicacion, dim_institucion and fact_matricula in Spark SQL."""
    _open_warehouse(spark, args, must_exist=True).register_views()
    _show(spark.sql(args.query), args)


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the first rows, columns and header problems of delivered files."""
    delivery = read_files(spark, args.input, detect_utf8=args.detect_utf8)
    _show(exploration.preview(delivery).orderBy("file_id", "position"), args)
    _show(exploration.describe_files(delivery).orderBy("file_id", "position"), args)
    _show(exploration.audit_headers(delivery).filter("status != 'known'"), args)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each file from a landing folder exactly once."""
    job = FileIngestJob(spark, args.folder)
    job.start(args.landing, interval=args.interval).awaitTermination()
    _show(job.summary(), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a data folder."""
    options = {name: getattr(args, name) for name in _get_job_options(args.job)}
    result = args.job(spark, args.data_dir, **options)
    _show(store(result, args.save) if args.save else result, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aulario", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(handler: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    explore = add_command(_explore)
    load = add_command(_load)
    merge = add_command(_merge)
    audit = add_command(_audit)
    repair = add_command(_repair)
    for command in (explore, audit, load, merge, repair):
        command.add_argument("input", help=_INPUT_HELP)
        command.add_argument(
            "--detect-utf8",
            action="store_true",
            help="read files with a byte-order mark as UTF-8",
        )
    audit.add_argument(
        "folder", help="a new folder for the counts and the damaged lines"
    )
    for command in (load, merge, repair):
        command.add_argument("--audit", help="a new folder for what is set aside")
        command.add_argument(
            "--strict", action="store_true", help="let one bad row refuse its file"
        )
    for command in (merge, repair):
        command.add_argument("warehouse", help="the folder of an earlier load")
    merge.add_argument(
        "--replace-year",
        action="append",
        default=[],
        metavar="LABEL",
        help="reload this year too",
    )
    load.add_argument("warehouse", help=_WAREHOUSE_HELP)
    load.add_argument(
        "--resume", action="store_true", help="finish a load that was stopped"
    )
    load.add_argument(
        "--multiline",
        action="store_true",
        help="allow quoted line breaks; all headers must agree",
    )

    refresh = add_command(_refresh)
    refresh.add_argument("input", help=f"{_INPUT_HELP}; all headers must agree")
    refresh.add_argument("warehouse", help=_WAREHOUSE_HELP)
    refresh.add_argument("edition", help="a new folder for the refreshed tables")
    refresh.add_argument(
        "--database", help="where to name them; by default that of --catalog"
    )

    report = add_command(_report)
    report.add_argument("warehouse", help=_WAREHOUSE_HELP)
    report.add_argument("--output", help="a new folder for the reports")
    report.add_argument("--label", default=reports.REPORT_LABEL)
    report.add_argument("--province", default=reports.TREND_PROVINCE)
    report.add_argument("--start", default=reports.TREND_START)

    sql = add_command(_sql)
    sql.add_argument("warehouse", help=_WAREHOUSE_HELP)
    sql.add_argument("query")
    for command in (load, refresh, report, sql):
        command.add_argument(
            "--catalog",
            metavar="DATABASE",
            help="keep the folder's tables in Spark's catalog",
        )

    watch = add_command(_watch)
    watch.add_argument("landing", help="the folder in which files appear")
    watch.add_argument("folder", help="where the tables and the progress are kept")
    watch.add_argument(
        "--interval", help="keep running, and look this often, as in '1 minute'"
    )

    job_parsers = add_command(_run).add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs().items():
        job_parser = job_parsers.add_parser(name, help=job.__doc__.splitlines()[0])
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir")
        job_parser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        for option, default in _get_job_options(job).items():
            arg_type = str if default is None else type(default)
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", default=default, type=arg_type
            )
    return parser


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return the job's optional string and numeric parameters, with their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in ("str", "str | None", "int", "float")
    }


def _resolve_audit_folder(spark: SparkSession, args: argparse.Namespace) -> str:
    """Resolve the audit folder, by default a new one next to the tables to share their lifetime."""
    default_dir = (
        None
        if args.warehouse == "postgres"
        else f"{args.warehouse}/{unique_name('audit')}"
    )
    return resolve_output_folder(spark, args.audit or default_dir, "audit")


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace, must_exist: bool = False
) -> Warehouse:
    target = args.warehouse
    if args.catalog:
        if target == "postgres" or ParquetWarehouse(spark, target).exists():
            raise ValueError("--catalog needs a folder of its own")
        if must_exist and not Folder(spark, target).names():
            raise ValueError(f"There is no warehouse in {target}")
        return CatalogWarehouse(spark, args.catalog, target)
    if target != "postgres":
        return (
            _open_existing_parquet_warehouse(spark, target)
            if must_exist
            else ParquetWarehouse(spark, target)
        )
    overrides = {
        name: os.getenv(f"DB_{name.upper()}") for name in ("user", "host", "port")
    }
    connection = Connection.postgres(
        os.getenv("DB_NAME"),
        os.getenv("DB_PASSWORD"),
        **{name: value for name, value in overrides.items() if value},
    )
    return DatabaseWarehouse(spark, connection)


def _open_existing_parquet_warehouse(
    spark: SparkSession, path: str
) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(spark, path)
    if not warehouse.exists():
        raise ValueError(f"There is no warehouse in {path}")
    return warehouse


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=False)
