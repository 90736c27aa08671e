"""The command line: one command per job, each of which prints its report as JSON."""

from __future__ import annotations

import importlib
import json
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.times import as_utc, now
from tallyhouse.monitoring.views import health_report
from tallyhouse.operators.lineage import EXTRACT_JOB
from tallyhouse.plans.deployment import Deployment
from tallyhouse.plans.extract import run_extract
from tallyhouse.plans.load import LOAD_JOB, load_transformed, run_load
from tallyhouse.plans.transform import TRANSFORM_JOB, run_transform
from tallyhouse.plans.workflow import JOB_TYPES, run_nightly
from tallyhouse.quality.checks import QualityError, enforce
from tallyhouse.session import build_session
from tallyhouse.sources import gather
from tallyhouse.sources.database import Database
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.sinks import write_files
from tallyhouse.streaming.csv_ingest import ingest_new_files
from tallyhouse.streaming.deliveries import run_available_now
from tallyhouse.streaming.jobs import STREAM_JOBS, stream_writer
from tallyhouse.warehouse.dimensions import seed_products
from tallyhouse.warehouse.faults import find_violations
from tallyhouse.warehouse.integrity import check_star_schema
from tallyhouse.warehouse.migration import add_reporting_columns
from tallyhouse.warehouse.repair import repair_warehouse
from tallyhouse.warehouse.star import MissingTableError, read_star_schema

logger = logging.getLogger(__name__)

# The password is read from the environment, since other users can see a process's arguments.
PASSWORD_ENV_VAR = "TALLYHOUSE_JDBC_PASSWORD"


def _build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    roots = (args.data_root, args.processed_root, args.warehouse_root)
    return Deployment(spark, args.database, *roots, args.environment, args.logs_root)


def _build_sources(args: Namespace) -> list[gather.Source]:
    sources = []
    if args.jdbc_url:
        login = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
        properties = dict(setting.split("=", 1) for setting in args.jdbc_property)
        database = Database(
            args.jdbc_url, properties | {k: v for k, v in login.items() if v}
        )
        sources.append(gather.database_source(database, args.jdbc_table))
    if args.csv:
        sources.append(gather.csv_source(args.csv))
    if args.api_pages:
        sources.append(gather.api_source(args.api_pages))
    return sources


def _read_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.PRODUCT_LOOKUP).parquet(args.lookup)


def _read_holidays(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schemas.HOLIDAYS).parquet(args.holidays)
        if args.holidays
        else None
    )


def extract(spark: SparkSession, args: Namespace) -> object:
    """Read the sources and publish the day's batch."""
    return run_extract(
        _build_deployment(spark, args),
        _build_sources(args),
        args.run_time,
        args.job_name,
    )


def transform(spark: SparkSession, args: Namespace) -> object:
    """Clean, label and enrich the extracted sales, and publish them with their summaries."""
    deployment = _build_deployment(spark, args)
    lookup = _read_lookup(spark, args)
    return run_transform(
        deployment, lookup, args.run_time, args.job_name, args.only_new
    )


def load(spark: SparkSession, args: Namespace) -> object:
    """Load the transformed sales into the star schema."""
    deployment = _build_deployment(spark, args)
    options = (
        args.run_time,
        _read_holidays(spark, args),
        args.job_name,
        args.replace_day,
    )
    if args.source_table:
        return run_load(deployment, spark.table(args.source_table), *options)
    return load_transformed(deployment, *options, args.only_new)


def nightly(spark: SparkSession, args: Namespace) -> object:
    """Run extract, transform and load in turn. Give the same run time again to resume."""
    deployment = _build_deployment(spark, args)
    lookup = _read_lookup(spark, args)
    sources = _build_sources(args)
    holidays = _read_holidays(spark, args)
    options = {"stop_after": args.stop_after, "only_new": args.only_new}
    return run_nightly(deployment, sources, lookup, args.run_time, holidays, **options)


def seed(spark: SparkSession, args: Namespace) -> None:
    """Insert submitted products that the product dimension lacks."""
    submissions = spark.read.schema(schemas.PRODUCT_SUBMISSIONS).parquet(
        args.submissions
    )
    warehouse = _build_deployment(spark, args).warehouse
    seed_products(warehouse, submissions, args.run_time, args.only_if_empty)


def check(spark: SparkSession, args: Namespace) -> object:
    """Check the keys, dimensions and summaries of a stored warehouse."""
    star = read_star_schema(spark, args.warehouse_root)
    if args.faults:
        write_files(find_violations(star), args.faults)
    results = enforce(check_star_schema(star))
    return [result.asDict() for result in results]


def repair(spark: SparkSession, args: Namespace) -> object:
    """Write a sound copy of a damaged warehouse, and count the keys that changed per table."""
    changes = repair_warehouse(spark, args.warehouse_root, args.target, args.run_time)
    return dict(changes.groupBy("table_name").count().collect())


def health(spark: SparkSession, args: Namespace) -> None:
    """Show both health views over a deployment's own logs in full, a line of JSON per row."""
    report = health_report(
        _build_deployment(spark, args).logs, args.database, args.run_time
    )
    for (line,) in report.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line)


def migrate(spark: SparkSession, args: Namespace) -> object:
    """Add the reporting columns that a fact table lacks."""
    return {"added_columns": add_reporting_columns(spark, args.table)}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Take the CSV files of a landing folder that no earlier run has taken."""
    ingest_new_files(spark, args.landing, args.target)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from Parquet files as they land."""
    writer = stream_writer(spark, args.job, args.landing, args.target, args.lookup)
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def query(spark: SparkSession, args: Namespace) -> object:
    """Run a query on a snapshot of the input tables, and write or show its result."""
    with scratch_scope(spark):
        result = args.query(spark, args.data_dir)
        if args.output:
            return {"rows_written": write_files(result, args.output, args.format)}
        result.show()
    return None


def _moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _snapshot_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tallyhouse.{package}.queries"), function
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise ArgumentTypeError(f"there is no query named {name}") from error


def _build_deployment_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--database", required=True, help="catalog database of the tables"
    )
    options.add_argument(
        "--data-root", required=True, help="folder of the extracted sales"
    )
    options.add_argument(
        "--processed-root", required=True, help="folder of the transformed sales"
    )
    options.add_argument(
        "--warehouse-root", required=True, help="folder of the star and the logs"
    )
    options.add_argument(
        "--logs-root", help="folder of logs that several deployments share"
    )
    options.add_argument(
        "--environment", required=True, help="such as dev, staging or prod"
    )
    options.add_argument(
        "--run-time", type=_moment, default=now(), help="ISO time, by default now"
    )
    return options


def _build_source_parser() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument(
        "--jdbc-url", help=f"source database; password in {PASSWORD_ENV_VAR}"
    )
    options.add_argument("--jdbc-user")
    options.add_argument(
        "--jdbc-property", action="append", default=[], metavar="NAME=VALUE"
    )
    options.add_argument("--jdbc-table", default="sales_transactions")
    options.add_argument("--csv", help="folder or glob of the stores' CSV files")
    options.add_argument("--api-pages", help="Parquet table of landed API responses")
    return options


def build_parser() -> ArgumentParser:
    """The parser of all commands. The chosen one is left in ``run``."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Nightly sales processing on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(run.__name__, help=run.__doc__, parents=parents)
        added.set_defaults(run=run)
        return added

    _add_nightly_commands(command)
    _add_other_commands(command)
    return parser


def _add_nightly_commands(command: Callable[..., ArgumentParser]) -> None:
    deployment = _build_deployment_parser()
    sources = _build_source_parser()
    extracting = command(extract, deployment, sources)
    extracting.add_argument("--job-name", default=EXTRACT_JOB)

    transforming = command(transform, deployment)
    transforming.add_argument("--job-name", default=TRANSFORM_JOB)

    loading = command(load, deployment)
    loading.add_argument("--job-name", default=LOAD_JOB)
    loading.add_argument(
        "--source-table", help="by default the deployment's transformed sales"
    )
    loading.add_argument(
        "--replace-day", type=date.fromisoformat, action="append", default=[]
    )

    workflow = command(nightly, deployment, sources)
    workflow.add_argument("--stop-after", choices=JOB_TYPES, default="load")
    for job in (transforming, workflow):
        job.add_argument(
            "--lookup", required=True, help="Parquet table of the product list"
        )
    for job in (transforming, loading, workflow):
        job.add_argument(
            "--only-new", action="store_true", help="pass over earlier days"
        )
    for job in (loading, workflow):
        job.add_argument("--holidays", help="Parquet table of holidays")


def _add_other_commands(command: Callable[..., ArgumentParser]) -> None:
    seeding = command(seed, _build_deployment_parser())
    seeding.add_argument("submissions", help="Parquet table of submitted products")
    seeding.add_argument("--only-if-empty", action="store_true")

    command(health, _build_deployment_parser())
    checking = command(check)
    repairing = command(repair)
    for each in (checking, repairing):
        each.add_argument(
            "warehouse_root", help="folder of the star schema, or of its export"
        )
    checking.add_argument(
        "--faults", help="folder to replace with a list of the offending keys"
    )
    repairing.add_argument("target", help="folder for the repaired star schema")
    repairing.add_argument("--run-time", type=_moment, default=now(), help="ISO time")
    command(migrate).add_argument("table", help="catalog name of the fact table")

    ingesting = command(ingest)
    ingesting.add_argument("landing", help="folder in which the CSV files land")
    ingesting.add_argument(
        "target", help="folder for the records, the rejects and the progress"
    )

    streaming = command(stream)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument("landing", help="folder with one subfolder per input table")
    streaming.add_argument("target", help="folder for the job's tables and progress")
    streaming.add_argument(
        "--lookup", help="Parquet table of the product list, for sales jobs"
    )
    streaming.add_argument(
        "--follow", action="store_true", help="keep waiting for more files"
    )

    querying = command(query)
    querying.add_argument(
        "query", type=_snapshot_query, help="such as reports.top_products"
    )
    querying.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    querying.add_argument("--output", help="folder to replace with the result")
    querying.add_argument("--format", default="parquet", help="parquet or csv")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a check failed or the input could not be read."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        report = args.run(build_session(f"tallyhouse-{args.run.__name__}"), args)
    except (QualityError, gather.NoSourceError, MissingTableError) as error:
        logger.error("%s", error)
        return 1
    if report is not None:
        print(json.dumps(report, default=asdict))
    return 0
