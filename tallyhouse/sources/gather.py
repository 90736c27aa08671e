"""Read all sources for a run, skipping optional sources that fail."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.lineage import (
    DATABASE_SOURCE,
    EXTRACT_JOB,
    add_lineage,
    union_sources,
)
from tallyhouse.schemas import API_PAGES, empty_frame
from tallyhouse.session import run_concurrently
from tallyhouse.sources.api_pages import API_SOURCE, read_api_records
from tallyhouse.sources.columns import passing_name
from tallyhouse.sources.csv_files import CSV_SOURCE, read_sales_csv
from tallyhouse.sources.database import Database, read_jdbc
from tallyhouse.sources.intake import REJECTS, IngestResult
from tallyhouse.storage.scratch import stage

logger = logging.getLogger(__name__)


class NoSourceError(RuntimeError):
    """Raised when none of a run's sources can be read."""


@dataclass(frozen=True)
class Source:
    """A named source of sales data.

    ``read`` must stage the data in the shared directory before returning, so that mid-scan
    failures surface immediately and the same rows are validated and published.
    """

    name: str
    read: Callable[[SparkSession], IngestResult]
    optional: bool


@dataclass(frozen=True)
class CombinedSources:
    """Combined records with lineage columns, rejects, and the reason for each skipped source."""

    records: DataFrame
    rejects: DataFrame
    skipped: dict[str, str]


def table_source(
    read: Callable[[SparkSession], DataFrame], name: str = DATABASE_SOURCE
) -> Source:
    """Create an optional source for already typed rows, such as a database table export."""

    def read_and_stage(spark: SparkSession) -> IngestResult:
        df = read(spark)
        renamed_df = df.toDF(*map(passing_name, df.columns))
        return IngestResult(
            stage(renamed_df, "source-table"), empty_frame(spark, REJECTS)
        )

    return Source(name, read_and_stage, optional=True)


def database_source(
    database: Database,
    table: str = "sales_transactions",
    key: str = "transaction_id",
    num_connections: int = 8,
) -> Source:
    """Create an optional source that reads a sales table over JDBC and lowercases column names."""

    def read(spark: SparkSession) -> DataFrame:
        df = read_jdbc(spark, database, table, key, num_connections)
        return df.toDF(*[name.lower() for name in df.columns])

    return table_source(read)


def csv_source(path: str) -> Source:
    """Create an optional source for the stores' CSV files."""

    def read(spark: SparkSession) -> IngestResult:
        records_df, rejects_df = read_sales_csv(spark, path)
        return IngestResult(records_df.drop("file_name"), rejects_df)

    return Source(CSV_SOURCE, read, optional=True)


def api_source(path: str) -> Source:
    """Create a required source for the Parquet table of landed API responses."""

    def read(spark: SparkSession) -> IngestResult:
        records_df, rejects_df = read_api_records(
            spark.read.schema(API_PAGES).parquet(path)
        )
        return IngestResult(records_df.drop("page_id", "record_no"), rejects_df)

    return Source(API_SOURCE, read, optional=False)


def _try_read_source(spark: SparkSession, source: Source) -> IngestResult | str:
    """Return the source's ingest result, or the failure reason if an optional source fails."""
    try:
        return source.read(spark)
    except (PySparkException, Py4JJavaError, OSError) as error:
        if not source.optional:
            raise
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        reason = message.strip().partition("\n")[0] or type(error).__name__
        logger.warning("Skipping source %s: %s", source.name, reason)
        return reason


def read_sources(
    spark: SparkSession,
    sources: Sequence[Source],
    run_time: datetime,
    job_name: str = EXTRACT_JOB,
) -> CombinedSources:
    """Read the sources concurrently, add lineage columns and union the results by column name.

    All columns are kept; columns missing from a source are filled with null.
    """
    results = run_concurrently(
        spark, *[partial(_try_read_source, spark, source) for source in sources]
    )
    record_dfs, reject_dfs, skipped = [], [], {}
    for source, result in zip(sources, results):
        if isinstance(result, IngestResult):
            record_dfs.append(
                add_lineage(result.records, run_time, job_name, source.name)
            )
            reject_dfs.append(result.rejects)
        else:
            skipped[source.name] = result
    if not record_dfs:
        raise NoSourceError(f"No source could be read: {skipped}")
    return CombinedSources(
        union_sources(record_dfs), union_sources(reject_dfs), skipped
    )
