"""Persistent job log, quality log and performance metrics, plus job run tracking.

Every run and every append reserves its ids and writes to its own partition, so earlier entries
are never rewritten and jobs that share the logs can run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import now, utc_timestamp_at
from tallyhouse.monitoring.runs import FAILED, RUNNING, SUCCESS, run_performance_metrics
from tallyhouse.operators.ordering import assign_surrogate_keys, get_max_key
from tallyhouse.quality.checks import enforce_results
from tallyhouse.schemas import (
    JOB_LOG,
    PERFORMANCE_METRICS,
    QUALITY_LOG,
    literal_frame,
    schema_of,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.catalog import create_database, register_table, table_name
from tallyhouse.storage.files import IdRangeAllocator
from tallyhouse.storage.tables import PartitionedTable
from tallyhouse.warehouse.specs import CREATED_BY

# Scheduled start of the nightly run, as an offset from midnight UTC.
NIGHTLY_START = timedelta(hours=2)


@dataclass(frozen=True)
class LogTable:
    """A log table partitioned by batch, whose first column is an increasing id."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, *batches: str) -> DataFrame:
        """Read the entries of the given batches, or all entries if none are given."""
        entries = (
            self._table.read_partitions(batches) if batches else self._table.read()
        )
        return entries.drop("batch")

    def last_id(self) -> int:
        """Return the highest used or reserved id, or 0. Scans the log only if none is reserved."""
        max_reserved_id = self._claims.highest()
        if max_reserved_id is None and self._table.exists():
            return get_max_key(self.read(), self.schema.names[0])
        return max_reserved_id or 0

    def claim_ids(self, count: int) -> int:
        """Reserve the next ``count`` ids exclusively for this writer and return the first."""
        return self._claims.claim(count, above=self.last_id())

    def put(self, entries: DataFrame, batch: str) -> None:
        """Import entries with externally assigned ids and advance the allocator past them."""
        self.replace(entries, batch)
        max_id = get_max_key(self.read(), self.schema.names[0])
        self._claims.announce(max_id, max_id)

    def replace(self, entries: DataFrame, batch: str) -> None:
        """Overwrite the batch's partition with entries whose ids are already reserved."""
        self._table.replace_partitions(entries.withColumn("batch", F.lit(batch)))

    def append(
        self, entries: DataFrame, batch: str, sequence_col: str, count: int
    ) -> None:
        """Append ``count`` entries, assigning the next ids by the 1-based ``sequence_col``.

        A batch that has already been written is skipped, so retries are idempotent.
        """
        if not self._table.has_written(batch):
            ids = F.col(sequence_col).cast("bigint") + (self.claim_ids(count) - 1)
            self._table.write_partition(
                batch, entries.withColumn(self.schema.names[0], ids)
            )

    def register(self, name: str) -> None:
        """Register the entries written so far as a catalog table."""
        register_table(self.spark, name, self.path, self._table.schema, "batch")

    @property
    def _claims(self) -> IdRangeAllocator:
        return IdRangeAllocator(self.spark, f"{self.path}/_ids")

    @property
    def _table(self) -> PartitionedTable:
        table_schema = schema_of(self.schema, batch="string")
        return PartitionedTable(self.spark, self.path, table_schema, "batch")


@dataclass
class JobRun:
    """A run in progress. The job sets ``records_processed`` before it ends."""

    log_id: int
    job_name: str
    environment: str
    quality_log: LogTable
    records_processed: int = 0

    def enforce(self, report: DataFrame, table: str) -> list[Row]:
        """Evaluate a table's quality report, log the results, and raise if a check failed."""
        results = report.collect()
        checks = literal_frame(
            report.sparkSession, [r.asDict() for r in results], report.schema
        )
        entries = _add_report_labels(checks, self.job_name, table, self.environment)
        log_df = entries.withColumn("check_timestamp", F.lit(now()))
        self.quality_log.append(
            log_df, f"run-{self.log_id}-{table}", "check_no", len(results)
        )
        return enforce_results(results)


def _add_report_labels(
    report: DataFrame, job_name: str, table: str, environment: str
) -> DataFrame:
    labels = {"job_name": job_name, "table_name": table, "environment": environment}
    return report.withColumns({name: F.lit(label) for name, label in labels.items()})


def record_daily_results(
    quality_log: LogTable,
    report: DataFrame,
    batch: str,
    job_name: str,
    table: str,
    environment: str,
    time_of_day: timedelta = NIGHTLY_START,
) -> None:
    """Backfill daily results in date and check order, timestamped at each day's nightly run."""
    numbered = assign_surrogate_keys(
        report, "entry_no", ["extraction_date", "check_no"]
    )
    timestamped = numbered.withColumn(
        "check_timestamp", utc_timestamp_at("extraction_date", time_of_day)
    )
    entries = _add_report_labels(timestamped, job_name, table, environment)
    quality_log.append(entries, batch, "entry_no", numbered.count())


@dataclass(frozen=True)
class RunLogs:
    """The job, quality and metrics log tables under one root directory."""

    spark: SparkSession
    root: str

    @property
    def jobs(self) -> LogTable:
        """The job log, with one entry per job attempt."""
        return LogTable(self.spark, f"{self.root}/etl_job_log", JOB_LOG)

    @property
    def quality(self) -> LogTable:
        """The data quality log, with one entry per check result."""
        return LogTable(self.spark, f"{self.root}/data_quality_log", QUALITY_LOG)

    @property
    def metrics(self) -> LogTable:
        """The metrics log, with the duration and throughput of each finished run."""
        return LogTable(
            self.spark, f"{self.root}/etl_performance_metrics", PERFORMANCE_METRICS
        )

    def register(self, database: str) -> None:
        """Register each log's current entries as a catalog table named after its directory."""
        create_database(self.spark, database, self.root)
        for log in (self.jobs, self.quality, self.metrics):
            log.register(table_name(database, log.path.rpartition("/")[2]))

    @contextmanager
    def record_job_run(
        self, job_name: str, job_type: str, environment: str
    ) -> Iterator[JobRun]:
        """Log a job as running on entry and record its outcome on exit. Errors are re-raised."""
        run = JobRun(self.jobs.claim_ids(1), job_name, environment, self.quality)
        start_entry = {
            "log_id": run.log_id,
            "job_name": job_name,
            "job_type": job_type,
            "start_timestamp": now(),
            "status": RUNNING,
            "records_processed": 0,
            "environment": environment,
            "created_by": CREATED_BY,
        }
        batch = f"run-{run.log_id}"

        def finalize_run(**outcome: object) -> None:
            end = max(now(), start_entry["start_timestamp"])
            entry = literal_frame(
                self.spark, [start_entry | outcome | {"end_timestamp": end}], JOB_LOG
            )
            metadata_cols = {"entry_no": F.lit(1), "created_timestamp": F.lit(end)}
            metrics_df = run_performance_metrics(entry).withColumns(metadata_cols)
            run_concurrently(
                self.spark,
                lambda: self.jobs.replace(entry, batch),
                lambda: self.metrics.append(metrics_df, batch, "entry_no", 1),
            )

        self.jobs.replace(literal_frame(self.spark, [start_entry], JOB_LOG), batch)
        try:
            yield run
        except BaseException as error:
            finalize_run(
                status=FAILED, error_message=f"{type(error).__name__}: {error}"
            )
            raise
        finalize_run(status=SUCCESS, records_processed=run.records_processed)
