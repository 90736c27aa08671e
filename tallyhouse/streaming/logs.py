"""Streaming jobs that monitor the ETL job log and the data quality log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.monitoring.check_results import outcome_counts
from tallyhouse.monitoring.incidents import (
    gate_breaches,
    retry_bursts,
    status_board,
    telling_runs,
)
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import empty_frame, schema_of
from tallyhouse.storage.files import exists
from tallyhouse.streaming.deliveries import MicroBatchJob, is_due

_RUNS_SCHEMA = schema_of(
    job_name="string",
    environment="string",
    start_timestamp="timestamp",
    log_id="long",
    status="string",
)

_STATUS_BOARD_SCHEMA = schema_of(
    job_name="string",
    environment="string",
    last_log_id="long",
    last_status="string",
    last_run_time="timestamp",
    last_successful_run="timestamp",
    failures_since_success="long",
)

_RETRY_BURSTS_SCHEMA = schema_of(
    job_name="string",
    job_type="string",
    environment="string",
    burst_start="timestamp",
    last_start="timestamp",
    failed_runs="long",
    max_retries="integer",
    retries_exhausted="boolean",
)

_HOURLY_QUALITY_SCHEMA = schema_of(
    window_start="timestamp",
    check_type="string",
    environment="string",
    total_checks="long",
    passed_checks="long",
    failed_checks="long",
    warning_checks="long",
    pass_rate_percent="decimal(5,2)",
)

_ALERTS_SCHEMA = schema_of(
    log_id="long",
    quality_id="long",
    job_name="string",
    environment="string",
    table_name="string",
    check_name="string",
    check_timestamp="timestamp",
)


class StatusBoardStream(MicroBatchJob):
    """Tracks each job's latest run, latest success and number of failures since that success."""

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        runs = self.table("telling_runs", _RUNS_SCHEMA)
        if is_due(runs, batch_id):
            runs.write(
                telling_runs(
                    runs.read().unionByName(batch_df.select(_RUNS_SCHEMA.names))
                )
            )
        self.table("board", _STATUS_BOARD_SCHEMA).write(status_board(runs.read()))

    def read(self) -> DataFrame:
        return self.table("board", _STATUS_BOARD_SCHEMA).read()


class RetryBurstStream(MicroBatchJob):
    """Tracks failure bursts per job. A late-arriving failure that bridges two bursts merges them."""

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        bursts = self.table("bursts", _RETRY_BURSTS_SCHEMA)
        if is_due(bursts, batch_id):
            bursts.write(retry_bursts(batch_df, known=bursts.read()))

    def read(self) -> DataFrame:
        return self.table("bursts", _RETRY_BURSTS_SCHEMA).read()


class QualityWindowStream(MicroBatchJob):
    """Aggregates quality check outcomes by UTC hour, check type and environment.

    Spark keeps the counts in streaming state (a few rows per hour) and emits only updated rows.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hour_window = F.window("check_timestamp", "1 hour")
        counts_df = stream_df.groupBy(hour_window, "check_type", "environment").agg(
            *outcome_counts()
        )
        return super().writer(
            counts_df.withColumn("window_start", F.col("window.start"))
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["window_start", "check_type", "environment"]
        self.table("hours", _HOURLY_QUALITY_SCHEMA).write(
            upsert(self.read(), batch_df.select(_HOURLY_QUALITY_SCHEMA.names), key_cols)
        )

    def read(self) -> DataFrame:
        return self.table("hours", _HOURLY_QUALITY_SCHEMA).read()


@dataclass(frozen=True)
class GateBreachStream:
    """Appends an alert for every run that reports success despite a failed quality check.

    Either side of the stream-stream join may arrive arbitrarily late, so Spark keeps successful
    runs and failed checks in join state. The file sink commits each micro-batch exactly once.
    """

    spark: SparkSession
    root: str

    def writer(self, job_log: DataFrame, quality_log: DataFrame) -> DataStreamWriter:
        """Build the writer. Pass it to ``run_available_now`` or ``start`` it to run continuously."""
        writer = gate_breaches(job_log, quality_log).writeStream.format("parquet")
        return writer.options(
            path=self._path, checkpointLocation=f"{self.root}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Read all alerts written so far."""
        if not exists(self.spark, self._path):
            return empty_frame(self.spark, _ALERTS_SCHEMA)
        return self.spark.read.schema(_ALERTS_SCHEMA).parquet(self._path)

    @property
    def _path(self) -> str:
        return f"{self.root}/alerts"
