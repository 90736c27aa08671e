"""Job health, performance and failure metrics that do not depend on run order."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tallyhouse.functions.money import divide_to_cents, divide_truncated
from tallyhouse.monitoring.limits import (
    DURATION_LIMITS,
    WORKERS,
    duration_limit,
    worker_count,
)

# Run status values, as stored in the job log.
RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"

# Key columns that identify a job: the same job runs independently in each environment.
JOB_KEYS = ("job_name", "environment")


def succeeded() -> Column:
    """Return a predicate for successful runs. The status must match exactly."""
    return F.col("status") == SUCCESS


def failed() -> Column:
    """Return a predicate for failed runs. The status must match exactly."""
    return F.col("status") == FAILED


def run_duration_seconds() -> Column:
    """Return a run's duration in fractional seconds, or null while it is in progress."""
    return times.seconds_between("start_timestamp", "end_timestamp")


def job_status_summary(
    job_log: DataFrame, as_of: datetime, lookback_days: int = 30
) -> DataFrame:
    """Summarize runs, outcomes, mean duration and last success per job.

    The window starts at midnight UTC, ``lookback_days`` days before ``as_of``.
    """
    cutoff_date = times.as_utc(as_of).date() - timedelta(days=lookback_days)
    start = F.col("start_timestamp")
    return (
        job_log.filter(start >= times.timestamp_literal(cutoff_date))
        .groupBy(*JOB_KEYS)
        .agg(
            F.count("*").alias("total_runs"),
            F.count_if(succeeded()).alias("successful_runs"),
            F.count_if(failed()).alias("failed_runs"),
            F.avg(run_duration_seconds()).alias("avg_duration_seconds"),
            F.max(start).alias("last_run_time"),
            F.max(F.when(succeeded(), start)).alias("last_successful_run"),
        )
    )


def run_performance_metrics(job_log: DataFrame) -> DataFrame:
    """Compute the duration in whole seconds and the throughput of each finished run.

    Host metrics are not collected, so the CPU and memory columns are null.
    """
    micros = times.micros_between("start_timestamp", "end_timestamp")
    seconds = divide_truncated(micros, F.lit(times.MICROS_PER_SECOND))
    throughput = divide_to_cents("records_processed", seconds).try_cast("decimal(10,2)")
    return job_log.filter(F.col("end_timestamp").isNotNull()).select(
        "log_id",
        *JOB_KEYS,
        times.utc_date("start_timestamp").alias("execution_date"),
        seconds.alias("duration_seconds"),
        throughput.alias("records_per_second"),
        F.lit(None).cast("decimal(5,2)").alias("cpu_usage_percent"),
        F.lit(None).cast("int").alias("memory_usage_mb"),
    )


def slow_runs(
    job_log: DataFrame, as_of: datetime, limits: Mapping[str, int] = DURATION_LIMITS
) -> DataFrame:
    """Return runs that exceed their environment's duration limit.

    In-progress runs are measured up to ``as_of``.
    """
    end = F.coalesce("end_timestamp", times.timestamp_literal(as_of))
    return job_log.select(
        "log_id",
        *JOB_KEYS,
        "status",
        times.seconds_between("start_timestamp", end).alias("duration_seconds"),
        duration_limit(limits).alias("threshold_seconds"),
        F.isnull("end_timestamp").alias("is_open"),
    ).filter("duration_seconds > threshold_seconds")


def worker_hours(job_log: DataFrame, workers: Mapping[str, int] = WORKERS) -> DataFrame:
    """Compute monthly worker hours per job, in total and for failed runs.

    In-progress runs and runs with a zero or negative duration are excluded.
    """
    hours = run_duration_seconds() * worker_count(workers) / 3600
    month = times.month_start(times.utc_date("start_timestamp"))
    return (
        job_log.filter("end_timestamp > start_timestamp")
        .groupBy(month.alias("month_start"), *JOB_KEYS)
        .agg(
            F.count("*").alias("finished_runs"),
            F.sum(hours).alias("worker_hours"),
            F.sum(F.when(failed(), hours).otherwise(0)).alias("failed_worker_hours"),
        )
    )


def error_signature(message_col: str = "error_message") -> Column:
    """Return a message's first line, replacing quoted names with ``?`` and numbers with ``#``."""
    first_line = F.substring_index(F.coalesce(message_col, F.lit("")), "\n", 1)
    return F.regexp_replace(
        F.regexp_replace(first_line, "'[^']*+'", "?"), "[0-9]+", "#"
    )


def failure_signatures(job_log: DataFrame) -> DataFrame:
    """Summarize failed runs by job type and error signature."""
    return (
        job_log.filter(failed())
        .groupBy("job_type", error_signature().alias("signature"))
        .agg(
            F.count("*").alias("failed_runs"),
            F.count_distinct("job_name").alias("job_count"),
            F.min("start_timestamp").alias("first_seen"),
            F.max("start_timestamp").alias("last_seen"),
        )
    )
