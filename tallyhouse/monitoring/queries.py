"""The monitoring jobs, run on a snapshot of the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.monitoring import check_results, runs, timelines, views
from tallyhouse.monitoring.logs import record_daily_results
from tallyhouse.operators.lineage import EXTRACT_JOB
from tallyhouse.plans.deployment import EXTRACTED_TABLE, Deployment
from tallyhouse.quality.gates import validate_each_day
from tallyhouse.snapshot import EXTRACT_TIME, read_input
from tallyhouse.storage.catalog import read_table, write_table


def _read_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "etl_job_log")


def _read_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "data_quality_log")


def job_status_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the job status view: runs, outcomes, mean duration and last success over 30 days."""
    return views.create_job_status_view(_read_job_log(spark, data_dir), as_of)


def data_quality_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the data quality view: check outcomes and pass rates over seven days."""
    return views.create_data_quality_view(_read_quality_log(spark, data_dir), as_of)


def record_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every day of the history, append the results to the quality log and return them."""
    deployment = Deployment.scratch(spark)
    batch = "validated-days"
    log = deployment.logs.quality
    log.put(_read_quality_log(spark, data_dir), "history")
    report = validate_each_day(read_input(spark, data_dir, EXTRACTED_TABLE))
    record_daily_results(
        log, report, batch, EXTRACT_JOB, EXTRACTED_TABLE, deployment.environment
    )
    return log.read(batch)


def run_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register each finished run's duration and throughput, and return the table."""
    warehouse = Deployment.scratch(spark).warehouse
    table = "etl_performance_metrics"
    metrics = runs.run_performance_metrics(_read_job_log(spark, data_dir))
    write_table(metrics, warehouse.database, table, f"{warehouse.root}/{table}")
    return read_table(spark, warehouse.database, table)


def slow_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return finished or in-progress runs that exceed their environment's duration limit."""
    return runs.slow_runs(_read_job_log(spark, data_dir), as_of)


def monthly_worker_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly worker hours per job, in total and for failed runs."""
    return runs.worker_hours(_read_job_log(spark, data_dir))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs by normalized error message."""
    return runs.failure_signatures(_read_job_log(spark, data_dir))


def workflow_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful load with its upstream runs and end-to-end latency."""
    return timelines.workflow_latency(_read_job_log(spark, data_dir))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their time to recovery."""
    return timelines.job_outages(_read_job_log(spark, data_dir))


def missed_daily_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the past dates on which a daily production job had no successful run."""
    return timelines.missed_daily_runs(
        _read_job_log(spark, data_dir), as_of.date() - timedelta(days=1)
    )


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak run concurrency per environment and day, for cluster sizing."""
    return timelines.peak_concurrent_runs(_read_job_log(spark, data_dir))


def quality_checks_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checks per run, to find runs that had none or succeeded despite failed checks."""
    quality_log = _read_quality_log(spark, data_dir)
    return check_results.quality_checks_per_run(
        _read_job_log(spark, data_dir), quality_log
    )


def quality_regressions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return checks whose pass rate in the last week fell well below the prior four weeks' rate."""
    return check_results.quality_regressions(_read_quality_log(spark, data_dir), as_of)
