"""Job status and data quality summary views for dashboards and ad-hoc SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.monitoring.check_results import data_quality_summary
from tallyhouse.monitoring.logs import RunLogs
from tallyhouse.monitoring.runs import job_status_summary

JOB_STATUS_VIEW = "etl_job_status_summary"
DATA_QUALITY_VIEW = "data_quality_summary"


def create_job_status_view(job_log: DataFrame, as_of: datetime) -> DataFrame:
    """Create and return a temp view summarizing the last 30 days of the job log."""
    job_status_summary(job_log, as_of).createOrReplaceTempView(JOB_STATUS_VIEW)
    return job_log.sparkSession.table(JOB_STATUS_VIEW)


def create_data_quality_view(quality_log: DataFrame, as_of: datetime) -> DataFrame:
    """Create and return a temp view summarizing the last 7 days of the quality log."""
    data_quality_summary(quality_log, as_of).createOrReplaceTempView(DATA_QUALITY_VIEW)
    return quality_log.sparkSession.table(DATA_QUALITY_VIEW)


def health_report(logs: RunLogs, database: str, as_of: datetime) -> DataFrame:
    """Register a deployment's logs and both summary views, and return the union of the views.

    ``view_name`` is ``jobs`` or ``quality``, and ``subject`` is the job or table name.
    """
    logs.register(database)
    jobs = create_job_status_view(logs.jobs.read(), as_of).selectExpr(
        "'jobs' AS view_name",
        "job_name AS subject",
        "environment",
        "total_runs AS total_count",
        "successful_runs AS good_count",
        "failed_runs AS failed_count",
        "avg_duration_seconds",
    )
    quality = create_data_quality_view(logs.quality.read(), as_of).selectExpr(
        "'quality' AS view_name",
        "table_name AS subject",
        "check_type",
        "environment",
        "total_checks AS total_count",
        "passed_checks AS good_count",
        "failed_checks AS failed_count",
        "warning_checks",
        "pass_rate_percent",
    )
    return quality.unionByName(jobs, allowMissingColumns=True)
