"""Tests for run logging and the monitoring reports built on the logs."""

from __future__ import annotations

from threading import Barrier

import pytest

from tallyhouse.functions.times import now
from tallyhouse.monitoring import queries, sql, views
from tallyhouse.monitoring.check_results import quality_regressions
from tallyhouse.monitoring.logs import RunLogs, record_daily_results
from tallyhouse.quality.gates import validate_each_day, validate_extract
from tallyhouse.schemas import JOB_LOG, QUALITY_LOG, literal_frame
from tallyhouse.session import run_concurrently
from tests.comparison import assert_matches_sql
from tests.rows import (
    data_files,
    extracted,
    make_quality_log_entry,
    make_job_log_entry,
    nightly_run_time,
    sale,
    values,
)

SQL_BY_QUERY = {
    queries.job_status_summary: sql.JOB_STATUS_SUMMARY,
    queries.data_quality_summary: sql.DATA_QUALITY_SUMMARY,
    queries.record_quality_results: sql.RECORDED_RESULTS,
    queries.run_performance_metrics: sql.PERFORMANCE_METRICS,
    queries.slow_runs: sql.SLOW_RUNS,
    queries.monthly_worker_hours: sql.WORKER_HOURS,
    queries.failure_signatures: sql.FAILURE_SIGNATURES,
    queries.workflow_latency: sql.WORKFLOW_LATENCY,
    queries.job_outages: sql.JOB_OUTAGES,
    queries.missed_daily_runs: sql.MISSED_DAYS,
    queries.peak_concurrent_runs: sql.PEAK_RUNS,
    queries.quality_checks_per_run: sql.CHECKS_PER_RUN,
    queries.quality_regressions: sql.QUALITY_REGRESSIONS,
}


@pytest.fixture
def logs(spark, tmp_path):
    return RunLogs(spark, str(tmp_path))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_job_run_is_logged_as_running_then_updated_in_place(spark, logs):
    logs.jobs.put(literal_frame(spark, [make_job_log_entry(40, 0)], JOB_LOG), "history")
    files_before = data_files(logs.root)
    with logs.record_job_run("load-sales-data", "load", "dev") as run:
        assert values(logs.jobs.read(), "log_id", "status", "end_timestamp")[1:] == [
            (41, "running", None)
        ]
        run.records_processed = 2**40
    [completed_entry] = logs.jobs.read().filter("log_id = 41").collect()
    assert (completed_entry.status, completed_entry.records_processed) == (
        "success",
        2**40,
    )
    assert completed_entry.start_timestamp <= completed_entry.end_timestamp
    assert files_before.items() <= data_files(logs.root).items()


def test_job_failure_is_logged_and_reraised(logs):
    with pytest.raises(KeyError), logs.record_job_run(
        "load-sales-data", "load", "dev"
    ) as run:
        run.records_processed = 5
        raise KeyError("price")
    outcome = values(logs.jobs.read(), "status", "records_processed", "error_message")
    assert outcome == [("failed", 0, "KeyError: 'price'")]


def test_record_daily_results_is_idempotent(spark, logs):
    logs.quality.put(
        literal_frame(spark, [make_quality_log_entry(10, 0)], QUALITY_LOG), "history"
    )
    report_df = validate_each_day(extracted(spark, sale(day=1), sale(day=3)))
    for _ in range(2):
        record_daily_results(
            logs.quality, report_df, "january", "extract", "sales_extracted", "dev"
        )
    stored_rows = values(logs.quality.read(), "quality_id", "check_timestamp")
    assert stored_rows == list(
        zip(
            range(10, 20),
            [nightly_run_time(1)] * 5
            + [nightly_run_time(2)]
            + [nightly_run_time(3)] * 4,
        )
    )


def test_views_are_queryable_and_lookback_starts_at_midnight(spark):
    runs = [
        make_job_log_entry(1, -120),
        make_job_log_entry(2, -120.001),
        make_job_log_entry(3, 0, "running", None),
    ]
    views.create_job_status_view(
        literal_frame(spark, runs, JOB_LOG), nightly_run_time(31, 23)
    )
    summary_df = spark.sql(
        "SELECT total_runs, avg_duration_seconds FROM etl_job_status_summary"
    )
    assert values(summary_df) == [(2, 60)]

    statuses = ["pass", *["warning"] * 31]
    checks = [
        make_quality_log_entry(i, -120, status) for i, status in enumerate(statuses)
    ]
    views.create_data_quality_view(
        literal_frame(spark, checks, QUALITY_LOG), nightly_run_time(8, 23)
    )
    pass_rate_df = spark.sql(
        "SELECT string(pass_rate_percent) FROM data_quality_summary"
    )
    assert values(pass_rate_df) == [("3.13",)]


def test_pass_rate_drop_of_exactly_20_points_is_a_regression(spark):
    # In double precision, 0.6 - 0.4 is slightly less than 0.2.
    outcomes_by_check = {
        "exact": ("pppff", "ppfff"),
        "less": ("pppff", "pppffff"),
        "few": ("ppppp", "ffff"),
    }
    checks = [
        make_quality_log_entry(
            0, minute, {"p": "pass", "f": "fail"}[status_code], check_name=name
        )
        for name, outcomes in outcomes_by_check.items()
        for minute, status_codes in zip((-121, -120), outcomes)
        for status_code in status_codes
    ]
    regressions_df = quality_regressions(
        literal_frame(spark, checks, QUALITY_LOG), nightly_run_time(8)
    )
    assert values(regressions_df, "check_name", "recent_pass_rate") == [("exact", 0.4)]


def test_concurrent_runs_get_separate_log_entries_and_unique_ids(
    spark, logs, deployment
):
    barrier = Barrier(4)

    def run_job():
        barrier.wait()
        with logs.record_job_run("load-sales-data", "load", "dev") as run:
            barrier.wait()
            run.enforce(validate_extract(extracted(spark, sale())), "sales_extracted")

    run_concurrently(spark, *[run_job] * 4)
    report_df = views.health_report(logs, deployment.database, now())
    assert values(report_df, "view_name", "total_count")[0] == ("jobs", 4)
    expected_counts = {
        "etl_job_log": 4,
        "data_quality_log": 16,
        "etl_performance_metrics": 4,
    }
    for table, expected_count in expected_counts.items():
        ids = [
            row[0] for row in spark.table(f"{deployment.database}.{table}").collect()
        ]
        assert len(ids) == len(set(ids)) == expected_count
