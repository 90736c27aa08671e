"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.schemas import JOB_LOG, QUALITY_LOG, SALES_EXTRACTED
from tallyhouse.streaming import logs, sales
from tallyhouse.streaming.csv_ingest import CsvIngest, ingest_new_files
from tallyhouse.streaming.deliveries import run_available_now, read_parquet_stream
from tallyhouse.warehouse.specs import SALES_FACT
from tests import rows
from tests.rows import (
    crash_at,
    january,
    make_quality_log_entry,
    make_job_log_entry,
    lookup,
    nightly_run_time,
    sale,
    values,
)

# The second delivery has a late row, a duplicate from the first delivery, and a row that
# differs only in case.
SALES_DELIVERIES = [
    [sale(day=10), sale(day=10), sale(2, price=5, day=10), sale(None)],
    [sale(price=1, day=1), sale(day=10), sale(name="Bolt", day=10)],
    [sale(price=100, day=20), sale(price=1, day=1)],
]


def process_deliveries(job, schema, *deliveries, replayed=()):
    """Write each delivery to the landing directory and restart the job to process it.

    For indices in ``replayed``, the job first crashes after writing its output but before
    committing its checkpoint.
    """
    landing_dir = Path(job.root) / "landing"
    for index, delivery in enumerate(deliveries):
        rows.write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            delivery,
            schema,
        )
        stream_df = read_parquet_stream(job.spark, str(landing_dir), schema)
        if index in replayed:
            with crash_at(type(job), "take", after_call=True):
                run_available_now(job.writer(stream_df))
        run_available_now(job.writer(stream_df))


def test_daily_summary_counts_each_sale_once(spark, tmp_path):
    job = sales.DailySummaryStream(
        spark, str(tmp_path), lookup(spark, *[(2, "A", "x")] * 2)
    )
    process_deliveries(job, SALES_EXTRACTED, *SALES_DELIVERIES, replayed=[1])
    assert values(job.read()) == [
        (january(1), "Unknown", 1, 1, 1, 1, "daily"),
        (january(10), "A", 10, 2, 5, 5, "daily"),
        (january(10), "Unknown", 20, 2, 10, 10, "daily"),
        (january(20), "Unknown", 100, 1, 100, 100, "daily"),
    ]


def test_late_rows_update_running_totals_and_on_time_rows_rewrite_no_files(
    spark, tmp_path
):
    job = sales.RunningTotalsStream(spark, str(tmp_path))
    process_deliveries(job, SALES_EXTRACTED, *SALES_DELIVERIES[:2], replayed=[1])
    files_before = rows.data_files(f"{tmp_path}/totals")
    process_deliveries(job, SALES_EXTRACTED, SALES_DELIVERIES[2], SALES_DELIVERIES[0])
    assert values(job.read()) == [
        (1, nightly_run_time(1), 1, 1),
        (1, nightly_run_time(10), 20, 21),
        (1, nightly_run_time(20), 100, 121),
        (2, nightly_run_time(10), 5, 5),
    ]
    assert files_before.items() <= rows.data_files(f"{tmp_path}/totals").items()


def test_facts_load_exactly_once_and_invalid_rows_are_quarantined(
    spark, tmp_path, warehouse
):
    job = sales.FactStream(
        spark, str(tmp_path), lookup(spark, (2, "c" * 101, "x")), warehouse
    )
    process_deliveries(job, SALES_EXTRACTED, *SALES_DELIVERIES, replayed=[1])
    assert values(job.read(), "price") == [(1,), (10,), (10,), (100,)]
    assert job.read().select("sales_id").distinct().count() == 4
    reasons = values(warehouse.quarantine(SALES_FACT).read(), "reasons")
    assert reasons == [("does_not_fit:category",), ("not_null:product_id",)]


def test_quality_gate_failure_stops_fact_stream(spark, tmp_path, warehouse):
    job = sales.FactStream(spark, str(tmp_path), lookup(spark), warehouse)
    with pytest.raises(StreamingQueryException, match="timestamp_present"):
        process_deliveries(
            job, SALES_EXTRACTED, [sale(), sale(extraction_timestamp=None)]
        )
    assert job.read().isEmpty()


def test_status_board_orders_runs_by_start_time_and_id_not_arrival(spark, tmp_path):
    job = logs.StatusBoardStream(spark, str(tmp_path))
    columns = (
        "last_log_id",
        "last_status",
        "last_successful_run",
        "failures_since_success",
    )
    failures = [make_job_log_entry(log_id, 60, "failed") for log_id in (1, 3, 4)]
    process_deliveries(
        job, JOB_LOG, [*failures, make_job_log_entry(9, 0, "failed")], replayed=[0]
    )
    assert values(job.read(), *columns) == [(4, "failed", None, 4)]
    process_deliveries(
        job,
        JOB_LOG,
        [make_job_log_entry(2, 60), make_job_log_entry(5, 120, "SUCCESS")],
        [make_job_log_entry(8, -60)],
    )
    assert values(job.read(), *columns) == [(5, "SUCCESS", nightly_run_time(1, 3), 2)]


def test_late_failure_merges_two_retry_bursts(spark, tmp_path):
    def make_failed_runs(*minutes):
        return [make_job_log_entry(minute, minute, "failed") for minute in minutes]

    job = logs.RetryBurstStream(spark, str(tmp_path))
    columns = ("burst_start", "failed_runs", "retries_exhausted")
    process_deliveries(job, JOB_LOG, make_failed_runs(0, 0, 60, 120))
    assert values(job.read(), "failed_runs") == [(1,), (1,), (2,)]
    process_deliveries(
        job, JOB_LOG, make_failed_runs(59), make_failed_runs(30), replayed=[0]
    )
    assert values(job.read(), *columns) == [
        (nightly_run_time(1), 5, True),
        (nightly_run_time(1, 4), 1, False),
    ]


def test_hourly_counts_include_late_checks(spark, tmp_path):
    job = logs.QualityWindowStream(spark, str(tmp_path))
    initial_checks = [
        make_quality_log_entry(1, 0, "pass"),
        make_quality_log_entry(2, 60_000),
        make_quality_log_entry(3, None),
    ]
    late_checks = [
        make_quality_log_entry(4, 59.99, "warning"),
        make_quality_log_entry(5, 1, "PASS"),
    ]
    process_deliveries(job, QUALITY_LOG, initial_checks, late_checks, replayed=[1])
    hourly_counts = values(job.read().drop("check_type", "environment"))
    assert hourly_counts[0] == (nightly_run_time(1), 3, 1, 0, 1, Decimal("33.33"))
    assert [row[1:] for row in hourly_counts[1:]] == [(1, 0, 1, 0, 0)]


def test_gate_breach_alert_is_emitted_once_regardless_of_arrival_order(spark, tmp_path):
    job = logs.GateBreachStream(spark, str(tmp_path))
    assert job.read().isEmpty()
    deliveries = [
        (
            [make_job_log_entry(1, 0, minutes=10)],
            [make_quality_log_entry(1, 100), make_quality_log_entry(2, 10.001)],
        ),
        (
            [make_job_log_entry(2, 100), make_job_log_entry(3, 0, minutes=None)],
            [make_quality_log_entry(3, 10)],
        ),
        (
            [
                make_job_log_entry(4, 10, minutes=0),
                make_job_log_entry(5, 100, "failed"),
            ],
            [make_quality_log_entry(4, None)],
        ),
    ]
    for index, runs_and_checks in enumerate(deliveries):
        streams = []
        for name, schema, entries in zip(
            ("runs", "checks"), (JOB_LOG, QUALITY_LOG), runs_and_checks
        ):
            rows.write_rows(tmp_path / name / f"{index}.parquet", entries, schema)
            streams.append(read_parquet_stream(spark, str(tmp_path / name), schema))
        run_available_now(job.writer(*streams))
    assert values(job.read(), "log_id", "quality_id") == [(1, 3), (2, 1), (4, 3)]


def test_each_file_is_ingested_once_across_runs_and_a_crash(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target_dir = str(tmp_path / "target")
    landing_dir.mkdir()
    # Synthetic data; the last line is deliberately malformed.
    content = f"{rows.CSV_HEADER}\n1,1,bolt,1,1,x\n1,1,bolt,1,1,x\nbroken\n"
    (landing_dir / "a.csv").write_text(content)
    ingest_new_files(spark, str(landing_dir), target_dir)
    (landing_dir / "old copy.csv").write_text(content)
    os.utime(landing_dir / "old copy.csv", (10**9, 10**9))
    with crash_at(CsvIngest, "take", after_call=True):
        ingest_new_files(spark, str(landing_dir), target_dir)
    ingest_new_files(spark, str(landing_dir), target_dir)
    job = ingest_new_files(spark, str(landing_dir), target_dir)
    ingested_rows = values(job.read(), "file_name", "run_no")
    assert ingested_rows == [("a.csv", 1)] * 2 + [("old copy.csv", 2)] * 2
    assert values(job.rejects.read(), "source_position") == [(4,), (4,)]


def test_late_delivery_reads_only_its_date_and_rewrites_only_affected_weeks(
    spark, tmp_path
):
    job = sales.RunningTotalsStream(spark, str(tmp_path))
    process_deliveries(
        job, SALES_EXTRACTED, [sale(1, day=1), sale(2, day=15), sale(1, day=22)]
    )
    unaffected_partitions = [
        f"{tmp_path}/totals/week_start=2024-01-{day}" for day in ("01", "15")
    ]
    files_before = list(map(rows.data_files, unaffected_partitions))
    # Corrupt the deduplication state for other dates so that any attempt to read it fails.
    for path in rows.data_files(f"{tmp_path}/seen"):
        Path(path).write_bytes(b"x")
    process_deliveries(job, SALES_EXTRACTED, [sale(1, price=5, day=8)])
    assert values(job.read(), "product_id", "running_total") == [
        (1, 10),
        (1, 15),
        (1, 25),
        (2, 10),
    ]
    assert list(map(rows.data_files, unaffected_partitions)) == files_before
