"""Hand-calculated test cases covering ties, nulls and boundary values in the reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions.times import utc
from tallyhouse.monitoring import queries as monitoring
from tallyhouse.quality import queries as quality
from tallyhouse.reports import queries as reports
from tallyhouse.sources import queries as sources
from tallyhouse.warehouse import queries as warehouse
from tests.rows import (
    CSV_HEADER,
    NAN,
    january,
    make_quality_log_entry,
    make_job_log_entry,
    nightly_run_time,
    sale,
    values,
    write_snapshot,
)

FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted rows."""

    def run_query(query, columns, sales=(), **tables):
        snapshot_dir = write_snapshot(tmp_path, sales_extracted=sales, **tables)
        return values(query(spark, snapshot_dir), *columns.split())

    return run_query


def listed(*rows):
    return [dict(zip(("product_id", "category", "supplier"), row)) for row in rows]


def make_csv_file_rows(file_name, hour, *records):
    lines = enumerate([CSV_HEADER, *records], start=1)
    file_metadata = {"file_name": file_name, "arrived_at": nightly_run_time(1, hour)}
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


def test_top_products_rounds_before_summing_and_breaks_ties_by_id(run):
    sales = [
        sale(2, price=1.01),
        sale(1, price=1.005),
        sale(3, price=1.004),
        sale(4, price=1e10),
    ]
    ranked = run(
        reports.top_products, "revenue_rank product_id product_total_revenue", sales
    )
    assert ranked == [(1, 1, Decimal("1.01")), (2, 2, Decimal("1.01")), (3, 3, 1)]


def test_category_share_denominator_includes_products_outside_top_five(run):
    ranked = run(
        reports.top_products_by_category,
        "product_id revenue_share",
        map(sale, range(8)),
    )
    assert ranked == [(product_id, 0.125) for product_id in range(5)]


def test_abc_class_upper_bounds_are_inclusive(run):
    sales = [sale(1, price=80), sale(2, price=15), sale(3, price=5)]
    classes = run(reports.product_abc_classes, "cumulative_revenue abc_class", sales)
    assert classes == [(80, "A"), (95, "B"), (100, "C")]


def test_calendar_rollup_counts_distinct_products_across_months(run):
    sales = [sale(), sale(extraction_date=FEBRUARY)]
    periods = run(
        reports.sales_calendar_rollup, "period_level revenue product_count", sales
    )
    totals = [
        ("all", 20, 1),
        *[("month", 10, 1)] * 2,
        ("quarter", 20, 1),
        ("year", 20, 1),
    ]
    assert periods == sorted(totals * 2)


def test_supplier_growth_is_null_after_month_without_sales(run):
    sales = [
        sale(extraction_date=date(2023, 12, 31)),
        sale(price=30),
        sale(extraction_date=MARCH),
    ]
    months = run(reports.supplier_monthly_revenue, "month_start growth_ratio", sales)
    assert [growth for _, growth in months] == [None, 3, None]


def test_revenue_trend_averages_only_days_in_range_and_resets_month_to_date(run):
    sales = [sale(price=6, day=30), sale(price=3, extraction_date=FEBRUARY)]
    days = run(
        reports.category_revenue_trend,
        "extraction_date average_7d month_to_date",
        sales,
    )
    assert [day[1:] for day in days] == [(6, 6), (3, 6), (3, 3)]


def test_saturday_holiday_counts_once_and_not_as_weekend(run):
    sales = [sale(day=day) for day in (1, 6, 7)]
    holidays = [{"holiday_date": january(6)}] * 2
    columns = "day_type calendar_days avg_daily_revenue"
    day_types = run(
        reports.sales_by_day_type, columns, sales, holiday_calendar=holidays
    )
    assert day_types == [("holiday", 1, 10), ("weekend", 1, 10), ("workday", 5, 2)]


def test_sales_are_late_at_two_days_and_malformed_or_future_dates_are_null(run):
    created_dates = ("2024-01-03", "2024-01-04", "2024-01-06", "2024-1-4")
    sales = [sale(day=5, date_created=date_str) for date_str in created_dates]
    days = run(
        reports.late_sales_by_sale_date, "sale_date transaction_count late_count", sales
    )
    assert days == [(None, 2, 0), (january(3), 1, 1), (january(4), 1, 0)]


def test_tier_lower_bounds_are_exclusive(run):
    sales = [sale(price=50, quantity=quantity) for quantity in (10, 11, 20, 21)]
    columns = "price_category basic_count standard_count premium_count"
    assert run(reports.price_tier_mix, columns, sales) == [("Medium", 1, 2, 1)]


def test_revenue_bridge_separates_volume_and_price_effects(run):
    sales = [
        sale(1, quantity=2),
        sale(2, price=7),
        sale(3, price=4, extraction_date=FEBRUARY),
    ]
    sales.append(sale(1, price=12, quantity=3, extraction_date=FEBRUARY))
    assert run(reports.revenue_change_bridge, "", sales) == [
        ("Unknown", 27, 40, 4, 7, 10, 6)
    ]


def test_products_are_grouped_transitively_by_name_ignoring_placeholders(run):
    products = [
        (3, "a"),
        (2, " A "),
        (2, "b"),
        (1, "b"),
        (4, None),
        (5, None),
        (4, ""),
        (5, ""),
    ]
    sales = [sale(*product) for product in products]
    groups = run(
        reports.product_identity_groups, "product_id group_id group_size", sales
    )
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_run_is_slow_only_above_environment_threshold(run):
    durations = [
        ("dev", 30),
        ("dev", 30.01),
        ("prod", 120),
        ("PROD", 61),
        ("prod", None),
    ]
    log = [
        make_job_log_entry(i, 0, minutes=m, environment=env)
        for i, (env, m) in enumerate(durations)
    ]
    slow_runs = run(
        monitoring.slow_runs, "log_id threshold_seconds is_open", etl_job_log=log
    )
    assert slow_runs == [(1, 1800, False), (3, 3600, False), (4, 7200, True)]


def test_durations_truncate_toward_zero_and_throughput_rounds_half_up(run):
    durations = enumerate([8.9 / 60, 0.9 / 60, -1.9 / 60, None])
    log = [
        make_job_log_entry(i, 0, minutes=minutes, records_processed=1)
        for i, minutes in durations
    ]
    columns = "log_id duration_seconds records_per_second"
    metrics = run(monitoring.run_performance_metrics, columns, etl_job_log=log)
    assert metrics == [(0, 8, Decimal("0.13")), (1, 0, None), (2, -1, None)]


def test_worker_hours_scale_with_cluster_size(run):
    log = [
        make_job_log_entry(1, 0, minutes=30),
        make_job_log_entry(2, 60, "failed", minutes=6),
    ]
    columns = "worker_hours failed_worker_hours"
    assert run(monitoring.monthly_worker_hours, columns, etl_job_log=log) == [(6, 1)]


def test_failure_signatures_mask_quoted_text_and_numbers(run):
    messages = enumerate(["no 'a1' at 12\nmore", "no '' at 7", "it's 5", None])
    log = [
        make_job_log_entry(i, 0, "failed", error_message=message)
        for i, message in messages
    ]
    signatures = run(
        monitoring.failure_signatures, "signature failed_runs", etl_job_log=log
    )
    assert signatures == [("", 1), ("it's #", 1), ("no ? at #", 2)]


def test_load_matches_upstream_runs_completed_by_its_start_time(run):
    steps = enumerate(
        [("extract", 0), ("extract", 0), ("transform", 1), ("load", 2), ("load", 1)]
    )
    log = [
        make_job_log_entry(i, start, job_type=stage, job_name=f"{stage}-x")
        for i, (stage, start) in steps
    ]
    columns = "load_log_id extract_log_id latency_seconds"
    latencies = run(monitoring.workflow_latency, columns, etl_job_log=log)
    assert latencies == [(3, 1, 180), (4, None, None)]


def test_only_successful_run_ends_outage(run):
    statuses = enumerate(["failed", "timeout", "failed", "success", "failed"])
    log = [make_job_log_entry(i, i, status) for i, status in statuses]
    columns = "first_log_id failed_runs recovery_seconds"
    assert run(monitoring.job_outages, columns, etl_job_log=log) == [
        (0, 2, 240),
        (4, 1, None),
    ]


def test_day_without_successful_run_is_missed_regardless_of_attempts(run):
    daily_statuses = {1: "success", 2: "failed"}.items()
    log = [
        make_job_log_entry(day, 0, status, start_timestamp=utc(2024, 3, day))
        for day, status in daily_statuses
    ]
    missed_runs = run(
        monitoring.missed_daily_runs, "attempts last_success_date", etl_job_log=log
    )
    assert missed_runs == [(0, MARCH), (1, MARCH)]


def test_back_to_back_runs_are_not_concurrent(run):
    log = [
        make_job_log_entry(i, start, minutes=60)
        for i, start in enumerate([0, 60, 60, 120, 120])
    ]
    peaks = run(
        monitoring.peak_concurrent_runs,
        "started_runs peak_runs peak_at",
        etl_job_log=log,
    )
    assert peaks == [(5, 2, nightly_run_time(1, 3))]


def test_quality_check_matches_latest_run_started_as_of_check_time(run):
    checks = [
        make_quality_log_entry(i, minute)
        for i, minute in enumerate([-1, 0, 1, 2, None])
    ]
    logs = {
        "etl_job_log": [make_job_log_entry(1, 0), make_job_log_entry(2, 0)],
        "data_quality_log": checks,
    }
    counts = run(
        monitoring.quality_checks_per_run, "log_id total_checks late_checks", **logs
    )
    assert counts == [(1, 0, 0), (2, 3, 1)]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_five(run):
    sales = [sale(price=price) for price in (1.9, 2, 10, 11, 50, 51)]
    outliers = run(quality.price_outliers, "price median_price direction", sales)
    assert outliers == [(1.9, 10, "low"), (51, 10, "high")]


def test_missing_price_is_never_imputed_from_later_date(run):
    sales = [
        sale(price=None),
        sale(price=4, day=2),
        sale(price=6, day=2),
        sale(price=99, day=4),
    ]
    sales.append(sale(price=NAN, quantity=3, day=3))
    estimates = run(
        quality.estimate_missing_prices, "price_date estimated_revenue", sales
    )
    assert estimates == [(None, None), (january(2), 12)]


def test_null_transaction_ids_are_not_counted_as_duplicates(run):
    sales = [
        sale(day=day, transaction_id=txn_id) for day in (1, 2) for txn_id in (7, None)
    ]
    days = run(
        quality.double_counted_sales, "extraction_date revenue repeated_revenue", sales
    )
    assert days == [(january(1), 20, 0), (january(2), 20, 10)]


def test_change_detection_compares_against_latest_extraction_only(run):
    current = [
        sale(transaction_id=1),
        sale(price=NAN, transaction_id=2),
        sale(transaction_id=3),
    ]
    history = [
        *current[:2],
        sale(price=5, day=2, transaction_id=1),
        sale(transaction_id=9),
    ]
    columns = "transaction_id change_type"
    changes = run(
        sources.extract_changed_transactions,
        columns,
        history,
        sales_transactions=current,
    )
    assert changes == [(1, "changed"), (3, "new")]


def test_unique_key_violations_distinguish_exact_duplicates_from_conflicts(run):
    key_price_pairs = [(1, NAN), (1, NAN), (2, 1), (2, None), (None, 1), (None, 1)]
    staging_rows = [{"sales_id": key, "price": price} for key, price in key_price_pairs]
    violations = run(
        warehouse.unique_key_violations,
        "key_value distinct_rows",
        fact_staging=staging_rows,
    )
    assert violations == [(1, 1), (2, 2)]


def test_only_orphan_date_keys_block_load(run):
    fact_keys = [(1, "2024-12-31"), (2, "2025-01-01"), (2, "2024-1-1"), (None, None)]
    staging_rows = [
        {"product_id": product_id, "extraction_date": day}
        for product_id, day in fact_keys
    ]
    tables = {
        "fact_staging": staging_rows,
        "product_dim": [{"product_id": 1, "is_active": False}],
    }
    orphans = run(
        warehouse.orphan_fact_keys, "key_value row_count blocks_load", **tables
    )
    assert orphans == [("2", 2, False), ("2024-1-1", 1, True), ("2025-01-01", 1, True)]


def test_price_version_is_valid_until_most_frequent_price_changes(run):
    sales = [
        sale(price=price, day=day) for day, price in [(1, 60), (1, 5), (3, 5), (6, 50)]
    ]
    versions = run(
        warehouse.product_price_history, "price valid_from valid_to is_current", sales
    )
    assert versions == [
        (5, january(1), january(6), False),
        (50, january(6), None, True),
    ]
