"""Tests for extract validation, the pre-publish quality gate and data quality audits."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tallyhouse.quality import gates, queries, sql
from tallyhouse.quality.checks import QualityError, enforce
from tests.comparison import assert_matches_sql
from tests.rows import (
    NAN,
    extracted,
    create_df,
    nightly_run_time,
    get_physical_plan,
    sale,
)

SQL_BY_QUERY = {
    queries.validate_extract_batches: sql.DAILY_VALIDATION,
    queries.cleaning_audit: sql.CLEANING_AUDIT,
    queries.quality_gate: sql.GATE_REPORT,
    queries.price_outliers: sql.PRICE_OUTLIERS,
    queries.estimate_missing_prices: sql.UNPRICED_REVENUE,
    queries.double_counted_sales: sql.DOUBLE_COUNTED_SALES,
}

FACT_SCHEMA = (
    "price double, quantity int, total_amount double, extraction_timestamp timestamp"
)
AS_OF = nightly_run_time(15)


def collect_check_results(report_df):
    return [
        (row.check_name, row.actual_value, row.status) for row in report_df.collect()
    ]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_validation_only_warns_on_nulls(spark):
    report_df = gates.validate_extract(
        extracted(spark, sale(None, ""), sale(None, " "))
    )
    assert collect_check_results(report_df) == [
        ("not_empty", 2, "pass"),
        ("required_columns", 0, "pass"),
        ("product_id_nulls", 2, "warning"),
        ("product_name_nulls", 0, "pass"),
    ]
    assert len(enforce(report_df)) == 4


def test_validation_fails_fast_on_empty_batch(spark):
    assert collect_check_results(gates.validate_extract(extracted(spark))) == [
        ("not_empty", 0, "fail")
    ]


def test_validation_fails_fast_on_column_name_case_mismatch(spark):
    report_df = gates.validate_extract(
        create_df(spark, "product_id int, Product_Name string", (1, "a"))
    )
    assert collect_check_results(report_df) == [
        ("not_empty", 1, "pass"),
        ("required_columns", 1, "fail"),
    ]
    with pytest.raises(QualityError, match="required_columns") as exc_info:
        enforce(report_df)
    assert len(exc_info.value.results) == 2


def test_quality_gate_checks_at_boundary_values(spark):
    # Synthetic data with deliberately invalid values.
    facts_df = create_df(
        spark,
        FACT_SCHEMA,
        (-1, 1, -1, AS_OF),
        (1, 1, 1.005, AS_OF),
        (1, 1, 1.02, AS_OF),
        (1, 1, NAN, AS_OF),
        (None, 1, 5, None),
        (1, 1, None, nightly_run_time(8)),
        (1, 1, 1, nightly_run_time(8) - timedelta(seconds=1)),
    )
    assert collect_check_results(gates.quality_gate(facts_df, AS_OF)) == [
        ("non_negative_amount", 1, "fail"),
        ("amount_consistency", 2, "fail"),
        ("timestamp_present", 1, "fail"),
        ("freshness", 1, "warning"),
    ]


@pytest.mark.parametrize(("total", "passes"), [(6, True), (7, False)])
def test_gate_publishes_stale_batch_but_blocks_inconsistent_amounts(
    spark, total, passes
):
    published = []
    facts_df = create_df(spark, FACT_SCHEMA, (2, 3, total, nightly_run_time(1)))
    report_df = gates.publish_if_gate_passes(facts_df, AS_OF, published.append)
    assert bool(published) == passes
    assert [row.gate_passed for row in report_df.collect()] == [passes] * 4


def test_quality_gate_uses_single_scan_with_column_pruning(spark, small_dir):
    facts_df = spark.read.parquet(f"{small_dir}/fact_staging.parquet")
    plan = get_physical_plan(gates.quality_gate(facts_df, AS_OF))
    assert plan.count("FileScan") == 1 and "product_name" not in plan
