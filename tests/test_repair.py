"""Tests for detecting and repairing integrity violations in a stored warehouse."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tallyhouse.warehouse import queries, sql
from tallyhouse.warehouse.faults import find_violations
from tallyhouse.warehouse.repair import repair_warehouse
from tallyhouse.warehouse.specs import DAILY_SUMMARY, SALES_FACT
from tallyhouse.warehouse.star import MissingTableError, read_star_schema
from tests.comparison import assert_matches_sql
from tests.rows import data_files, january, nightly_run_time, values, write_snapshot


def fact(sales_id, amount="0.01", day=1, **overrides):
    return {
        "sales_id": sales_id,
        "product_id": 1,
        "product_name": "BOLT",
        "price": Decimal(1),
        "quantity": 1,
        "total_amount": amount and Decimal(amount),
        "extraction_timestamp": nightly_run_time(day),
        "extraction_date": january(day),
        "record_hash": "0" * 64,
        **overrides,
    }


def make_daily_summary_row(summary_id, day, *measures, category="Unknown"):
    parsed_measures = [Decimal(text) if "." in text else int(text) for text in measures]
    return dict(
        zip(
            DAILY_SUMMARY.schema.names,
            (summary_id, january(day), category, *parsed_measures),
        )
    )


def test_sample_data_violations_and_repairs_match_reference_sql(spark, medium_dir):
    violations_query = queries.warehouse_integrity
    repairs_query = queries.repair_warehouse
    assert_matches_sql(
        violations_query(spark, medium_dir), sql.WAREHOUSE_VIOLATIONS, medium_dir
    )
    assert_matches_sql(
        repairs_query(spark, medium_dir), sql.WAREHOUSE_REPAIRS, medium_dir
    )


def test_repair_keeps_valid_rows_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path, warehouse
):
    # Deliberately invalid: an exact duplicate, a duplicate key, a key shared only with an
    # invalid fact, and nulls.
    facts = [fact(1), fact(1), fact(2, "0.02"), fact(2, "-1"), fact(3, day=2)]
    facts += [
        fact(4),
        fact(4, "5"),
        fact(None, None, product_id=None, extraction_date=None),
    ]
    daily_summaries = [
        make_daily_summary_row(7, 1, "0.03", "2", "0.02", "0.02"),
        make_daily_summary_row(8, 1, "0.03", "2", "0.01", "0.02"),
        make_daily_summary_row(None, 2, "9.00", "1"),
        make_daily_summary_row(7, 3, category=None),
    ]
    products = [{"product_id": key, "product_name": "NUT"} for key in (None, 5, 5)]
    rows_by_table = {
        "sales_fact": facts,
        "daily_summary": daily_summaries,
        "product_dim": products,
    }
    source_dir = write_snapshot(
        tmp_path / "in",
        **{f"stored_{name}": rows for name, rows in rows_by_table.items()},
    )
    files_before = data_files(source_dir)
    assert_matches_sql(
        find_violations(read_star_schema(spark, source_dir)),
        sql.WAREHOUSE_VIOLATIONS,
        source_dir,
    )
    changes_df = repair_warehouse(
        spark, source_dir, warehouse.root, nightly_run_time(9)
    )
    assert_matches_sql(changes_df, sql.WAREHOUSE_REPAIRS, source_dir)

    assert values(warehouse.sales_fact.read(), "sales_id") == [(1,), (2,), (3,)]
    summary = values(
        warehouse.table(DAILY_SUMMARY).read(), "summary_id", "daily_avg_transaction"
    )
    assert (
        summary[0] == (7, Decimal("0.02")) and summary[1][0] > 8 and len(summary) == 2
    )
    quarantined_df = warehouse.quarantine(SALES_FACT).read()
    reasons = [text.split()[0] for (text,) in values(quarantined_df, "reasons")]
    duplicate_key_reasons = ["shared_key:sales_id"] * 2
    assert reasons == [
        "exact_copy",
        "non_negative:total_amount",
        "not_null:sales_id",
        *duplicate_key_reasons,
    ]
    assert (
        warehouse.quarantine(DAILY_SUMMARY).read().count() == 2
        and data_files(source_dir) == files_before
    )
    assert repair_warehouse(
        spark, warehouse.root, f"{tmp_path}/again", nightly_run_time(10)
    ).isEmpty()


def test_repair_publishes_nothing_when_totals_overflow(spark, tmp_path):
    facts = [fact(sales_id, "9999999999") for sales_id in range(1001)]
    source_dir = write_snapshot(tmp_path, stored_sales_fact=facts)
    with pytest.raises(Exception, match="does_not_fit"):
        repair_warehouse(spark, source_dir, f"{tmp_path}/out", nightly_run_time(9))
    assert data_files(f"{tmp_path}/out") == {}


def test_missing_table_error_lists_table_names(spark, warehouse):
    with pytest.raises(MissingTableError, match="sales_fact, product_dim"):
        read_star_schema(spark, warehouse.root)
