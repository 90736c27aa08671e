"""Test boundary cases for cleaning, business rules, enrichment and summaries."""

from __future__ import annotations

import pytest

from tallyhouse.operators import cleaning, lineage, rules, summaries
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.plans.transform import transform_sales
from tests.rows import (
    NAN,
    extracted,
    create_df,
    january,
    lookup,
    nightly_run_time,
    sale,
    values,
)

EDGE_CASES = [
    sale(1, "bolt", 50, 10),
    sale(1, "bolt", 50, 10),
    sale(1, "Bolt ", 50, 10),
    sale(1, "bolt", 200, 5, day=2),
    sale(2, None, None, 3),
    sale(2, "nut", 49.75, 21, day=2),
    sale(9, "gear", 199.75, None),
    sale(None, "pin", 5, 1),
    sale(3, "cog", -1, 1),
    sale(3, "cog", 1, -1),
]


def test_transform_produces_expected_rows_for_edge_cases(spark):
    sales_df = cleaning.clean_sales(extracted(spark, *EDGE_CASES))
    detail_df = transform_sales(
        sales_df, lookup(spark, (1, "Tools", "Acme"), (2, "Parts", None))
    )
    columns = (
        "product_name",
        "total_amount",
        "price_category",
        "discount_tier",
        "running_total",
    )
    assert values(detail_df, *columns, "category", "supplier", "extraction_day") == [
        ("BOLT", 500, "Medium", "Basic", 1000, "Tools", "Acme", 1),
        ("BOLT", 500, "Medium", "Basic", 1000, "Tools", "Acme", 1),
        ("BOLT", 1000, "High", "Standard", 2000, "Tools", "Acme", 2),
        ("GEAR", 0, "Medium", "Basic", 0, "Unknown", "Unknown", 1),
        ("NUT", 1044.75, "Low", "Premium", 1044.75, "Parts", "Unknown", 2),
        ("UNKNOWN PRODUCT", 0, "Low", "Basic", 0, "Parts", "Unknown", 1),
    ]


def test_cleaning_audit_accounts_for_every_row(spark):
    assert values(cleaning.cleaning_audit(extracted(spark, *EDGE_CASES))) == [
        (10, 1, 3, 6)
    ]
    assert values(cleaning.cleaning_audit(extracted(spark))) == [(0, 0, 0, 0)]


def test_sales_are_not_deduplicated_across_extraction_dates(spark):
    df = extracted(spark, sale(price=NAN), sale(price=NAN), sale(price=NAN, day=2))
    assert values(cleaning.clean_sales(df), "price") == [(0,), (0,)]


def test_text_fingerprint_preserves_distinct_rows(spark):
    texts = [None, "", "a", "A", "ab", "b", "x" * 5000, "x" * 5000 + "y"]
    sales = [sale(name=name, date_created=day) for name in texts for day in texts]
    fingerprinted_df = cleaning.fingerprint_text(
        extracted(spark, *sales, *sales), keep=["source_system"]
    )
    assert [name for name, dtype in fingerprinted_df.dtypes if dtype == "string"] == [
        "source_system"
    ]
    assert cleaning.clean_sales(fingerprinted_df).count() == len(sales)


def test_cleaning_trims_only_spaces_and_preserves_empty_names(spark):
    df = extracted(spark, *[sale(name=name) for name in (" é ", "\ta ", "")])
    assert values(cleaning.clean_sales(df), "product_name") == [
        ("",),
        ("\tA ",),
        ("É",),
    ]


def test_drop_duplicates_on_subset_keeps_greatest_row(spark):
    df = create_df(
        spark, "key int, value int", (1, 5), (1, 7), (1, None), (None, 2), (None, 1)
    )
    assert values(cleaning.drop_duplicates(df, ["key"])) == [(None, 2), (1, 7)]


def test_duplicate_lookup_keys_fan_out_rows_without_inflating_running_total(spark):
    sales_df = cleaning.clean_sales(extracted(spark, sale()))
    detail_df = transform_sales(
        sales_df, lookup(spark, (1, "A", "x"), (1, "A", "x"), (1, None, "x"))
    )
    assert values(detail_df, "category", "running_total") == [
        ("A", 10),
        ("A", 10),
        ("Unknown", 10),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_running_total_includes_ties_and_orders_nulls_first(spark):
    events = [
        (None, 1),
        (None, 2),
        (1, 4),
        (1, None),
        (2, None),
        (3, 8),
        (3, 16),
        (4, 32),
    ]
    rows = [(key, *event) for key in (None, 1) for event in events] + [(2, 1, 5)]
    totals_df = rules.add_running_total(
        create_df(spark, "k int, t int, v int", *rows), "k", "t", "v"
    )
    expected = [(None, 3), (None, 3), (1, 7), (1, 7), (2, 7), (3, 31), (3, 31), (4, 63)]
    assert values(totals_df, "k", "t", "running_total") == [
        *[(key, *total) for key in (None, 1) for total in expected],
        (2, 1, 5),
    ]


@pytest.mark.parametrize(
    "summary", [summaries.daily_sales_summary, summaries.product_sales_summary]
)
def test_aggregating_before_lookup_join_matches_enriching_first(spark, summary):
    sales_df = rules.add_total_amount(
        cleaning.clean_sales(extracted(spark, *EDGE_CASES))
    )
    lookup_df = lookup(
        spark, (1, "A", "x"), (1, "A", "y"), (2, None, "x"), (2, "Unknown", "x")
    )
    assert values(summary(sales_df, lookup_df)) == values(
        summary(enrich_products(sales_df, lookup_df))
    )


def test_lineage_adds_run_timestamp_and_utc_date(spark):
    lineage_df = lineage.add_lineage(
        create_df(spark, "id int", (1,)), nightly_run_time(5, 0)
    )
    assert values(lineage.add_extraction_date(lineage_df, nightly_run_time(5, 0))) == [
        (1, nightly_run_time(5, 0), "extract-sales-data", "sales_db", january(5))
    ]


def test_union_sources_by_name_or_position(spark):
    dfs = [
        create_df(spark, "a int, b int", (1, 2)),
        create_df(spark, "c int, a int", (3, 4)),
    ]
    assert values(lineage.union_sources(dfs)) == [(1, 2, None), (4, None, 3)]
    assert values(lineage.union_sources(dfs, by_name=False)) == [(1, 2), (3, 4)]
    with pytest.raises(ValueError, match="no source"):
        lineage.union_sources([])
