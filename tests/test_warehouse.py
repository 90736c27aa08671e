"""Tests for star schema constraints, keys and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallyhouse.schemas import FACT_STAGING
from tallyhouse.storage.catalog import append_to_table
from tallyhouse.warehouse import constraints, migration, queries, sql
from tallyhouse.warehouse.backfill import backfill_facts
from tallyhouse.warehouse.dimensions import extend_date_dim, seed_products
from tallyhouse.warehouse.specs import (
    DATE_DIM,
    PRODUCT_DIM,
    SALES_FACT,
)
from tallyhouse.warehouse.transactions import TransactionTable
from tests.comparison import assert_matches_sql
from tests.rows import (
    NAN,
    data_files,
    extracted,
    create_df,
    january,
    nightly_run_time,
    sale,
    transformed,
    values,
)

SQL_BY_QUERY = {
    queries.conform_fact_types: sql.CONFORMED_FACTS,
    queries.fact_constraint_violations: sql.CONSTRAINT_VIOLATIONS,
    queries.unique_key_violations: sql.DUPLICATE_KEYS,
    queries.orphan_fact_keys: sql.ORPHAN_KEYS,
    queries.load_staged_facts: sql.BACKFILLED_FACTS,
    queries.build_date_dim: sql.DATE_DIMENSION,
    queries.seed_product_dim: sql.SEEDED_PRODUCTS,
    queries.assign_fact_keys: sql.FACT_KEYS,
    queries.product_price_history: sql.PRICE_HISTORY,
}


def staged(spark, *rows):
    staging_rows = [
        (key, 1, "bolt", price, 1, price, nightly_run_time(1), day)
        for key, price, day in rows
    ]
    return create_df(spark, FACT_STAGING.toDDL(), *staging_rows)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_defaults_fill_missing_columns_but_preserve_explicit_nulls(spark):
    df = create_df(spark, "is_active boolean", (None,))
    result_df = constraints.apply_column_defaults(df, SALES_FACT, nightly_run_time(1))
    assert values(result_df, "is_active", "load_timestamp") == [
        (None, nightly_run_time(1))
    ]


def test_null_and_nan_pass_check_constraint_but_only_null_violates_not_null(spark):
    df = create_df(
        spark, "sales_id long, price double", (1, None), (2, NAN), (3, -1), (4, 0)
    )
    columns = ("sales_id", "column_name")
    assert values(constraints.not_null_violations(df, SALES_FACT), *columns) == [
        (1, "price")
    ]
    assert values(constraints.check_violations(df, SALES_FACT), *columns) == [
        (3, "price")
    ]


def test_record_hash_avoids_delimiter_and_null_collisions(spark):
    pairs = [
        ("a|", "b"),
        ("a", "|b"),
        (None, "a"),
        ("a", None),
        ("null", "a"),
        ("", "a"),
    ]
    df = create_df(spark, "a string, b string", *pairs, pairs[0])
    hashes = {
        row.record_hash for row in constraints.add_record_hash(df, ["a", "b"]).collect()
    }
    assert len(hashes) == len(pairs) and {len(digest) for digest in hashes} == {64}


def test_extend_date_dim_preserves_holidays(spark, warehouse):
    holidays_df = create_df(spark, "holiday_date date", (january(2),), (january(2),))
    extend_date_dim(warehouse, [january(1)], nightly_run_time(1), holidays_df)
    extend_date_dim(
        warehouse, [january(1), january(1).replace(year=2025)], nightly_run_time(2)
    )
    date_dim_df = warehouse.table(DATE_DIM).read()
    assert date_dim_df.dropna().count() == 366 + 365
    assert values(date_dim_df.filter("is_holiday"), "date_key") == [(january(2),)]


def test_seed_products_does_not_update_existing_products(spark, warehouse):
    def seed_and_read(day, *entries, **options):
        seed_df = create_df(
            spark, "entry_no long, product_id long, product_name string", *entries
        )
        seed_products(warehouse, seed_df, nightly_run_time(day), **options)
        columns = ("product_id", "product_name", "updated_timestamp")
        return values(warehouse.table(PRODUCT_DIM).read(), *columns)

    initial_rows = seed_and_read(
        1, (1, 1, None), (3, 1, "a"), (2, 1, "z"), only_if_empty=True
    )
    assert initial_rows == [(1, "z", nightly_run_time(1))]
    assert seed_and_read(2, (1, 2, "b"), only_if_empty=True) == initial_rows
    assert seed_and_read(3, (1, 1, "a"), (2, 2, "b")) == [
        *initial_rows,
        (2, "b", nightly_run_time(3)),
    ]
    reasons = values(warehouse.quarantine(PRODUCT_DIM).read(), "reasons")
    assert reasons == [("not_null:product_name",)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_keeps_latest_transaction_regardless_of_arrival_order(
    spark, tmp_path, order
):
    deliveries = [
        [sale(price=99, transaction_id=1), sale(transaction_id=None)],
        [sale(price=price, day=2, transaction_id=1) for price in (None, 5, 7)],
    ]
    table = TransactionTable(spark, str(tmp_path))
    table.merge(extracted(spark, sale(transaction_id=2**17)), "far")
    unaffected_files = data_files(f"{tmp_path}/latest")
    for index in order:
        table.merge(extracted(spark, *deliveries[index]), str(index))
    stored_rows = values(table.read(), "transaction_id", "price", "first_extracted")
    assert stored_rows == [
        (1, 7, nightly_run_time(1)),
        (2**17, 10, nightly_run_time(1)),
    ]
    assert table.unidentified.read().count() == 1
    assert unaffected_files.items() <= data_files(str(tmp_path)).items()


def test_migration_adds_only_missing_columns_without_rewriting_files(spark, deployment):
    root = deployment.warehouse_root
    legacy_df = staged(spark, (1, 60, "any")).withColumn("Category", F.lit("Tools"))
    table = migration.create_fact_table(
        spark, deployment.database, root, legacy_df.schema
    )
    append_to_table(legacy_df, table)
    files_before = data_files(root)
    added_columns = migration.add_reporting_columns(spark, table)
    assert added_columns == ["price_category", "discount_tier", "supplier"]
    assert (
        migration.add_reporting_columns(spark, table) == []
        and data_files(root) == files_before
    )
    migration.append_labeled_facts(staged(spark, (2, None, "any")), table)
    stored_rows = values(
        spark.table(table), "sales_id", "price_category", "discount_tier", "category"
    )
    assert stored_rows == [(1, None, None, "Tools"), (2, "High", "Basic", None)]
