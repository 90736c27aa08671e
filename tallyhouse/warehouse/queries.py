"""Warehouse jobs that run on a snapshot of the input tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendar import date_span
from tallyhouse.operators.ordering import assign_surrogate_keys, get_max_key
from tallyhouse.operators.summaries import product_sales_summary
from tallyhouse.plans.deployment import Deployment
from tallyhouse.snapshot import (
    LOAD_TIME,
    read_amounts,
    read_enriched,
    read_input,
    read_lookup,
)
from tallyhouse.storage.catalog import read_table, write_table
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.warehouse import backfill, dimensions, repair
from tallyhouse.warehouse.constraints import apply_column_defaults, conform_types
from tallyhouse.warehouse.faults import find_violations
from tallyhouse.warehouse.specs import DATE_DIM, PRODUCT_DIM, SALES_FACT
from tallyhouse.warehouse.star import read_star_schema

# Range covered by the date dimension when validating or loading facts from another system.
BACKFILL_DATE_RANGE = (date(2023, 1, 1), date(2024, 12, 31))


def conform_fact_types(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Cast staged facts to the warehouse types, apply defaults and flag failed casts."""
    staged = read_input(spark, data_dir, "fact_staging")
    conformed = apply_column_defaults(
        conform_types(staged, SALES_FACT), SALES_FACT, run_time
    )
    return conformed.select(
        *staged.columns, "load_timestamp", "is_active", "bad_columns"
    )


def fact_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged facts that violate a not-null or non-negative constraint."""
    return backfill.broken_rules(read_input(spark, data_dir, "fact_staging"))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values of keys that must be unique in the warehouse."""
    lookup = read_lookup(spark, data_dir)
    summary = product_sales_summary(
        read_amounts(spark, data_dir, "product_name"), lookup
    )
    return backfill.repeated_keys(
        {
            "fact_staging": (read_input(spark, data_dir, "fact_staging"), "sales_id"),
            "product_lookup": (lookup, "product_id"),
            "product_sales_summary": (summary, "product_id"),
        }
    )


def orphan_fact_keys(
    spark: SparkSession, data_dir: str, span: tuple[date, date] = BACKFILL_DATE_RANGE
) -> DataFrame:
    """Return dates and products referenced by staged facts but missing from the dimensions."""
    return backfill.find_orphan_keys(
        read_input(spark, data_dir, "fact_staging"),
        dimensions.build_date_dim(spark, *span),
        read_input(spark, data_dir, "product_dim"),
    )


def load_staged_facts(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LOAD_TIME,
    span: tuple[date, date] = BACKFILL_DATE_RANGE,
    strict: bool = False,
) -> DataFrame:
    """Backfill the staged facts into an empty warehouse and return its fact table."""
    warehouse = Deployment.scratch(spark).warehouse
    staged = read_input(spark, data_dir, "fact_staging")
    dimensions.extend_date_dim(warehouse, span, run_time)
    backfill.backfill_facts(warehouse, staged, run_time, strict)
    return warehouse.sales_fact.read().select(
        *staged.columns, "load_timestamp", "is_active"
    )


def build_date_dim(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Write, register and return the date dimension for the years in the sales history."""
    warehouse = Deployment.scratch(spark).warehouse
    days = [
        day for day in date_span(read_input(spark, data_dir, "sales_extracted")) if day
    ]
    holidays = read_input(spark, data_dir, "holiday_calendar")
    dimensions.extend_date_dim(warehouse, days, run_time, holidays)
    return read_table(spark, warehouse.database, DATE_DIM.name)


def seed_product_dim(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LOAD_TIME,
    only_if_empty: bool = False,
) -> DataFrame:
    """Insert the submitted products into the stored dimension and return it."""
    warehouse = Deployment.scratch(spark).warehouse
    warehouse.table(PRODUCT_DIM).write(read_input(spark, data_dir, "product_dim"))
    submissions = read_input(spark, data_dir, "product_submissions")
    dimensions.seed_products(warehouse, submissions, run_time, only_if_empty)
    return warehouse.table(PRODUCT_DIM).read()


def assign_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to sales, after the highest staged key."""
    sort_columns = [
        "extraction_timestamp",
        "product_id",
        "product_name",
        "price",
        "quantity",
    ]
    start_key = get_max_key(read_input(spark, data_dir, "fact_staging"), "sales_id") + 1
    sales = read_amounts(spark, data_dir, "product_name").select(sort_columns)
    return assign_surrogate_keys(sales, "sales_id", sort_columns, start_key)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, register and return the product price history table."""
    warehouse = Deployment.scratch(spark).warehouse
    table = "product_price_history"
    history = dimensions.build_price_history(
        read_input(spark, data_dir, "sales_extracted")
    )
    write_table(history, warehouse.database, table, f"{warehouse.root}/{table}")
    return read_table(spark, warehouse.database, table)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail integrity checks in the snapshot's stored warehouse."""
    return find_violations(read_star_schema(spark, data_dir))


def repair_warehouse(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Repair a copy of the snapshot's stored warehouse and return the change report."""
    return repair.repair_warehouse(
        spark, data_dir, new_scratch_path(spark, "warehouse"), run_time
    )
