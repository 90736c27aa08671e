"""Transform and load jobs that run against a snapshot of the input tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, rules, summaries
from tallyhouse.operators.lineage import union_sources
from tallyhouse.plans.deployment import EXTRACTED_TABLE, Deployment
from tallyhouse.plans.handover import run_handover
from tallyhouse.plans.load import run_load
from tallyhouse.plans.restatement import restate_categories
from tallyhouse.plans.transform import run_transform
from tallyhouse.quality.checks import QualityError
from tallyhouse.schemas import SALES_EXTRACTED
from tallyhouse.snapshot import (
    EXTRACT_TIME,
    LOAD_TIME,
    input_path,
    read_amounts,
    read_enriched,
    read_input,
    read_lookup,
    read_and_enrich_sales,
    read_sales_splits,
)
from tallyhouse.storage.bulk import bulk_settings, repartition_for_bulk_write
from tallyhouse.storage.catalog import create_table
from tallyhouse.storage.scratch import new_scratch_path, scratch_scope
from tallyhouse.storage.sinks import repartition_summary
from tallyhouse.storage.tables import PartitionedTable

logger = logging.getLogger(__name__)


def create_snapshot_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a scratch deployment with the snapshot's extracted sales registered in place."""
    deployment = Deployment.scratch(spark)
    history_path = input_path(data_dir, EXTRACTED_TABLE)
    create_table(spark, deployment.extracted.name, history_path, SALES_EXTRACTED)
    return deployment


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the cleaning step: deduplicate, fill missing values and drop invalid rows."""
    return cleaning.clean_sales(read_input(spark, data_dir, EXTRACTED_TABLE))


def apply_sales_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales with amounts, labels, running totals and date parts."""
    splits = [
        split.staged(split.rows, "cleaned")
        for split in read_sales_splits(spark, data_dir)
    ]
    return union_sources([rules.apply_sales_rules(split.rows) for split in splits])


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales joined to every matching category and supplier in the lookup."""
    return read_and_enrich_sales(spark, data_dir)


def transform_sales_data(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the transform job on the full history and return the published detail table."""
    deployment = create_snapshot_deployment(spark, data_dir)
    run_transform(deployment, read_lookup(spark, data_dir), as_of)
    return deployment.transformed.read()


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily summary without writing the detail table."""
    table = Deployment.scratch(spark).daily_summary
    sales = read_amounts(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    summary = summaries.daily_sales_summary(sales, lookup)
    table.replace_all(repartition_summary(summary, table.partition_by))
    return table.read()


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the product summary without writing the detail table."""
    table = Deployment.scratch(spark).product_summary
    sales = read_amounts(spark, data_dir, "product_name")
    lookup = read_lookup(spark, data_dir)
    table.write(summaries.product_sales_summary(sales, lookup))
    return table.read()


def load_sales_data(
    spark: SparkSession, data_dir: str, run_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the transformed history into an empty warehouse and return the fact table."""
    deployment = Deployment.scratch(spark)
    holidays = read_input(spark, data_dir, "holiday_calendar")
    run_load(deployment, read_enriched(spark, data_dir), run_time, holidays)
    return deployment.warehouse.sales_fact.read()


def restate_sales_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales with the product dimension's categories, then restate them from the lookup.

    Returns the restated transaction count and revenue by date, old category and new category.
    """
    date_col = "extraction_date"
    daily_table = Deployment.scratch(spark).daily_summary
    sales = read_and_enrich_sales(
        spark, data_dir, rules.add_total_amount, "product_dim"
    )
    sales_table = PartitionedTable(
        spark, new_scratch_path(spark, "published-sales"), sales.schema, date_col
    )
    with scratch_scope(spark), bulk_settings(spark):
        extracted = read_input(spark, data_dir, EXTRACTED_TABLE)
        sales_table.replace_all(
            repartition_for_bulk_write(sales, date_col, counted_in=extracted)
        )
    daily_table.replace_all(
        repartition_summary(summaries.daily_sales_summary(sales_table.read()), date_col)
    )
    return restate_categories(sales_table, daily_table, read_lookup(spark, data_dir))


def record_job_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run the transform, publish the staged facts and return the two new job log entries."""
    deployment = create_snapshot_deployment(spark, data_dir)
    job_log = deployment.logs.jobs
    job_log.put(read_input(spark, data_dir, "etl_job_log"), "history")
    previous_max_id = job_log.last_id()
    for job, table_name in (
        (run_transform, "product_lookup"),
        (run_handover, "fact_staging"),
    ):
        try:
            job(deployment, read_input(spark, data_dir, table_name), as_of)
        except QualityError as error:
            logger.error("%s published nothing. %s", job.__name__, error)
    return job_log.read().filter(F.col("log_id") > previous_max_id).drop("created_by")
