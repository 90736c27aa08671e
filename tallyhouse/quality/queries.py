"""Data quality jobs that run against a snapshot of the input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.quality import gates, prices, reconciliation
from tallyhouse.schemas import SALES_RECORD
from tallyhouse.snapshot import EXTRACT_TIME, read_amounts, read_input, read_lookup
from tallyhouse.storage.scratch import new_scratch_path, stage
from tallyhouse.storage.sinks import write_parquet


def validate_extract_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract validation results for every date in the history."""
    report = gates.validate_each_day(read_input(spark, data_dir, "sales_extracted"))
    return report.drop("check_no", "expected_value")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and invalid rows that cleaning removes from each batch."""
    extracted = read_input(spark, data_dir, "sales_extracted")
    return cleaning.cleaning_audit(extracted, ["extraction_date", "source_system"])


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Publish the staged facts if they pass the quality gate, and return its report either way."""
    report = gates.publish_if_gate_passes(
        read_input(spark, data_dir, "fact_staging"),
        as_of,
        lambda facts: write_parquet(facts, new_scratch_path(spark, "gated-facts")),
    )
    return report.drop("check_no", "expected_value").withColumnRenamed(
        "actual_value", "violations"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced far from their product's median, such as decimal point errors."""
    return prices.find_price_outliers(read_input(spark, data_dir, "sales_extracted"))


def estimate_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue that goes unreported because cleaning fills missing prices with zero."""
    return prices.estimate_unpriced_revenue(
        read_input(spark, data_dir, "sales_extracted")
    )


def double_counted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each batch's revenue comes from previously extracted transactions."""
    return reconciliation.find_double_counted_sales(
        read_input(spark, data_dir, "sales_extracted")
    )
