"""Source jobs that run on a snapshot of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.snapshot import read_input
from tallyhouse.sources.api_pages import (
    read_api_records,
    validate_pages,
    split_records_and_rejects,
)
from tallyhouse.sources.changes import find_changed_transactions
from tallyhouse.sources.intake import source_quarantine
from tallyhouse.storage.scratch import new_scratch_path


def quarantine_rejects(rejects_df: DataFrame) -> DataFrame:
    """Write a snapshot's rejects to a new quarantine table and read them back."""
    spark = rejects_df.sparkSession
    table = source_quarantine(spark, new_scratch_path(spark, "source-rejects"))
    table.write_partition("snapshot", rejects_df)
    return table.read().drop("batch")


def read_sales_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from valid API pages, and quarantine invalid pages with their bodies."""
    records_df, rejects_df = read_api_records(
        read_input(spark, data_dir, "sales_api_pages")
    )
    quarantine_rejects(rejects_df)
    return records_df


def extract_changed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source transactions that are new or have changed since their last extraction."""
    current_df = read_input(spark, data_dir, "sales_transactions")
    return find_changed_transactions(
        current_df, read_input(spark, data_dir, "sales_extracted")
    )
