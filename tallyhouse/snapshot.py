"""Readers for a snapshot: a directory with one ``<table>.parquet`` dataset per input table.

Each package's ``queries`` module runs on a snapshot. Its functions take ``(spark, data_dir)``
and write any output to a new directory under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.functions.times import utc
from tallyhouse.operators.cleaning import clean_sales, fingerprint_text
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.rules import add_total_amount, label_sales
from tallyhouse.operators.shares import KeySplit, split_by_key_skew
from tallyhouse.warehouse.specs import EXPORT_NAMES

# Default timestamps for the nightly run after a snapshot; each query can override them.
EXTRACT_TIME = utc(2024, 3, 4, 2)
LOAD_TIME = utc(2024, 3, 4, 3)

INPUT_SCHEMAS = {
    "sales_extracted": schemas.SALES_EXTRACTED,
    "sales_transactions": schemas.SALES_RECORD,
    "sales_csv_lines": schemas.CSV_LINES,
    "sales_api_pages": schemas.API_PAGES,
    "product_lookup": schemas.PRODUCT_LOOKUP,
    "product_dim": schemas.STORED_PRODUCTS,
    "product_submissions": schemas.PRODUCT_SUBMISSIONS,
    "fact_staging": schemas.FACT_STAGING,
    "etl_job_log": schemas.JOB_LOG,
    "data_quality_log": schemas.QUALITY_LOG,
    "holiday_calendar": schemas.HOLIDAYS,
    **{name: spec.schema for spec, name in EXPORT_NAMES.items()},
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in a snapshot."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the sales from all batches, and add ``total_amount``."""
    return add_total_amount(clean_sales(read_input(spark, data_dir, "sales_extracted")))


def read_amounts(spark: SparkSession, data_dir: str, *text_columns: str) -> DataFrame:
    """Like ``read_sales``, but keep only the given text columns, which is much cheaper."""
    extracted_df = read_input(spark, data_dir, "sales_extracted")
    return add_total_amount(clean_sales(fingerprint_text(extracted_df, text_columns)))


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps products to their category and supplier."""
    return read_input(spark, data_dir, "product_lookup")


def enrich_by_lookup(
    sales_df: DataFrame, data_dir: str, table: str = "product_lookup"
) -> DataFrame:
    """Enrich sales from a lookup table in the snapshot, without recomputing the cleaning step."""
    spark = sales_df.sparkSession
    extracted_df = read_input(spark, data_dir, "sales_extracted")
    return enrich_products(
        sales_df, read_input(spark, data_dir, table), counted_in=extracted_df
    )


def read_sales_splits(spark: SparkSession, data_dir: str) -> list[KeySplit]:
    """Return the cleaned sales splits, still partitioned by product from deduplication."""
    splits = split_by_key_skew(
        read_input(spark, data_dir, "sales_extracted"), "product_id"
    )
    return [
        replace(split, rows=clean_sales(split.rows, split.is_dealt_out))
        for split in splits
    ]


def read_and_enrich_sales(
    spark: SparkSession,
    data_dir: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    table: str = "product_lookup",
) -> DataFrame:
    """Clean the sales, apply ``prepare`` and enrich from a lookup table, using a single shuffle."""
    lookup_df = read_input(spark, data_dir, table)
    enriched_dfs = [
        enrich_products(
            prepare(split.rows), split.narrow(lookup_df), counted_in=split.counted_in
        )
        for split in read_sales_splits(spark, data_dir)
    ]
    return union_sources(enriched_dfs)


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, labelled and enriched sales, ready for loading."""
    return read_and_enrich_sales(spark, data_dir, label_sales)
