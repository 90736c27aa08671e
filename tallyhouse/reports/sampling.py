"""Stratified sampling of sales for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    drop_duplicates,
    fingerprint_text,
    standardize_sales,
)
from tallyhouse.operators.rules import label_sales

_STRATUM_COLUMNS = ["extraction_date", "discount_tier"]
_SAMPLE_COLUMNS = ["transaction_id", "product_id", "price", "quantity", "total_amount"]


def audit_sample(extracted: DataFrame, size: int = 20, seed: int = 1) -> DataFrame:
    """Sample ``size`` sales per date and discount tier, keeping all rows of smaller strata.

    Sales are ordered by a seeded hash of their raw values, so the same input and seed produce the
    same sample regardless of row order or partitioning.
    """
    deduplicated = drop_duplicates(fingerprint_text(extracted))
    row_hash = F.xxhash64(F.lit(seed), *deduplicated.columns)
    sales = label_sales(standardize_sales(deduplicated.withColumn("lot", row_hash)))
    stratum_counts = sales.groupBy(_STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_rows")
    )
    # Spark keeps only each task's lowest-hash rows per stratum before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy(_STRATUM_COLUMNS).orderBy("lot", *_SAMPLE_COLUMNS)
    )
    sample = sales.withColumn("place", rank).filter(F.col("place") <= size)
    return sample.join(stratum_counts, _STRATUM_COLUMNS).select(
        *stratum_counts.columns, *_SAMPLE_COLUMNS
    )
