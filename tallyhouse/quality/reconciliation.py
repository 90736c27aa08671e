"""Reconcile daily row counts and revenue across pipeline stages to find lost or duplicated data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import REVENUE_TYPE
from tallyhouse.operators.cleaning import clean_sales, filter_valid, fingerprint_text
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.rules import add_total_amount
from tallyhouse.storage.scratch import stage
from tallyhouse.warehouse.constraints import is_accepted

_MEASURES = {
    "extracted_rows": "bigint",
    "clean_rows": "bigint",
    "transformed_rows": "bigint",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
    "clean_revenue": "double",
    "transformed_revenue": "double",
    "loaded_revenue": REVENUE_TYPE,
}


def _aggregate_by_date(rows: DataFrame, **measures: Column) -> DataFrame:
    return rows.groupBy("extraction_date").agg(
        *[m.alias(name) for name, m in measures.items()]
    )


def reconcile(
    extracted: DataFrame, cleaned: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return the row counts and revenue of each stage, with one row per extraction date.

    ``validated`` holds the transformed sales, marked as accepted or rejected by ``shape_facts``.
    Each row has its amount before and after rounding, so one pass covers the transform and load.
    """
    row_count = F.count("*")
    amount = F.col("total_amount")
    stage_metrics = [
        _aggregate_by_date(extracted, extracted_rows=row_count),
        _aggregate_by_date(cleaned, clean_rows=row_count, clean_revenue=F.sum(amount)),
        _aggregate_by_date(
            validated,
            transformed_rows=row_count,
            transformed_revenue=F.sum("given.total_amount"),
            loaded_rows=F.count_if(is_accepted()),
            loaded_revenue=F.sum(F.when(is_accepted(), amount)),
            rejected_rows=F.count_if(~is_accepted()),
        ),
    ]
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0)).cast(dtype)
        for name, dtype in _MEASURES.items()
    }
    return _aggregate_by_date(union_sources(stage_metrics), **totals)


def find_double_counted_sales(extracted: DataFrame) -> DataFrame:
    """Summarise transactions already counted in an earlier batch, by date and source system.

    Cleaning keeps these cross-batch duplicates, so the summaries overstate revenue by their
    amount. A sale without a ``transaction_id`` can't be matched and is treated as new.
    """
    transaction_key = ["source_system", "transaction_id"]
    extracted_at = F.col("extraction_timestamp")
    duplicates = (
        filter_valid(extracted)
        .filter(F.isnotnull("transaction_id"))
        .groupBy(transaction_key)
        .agg(
            F.min(extracted_at).alias("first_counted"),
            F.max(extracted_at).alias("last_counted"),
        )
        .filter("first_counted < last_counted")
    )
    is_duplicate = extracted_at > F.col("first_counted")
    sales = add_total_amount(clean_sales(fingerprint_text(extracted, transaction_key)))
    return (
        join_lookup(
            sales, stage(duplicates, "repeats"), transaction_key, counted_in=extracted
        )
        .groupBy("extraction_date", "source_system")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("total_amount").alias("revenue"),
            F.count_if(is_duplicate).alias("repeated_count"),
            F.sum(F.when(is_duplicate, F.col("total_amount")).otherwise(0)).alias(
                "repeated_revenue"
            ),
        )
    )
