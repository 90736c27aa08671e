"""Detect source transactions that are new or have changed since their last extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lineage import DATABASE_SOURCE


def find_changed_transactions(
    current_df: DataFrame, extracted_df: DataFrame, source_system: str = DATABASE_SOURCE
) -> DataFrame:
    """Return the rows of ``current_df`` that are new or match no row of their latest extraction.

    ``current_df`` must have one row per ``transaction_id``. Null equals null and NaN equals NaN.
    """
    key = "transaction_id"
    extracted_at = F.col("extraction_timestamp")
    # The source's id range is pushed down to the scan, so files of older transactions are skipped.
    in_range = F.col(key).between(
        *map(F.lit, current_df.agg(F.min(key), F.max(key)).first())
    )
    history_df = extracted_df.filter(
        (F.col("source_system") == source_system) & in_range
    )
    # The current row gets a null timestamp and is grouped with any identical historical rows.
    versions_df = (
        history_df.unionByName(current_df, allowMissingColumns=True)
        .groupBy(current_df.columns)
        .agg(
            F.max(extracted_at).alias("last_seen"),
            F.bool_or(extracted_at.isNull()).alias("is_current"),
        )
    )
    last_seen_df = versions_df.groupBy(key).agg(
        F.max("last_seen").alias("last_extracted"),
        F.max(F.when(F.col("is_current"), F.col("last_seen"))).alias("last_equal"),
    )
    is_new = F.isnull("last_extracted")
    change_type = F.when(is_new, "new").otherwise("changed")
    return (
        current_df.join(last_seen_df, key, "left")
        .filter(is_new | ~F.col("last_extracted").eqNullSafe(F.col("last_equal")))
        .select(*current_df.columns, change_type.alias("change_type"), "last_extracted")
    )
