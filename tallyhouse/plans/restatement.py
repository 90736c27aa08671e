"""Restate the categories of published sales after the product lookup changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.summaries import (
    as_daily_summary,
    combine_totals,
    sales_totals,
)
from tallyhouse.storage.bulk import bulk_settings, repartition_for_bulk_write
from tallyhouse.storage.scratch import scratch_scope, stage
from tallyhouse.storage.sinks import repartition_summary
from tallyhouse.storage.tables import PartitionedTable


def restate_categories(
    sales_table: PartitionedTable, daily_table: PartitionedTable, lookup: DataFrame
) -> DataFrame:
    """Update stored sales with their product's category from ``lookup`` and report the changes.

    A product with several lookup categories gets the minimum; one with none keeps its current
    category. Only date partitions with changes are rewritten. Returns the transaction count and
    revenue by date, old category and new category.
    """
    date_col = "extraction_date"
    lookup_categories = lookup.groupBy("product_id").agg(
        F.min("category").alias("listed")
    )
    new_category = F.coalesce("listed", "category")
    product_totals = (
        sales_totals(sales_table.read(), ["product_id", date_col, "category"])
        .join(lookup_categories, "product_id", "left")
        .withColumns({"old_category": F.col("category"), "category": new_category})
    )
    with bulk_settings(sales_table.spark):
        transitions = stage(
            combine_totals(product_totals, [date_col, "old_category", "category"]),
            "flows",
        )
    changes = transitions.filter(~F.col("old_category").eqNullSafe(F.col("category")))

    changed_dates = sales_table.partitions_of(changes)
    if changed_dates:
        # Write the summary first: a retry can still detect changes until the sales are rewritten.
        totals = combine_totals(
            transitions.filter(F.col(date_col).isin(changed_dates)),
            [date_col, "category"],
        )
        daily_table.replace_partitions(
            repartition_summary(as_daily_summary(totals), date_col)
        )
        affected = sales_table.read_partitions(changed_dates)
        joined = join_lookup(affected, lookup_categories, ["product_id"])
        restated = joined.withColumn("category", new_category)
        with scratch_scope(sales_table.spark), bulk_settings(sales_table.spark):
            sales_table.replace_partitions(
                repartition_for_bulk_write(restated, date_col, counted_in=affected)
            )
    return changes.select(
        date_col,
        "old_category",
        F.col("category").alias("new_category"),
        "transaction_count",
        "revenue",
    )
