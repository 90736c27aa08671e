"""Audits for incorrect or missing prices that the quality gate doesn't catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import (
    drop_duplicates,
    filter_valid,
    has_real_price,
    priced_sales,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.medians import lower_median
from tallyhouse.storage.scratch import stage

_OUTLIER_COLUMNS = ["transaction_id", "product_id", "extraction_timestamp", "price"]


def find_price_outliers(
    extracted: DataFrame, factor: float = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median."""
    sales = stage(priced_sales(extracted).select(_OUTLIER_COLUMNS), "priced-sales")
    medians = (
        lower_median(sales, ["product_id"], "price")
        .filter(F.col("row_count") >= min_sales)
        .select("product_id", F.col("median").alias("median_price"))
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    sales_with_median = join_lookup(
        sales, stage(medians, "median-prices"), ["product_id"], "inner"
    )
    outliers = sales_with_median.filter(direction.isNotNull())
    return outliers.select(*sales.columns, "median_price", direction.alias("direction"))


def _aggregate_unpriced_sales(extracted: DataFrame) -> DataFrame:
    """Count unpriced sales and their units by product and date.

    ``price_date`` is the product's latest date with a price, on or before the extraction date.
    """
    group_keys = ["product_id", "extraction_date"]
    valid = filter_valid(extracted)
    unpriced_totals = (
        drop_duplicates(
            valid.filter((F.isnull("price") | F.isnan("price")) & (valid.quantity > 0))
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("unpriced_rows"),
            F.sum("quantity").alias("unpriced_units"),
        )
    )
    priced_dates = valid.filter(has_real_price()).select(group_keys).distinct()
    # At most two rows per product and date, so the date count bounds each window partition's size.
    cumulative_window = Window.partitionBy("product_id").orderBy("extraction_date")
    is_priced = F.isnull("unpriced_rows")
    return (
        unpriced_totals.unionByName(priced_dates, allowMissingColumns=True)
        .withColumn(
            "price_date",
            F.max(F.when(is_priced, F.col(group_keys[1]))).over(cumulative_window),
        )
        .filter(~is_priced)
    )


def estimate_unpriced_revenue(extracted: DataFrame) -> DataFrame:
    """Estimate revenue for unpriced sales from the product's median on its last priced date."""
    unpriced_totals = stage(_aggregate_unpriced_sales(extracted), "unpriced-days")
    join_keys = ["product_id", "price_date"]
    price_history = extracted.withColumnRenamed("extraction_date", "price_date")
    reference_sales = join_lookup(
        priced_sales(price_history),
        unpriced_totals.select(join_keys),
        join_keys,
        "left_semi",
        counted_in=price_history,
    )
    medians = lower_median(reference_sales, join_keys, "price")
    return unpriced_totals.join(medians, join_keys, "left").select(
        *unpriced_totals.columns,
        F.col("median").alias("estimated_price"),
        (F.col("median") * F.col("unpriced_units")).alias("estimated_revenue"),
    )
