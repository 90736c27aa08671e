"""Approximate aggregations that use bounded-size sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.functions.times import month_start
from tallyhouse.operators.calendar import group_by_period_with_totals

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 4_000


def product_sketches(extracted: DataFrame) -> DataFrame:
    """Build a row count and HyperLogLog sketch of non-null product IDs per date and source."""
    return (
        extracted.filter(F.col("product_id").isNotNull())
        .groupBy("extraction_date", "source_system")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("product_id", SKETCH_BITS).alias("products"),
        )
    )


def distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products by source per day, week and month from ``product_sketches``."""
    levels = ["day", "week", "month"]
    merged_sketch = F.hll_union_agg("products")
    # Union the sketch with itself so that the estimate does not depend on row order.
    normalized_sketch = F.hll_union(merged_sketch, merged_sketch)
    return group_by_period_with_totals(
        sketches, "extraction_date", levels, "source_system"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(normalized_sketch).alias("approx_products"),
    )


def amount_quantiles(
    enriched: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of finite amounts per category. Each estimate is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        enriched.filter(is_finite("total_amount"))
        .groupBy("category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.percentile_approx("total_amount", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("position", "approx_amount"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("position")])
        .select("category", "percentile", "transaction_count", "approx_amount")
    )


def frequent_products(
    extracted: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of a month's rows using a frequent-items sketch.

    The count error is at most ``tolerance`` of the month's rows, so there are no false negatives
    and any false positive has a share within ``tolerance`` of ``min_share``.
    """
    # The sketch's error bound is 3.5 * rows / tracked items; size it for half the tolerance.
    max_items_tracked = math.ceil(7 / tolerance)
    share_threshold = min_share - tolerance / 2
    k = math.ceil(1 / (min_share - tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        extracted.filter(F.col("product_id").isNotNull())
        .groupBy(month_start().alias("month_start"))
        .agg(F.count("*").alias("month_rows"), top_k.alias("top"))
        .select(
            "month_start",
            "month_rows",
            F.inline("top").alias("product_id", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= F.col("month_rows") * share_threshold)
        .select("month_start", "product_id", "month_rows", "approx_rows")
    )
