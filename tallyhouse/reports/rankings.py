"""Product rankings by revenue.

Amounts are summed in integer cents, so ranks and ties do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import from_cents
from tallyhouse.functions.times import month_start
from tallyhouse.operators.ordering import running_sum
from tallyhouse.operators.summaries import (
    PRODUCT_SUMMARY_KEYS,
    round_amounts_to_cents,
    sales_totals,
)

# Upper bounds of classes A and B, as cumulative percentages of total revenue.
ABC_LIMITS = (80, 95)


def top_products(sales: DataFrame, lookup: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` product summary rows by revenue, breaking ties by the summary keys."""
    sort_keys = [F.desc("revenue"), *PRODUCT_SUMMARY_KEYS]
    top_n = (
        sales_totals(round_amounts_to_cents(sales), PRODUCT_SUMMARY_KEYS, lookup)
        .orderBy(sort_keys)
        .limit(n)
    )
    # The unpartitioned window is safe because it processes at most ``n`` rows.
    return top_n.select(
        F.row_number().over(Window.orderBy(sort_keys)).alias("revenue_rank"),
        *PRODUCT_SUMMARY_KEYS,
        from_cents("revenue").alias("product_total_revenue"),
        F.col("transaction_count").alias("product_transaction_count"),
    )


def top_products_by_category(
    sales: DataFrame, lookup: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue per category and month, with their revenue share."""
    group_keys = ["month_start", "category"]
    monthly_sales = round_amounts_to_cents(sales).withColumn(
        "month_start", month_start()
    )
    product_totals = sales_totals(monthly_sales, [*group_keys, "product_id"], lookup)
    category_totals = product_totals.groupBy(group_keys).agg(
        F.sum("revenue").alias("group_revenue")
    )
    # Spark keeps only each task's top ``n`` rows per group before shuffling for this window.
    rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(F.desc("revenue"), "product_id")
    )
    top_n = product_totals.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= n
    )
    return top_n.join(category_totals, group_keys).select(
        *group_keys,
        "revenue_rank",
        "product_id",
        from_cents("revenue").alias("revenue"),
        F.try_divide("revenue", "group_revenue").alias("revenue_share"),
    )


def product_abc_classes(
    sales: DataFrame, thresholds: tuple[int, int] = ABC_LIMITS
) -> DataFrame:
    """Compute each product's revenue rank, cumulative revenue and ABC class.

    The class is based on the cumulative revenue share of all higher-ranked products.
    """
    product_totals = sales_totals(round_amounts_to_cents(sales), ["product_id"]).select(
        "product_id", "revenue"
    )
    sort_keys = [F.desc("revenue"), "product_id"]
    ranked = running_sum(
        product_totals, [], sort_keys, revenue_rank=F.lit(1), cumulative="revenue"
    )
    total = F.lit(ranked.agg(F.sum("revenue")).first()[0]).cast("decimal(20,0)")
    scaled_prior_sum = (F.col("cumulative") - F.col("revenue")).cast(
        "decimal(20,0)"
    ) * 100
    abc_class = F.when(scaled_prior_sum < total * thresholds[0], "A").when(
        scaled_prior_sum < total * thresholds[1], "B"
    )
    return ranked.select(
        "product_id",
        from_cents("revenue").alias("revenue"),
        "revenue_rank",
        from_cents("cumulative").alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )
