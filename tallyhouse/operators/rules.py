"""Business rules that derive amounts, labels, running totals and date parts for each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bands import (
    PRICE_BOUNDS,
    TIER_BOUNDS,
    discount_tier,
    price_category,
)
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.ordering import running_sum
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.storage.scratch import stage


def add_total_amount(sales: DataFrame) -> DataFrame:
    """Add ``total_amount``: price times quantity, unrounded."""
    return sales.withColumn("total_amount", F.col("price") * F.col("quantity"))


def add_price_category(
    sales: DataFrame, bounds: tuple[float, float] = PRICE_BOUNDS
) -> DataFrame:
    """Add ``price_category``: Low, Medium or High, by unit price."""
    return sales.withColumn("price_category", price_category("price", bounds))


def add_discount_tier(
    sales: DataFrame, bounds: tuple[float, float] = TIER_BOUNDS
) -> DataFrame:
    """Add ``discount_tier``: Basic, Standard or Premium, by amount. No discount is applied."""
    return sales.withColumn("discount_tier", discount_tier("total_amount", bounds))


def label_sales(sales: DataFrame) -> DataFrame:
    """Add the row-level derived columns: total amount, price category and discount tier."""
    return add_discount_tier(add_price_category(add_total_amount(sales)))


def add_date_parts(
    sales: DataFrame,
    timestamp_col: str = "extraction_timestamp",
    prefix: str = "extraction",
) -> DataFrame:
    """Add the year, month and day of a timestamp in UTC."""
    extractors = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    day = utc_date(timestamp_col)
    return sales.withColumns(
        {f"{prefix}_{name}": extract(day) for name, extract in extractors.items()}
    )


def add_running_total_by_split(
    sales: DataFrame,
    partition_by: str = "product_id",
    order_by: str = "extraction_timestamp",
    value_col: str = "total_amount",
) -> list[DataFrame]:
    """Add ``running_total`` and return separate splits for non-hot keys and any hot keys.

    The first split is partitioned by product, so joining on product needs no further shuffle. A
    window would send a hot product's entire history to one task, so hot products are instead
    pre-aggregated per batch and the totals joined back without repartitioning by product.
    """
    window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum(value_col).over(window)
    hot_keys = find_hot_keys(sales, [partition_by])
    if hot_keys is None:
        return [sales.withColumn("running_total", running_total)]

    # Wrap the join key in a struct so it still matches when a field is null.
    batch_key = F.struct(partition_by, order_by).alias("_batch")
    batch_sums = (
        hot_keys.only(sales)
        .groupBy(partition_by, order_by)
        .agg(F.sum(value_col).alias("step"))
    )
    totals = running_sum(
        stage(batch_sums, "steps"), [partition_by], [order_by], running_total="step"
    )
    hot_with_totals = join_lookup(
        hot_keys.only(sales).select("*", batch_key),
        totals.select(batch_key, "running_total"),
        ["_batch"],
    )
    windowed = hot_keys.without(sales).withColumn("running_total", running_total)
    return [windowed, hot_with_totals.drop("_batch")]


def add_running_total(
    sales: DataFrame,
    partition_by: str = "product_id",
    order_by: str = "extraction_timestamp",
    value_col: str = "total_amount",
) -> DataFrame:
    """Add ``running_total``: the product's cumulative sum through the row's batch, ties included."""
    return union_sources(
        add_running_total_by_split(sales, partition_by, order_by, value_col)
    )


def apply_sales_rules(sales: DataFrame) -> DataFrame:
    """Apply all rules to cleaned sales. The input is scanned repeatedly, so materialize it first."""
    return add_date_parts(add_running_total(label_sales(sales)))
