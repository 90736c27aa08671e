"""Entry points that run the reports on a snapshot of the input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import (
    composition,
    estimates,
    identity,
    periods,
    rankings,
    sampling,
)
from tallyhouse.snapshot import enrich_by_lookup, read_amounts, read_input, read_lookup
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.tables import VersionedTable


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 product summary rows by revenue."""
    sales = read_amounts(spark, data_dir, "product_name")
    return rankings.top_products(sales, read_lookup(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and month."""
    sales = read_amounts(spark, data_dir)
    return rankings.top_products_by_category(sales, read_lookup(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes to identify the main revenue drivers."""
    return rankings.product_abc_classes(read_amounts(spark, data_dir))


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and products by month, quarter and year, per category and overall."""
    sales = read_amounts(spark, data_dir)
    return periods.sales_calendar_rollup(sales, read_lookup(spark, data_dir))


def supplier_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's monthly revenue, revenue share and month-over-month growth ratio."""
    sales = read_amounts(spark, data_dir)
    return periods.supplier_monthly_revenue(sales, read_lookup(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category with a 7-day average and month-to-date sum."""
    sales = read_amounts(spark, data_dir)
    return periods.category_revenue_trend(sales, read_lookup(spark, data_dir))


def sales_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's average daily revenue on holidays, weekends and workdays."""
    sales = read_amounts(spark, data_dir)
    holidays = read_input(spark, data_dir, "holiday_calendar")
    return periods.sales_by_day_type(sales, read_lookup(spark, data_dir), holidays)


def late_sales_by_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and late-arriving sales per source by sale date, not extraction date."""
    sales = read_amounts(spark, data_dir, "source_system", "date_created")
    return periods.late_sales_by_sale_date(sales)


def price_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's sales by price category and discount tier."""
    return composition.price_tier_mix(
        read_amounts(spark, data_dir), read_lookup(spark, data_dir)
    )


def revenue_change_bridge(
    spark: SparkSession,
    data_dir: str,
    old_month: date = date(2024, 1, 1),
    new_month: date = date(2024, 2, 1),
) -> DataFrame:
    """Decompose each category's revenue change into volume, price, new and lost products."""
    sales = read_amounts(spark, data_dir)
    lookup = read_lookup(spark, data_dir)
    return composition.revenue_change_bridge(sales, lookup, old_month, new_month)


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per date and source, then estimate distinct products per period."""
    sketches = estimates.product_sketches(
        read_input(spark, data_dir, "sales_extracted")
    )
    table = VersionedTable(
        spark, new_scratch_path(spark, "product-sketches"), sketches.schema
    )
    table.write(sketches)
    return estimates.distinct_products(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile sale amounts per category to review tier thresholds."""
    return estimates.amount_quantiles(
        enrich_by_lookup(read_amounts(spark, data_dir), data_dir)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in each month's extracted rows, with approximate counts."""
    return estimates.frequent_products(read_input(spark, data_dir, "sales_extracted"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 sales per day and discount tier."""
    return sampling.audit_sample(read_input(spark, data_dir, "sales_extracted"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same product, matching on shared names."""
    return identity.product_identity_groups(
        read_amounts(spark, data_dir, "product_name")
    )
