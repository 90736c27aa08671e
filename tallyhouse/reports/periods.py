"""Revenue reports by calendar period, day, day type and sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_date
from tallyhouse.functions.times import month_start
from tallyhouse.operators.calendar import (
    date_span,
    fill_calendar,
    group_by_period_with_totals,
)
from tallyhouse.operators.summaries import combine_totals, sales_totals
from tallyhouse.storage.scratch import stage
from tallyhouse.warehouse.dimensions import build_date_dim


def sales_calendar_rollup(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Roll up revenue, sales, units and distinct products by month, quarter, year and all time.

    Each period has one row per category, plus a total row with a null category.
    """
    monthly_sales = sales.withColumn("month", month_start())
    product_totals = sales_totals(
        monthly_sales, ["month", "category", "product_id"], lookup
    )
    # Co-locate each product's few rows so that deduplicating per period needs no extra shuffle.
    repartitioned = product_totals.repartition("product_id")
    levels = ["month", "quarter", "year", "all"]
    return group_by_period_with_totals(repartitioned, "month", levels, "category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("units").alias("units"),
        F.count_distinct("product_id").alias("product_count"),
    )


def supplier_monthly_revenue(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each supplier's monthly revenue, revenue share and month-over-month growth ratio."""
    group_keys = ["supplier", "month_start"]
    monthly_sales = sales.withColumn("month_start", month_start())
    grouped_products = sales_totals(
        monthly_sales, [*group_keys, "product_id"], lookup
    ).groupBy(group_keys)
    supplier_totals = stage(
        grouped_products.agg(
            F.sum("revenue").alias("revenue"), F.count("*").alias("product_count")
        ),
        "supplier-months",
    )
    # The broadcast table and each supplier's window partition stay small: one row per month.
    month_totals = supplier_totals.groupBy("month_start").agg(
        F.sum("revenue").alias("month_revenue")
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("supplier").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        supplier_totals.join(F.broadcast(month_totals), "month_start")
        .select(
            *supplier_totals.columns,
            F.try_divide("revenue", "month_revenue").alias("revenue_share"),
        )
        .withColumn("previous_revenue", F.max("revenue").over(prev_month_window))
        .withColumn("growth_ratio", F.try_divide("revenue", "previous_revenue"))
    )


def category_revenue_trend(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category with a 7-day average and month-to-date sum."""
    date_col = "extraction_date"
    daily_totals = sales_totals(sales, ["category", date_col], lookup).select(
        "category", date_col, "revenue"
    )
    series = fill_calendar(daily_totals, ["category"], date_col, *date_span(sales))
    category_window = Window.partitionBy("category").orderBy(date_col)
    month_window = Window.partitionBy("category", month_start(date_col)).orderBy(
        date_col
    )
    return series.withColumn("revenue", F.ifnull("revenue", F.lit(0))).withColumns(
        {
            "average_7d": F.avg("revenue").over(category_window.rowsBetween(-6, 0)),
            "week_before_revenue": F.lag("revenue", 7).over(category_window),
            "month_to_date": F.sum("revenue").over(month_window),
        }
    )


def sales_by_day_type(
    sales: DataFrame, lookup: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute category revenue on holidays, weekends and workdays, total and per calendar day."""
    date_col = "extraction_date"
    day_type = F.when(F.col("is_holiday"), "holiday").when(
        F.col("is_weekend"), "weekend"
    )
    calendar = (
        build_date_dim(sales.sparkSession, *date_span(sales), holidays)
        .select(
            F.col("date_key").alias(date_col),
            day_type.otherwise("workday").alias("day_type"),
        )
        .withColumn(
            "calendar_days",
            F.count("*").over(Window.partitionBy("day_type")).cast("int"),
        )
    )
    daily_totals = sales_totals(sales, ["category", date_col], lookup).join(
        F.broadcast(calendar), date_col
    )
    return (
        combine_totals(daily_totals, ["category", "day_type", "calendar_days"])
        .select("category", "day_type", "transaction_count", "revenue", "calendar_days")
        .withColumn("avg_daily_revenue", F.col("revenue") / F.col("calendar_days"))
    )


def late_sales_by_sale_date(sales: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Aggregate total and late-arriving sales by source and sale date.

    A sale is late if it was extracted more than ``allowed_delay_days`` after its sale date. Sales
    whose date is unparseable or later than their extraction are grouped under a null ``sale_date``.
    """
    parsed_date = parse_date("date_created")
    sale_date = F.when(parsed_date <= F.col("extraction_date"), parsed_date)
    delay_days = F.date_diff("extraction_date", "sale_date")
    is_late = delay_days > allowed_delay_days
    # Pre-aggregate so that each distinct date string is parsed only once per batch.
    return (
        sales_totals(sales, ["source_system", "extraction_date", "date_created"])
        .withColumn("sale_date", sale_date)
        .groupBy("source_system", "sale_date")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.when(is_late, F.col("transaction_count")).otherwise(0)).alias(
                "late_count"
            ),
            F.sum(F.when(is_late, F.col("revenue")).otherwise(0)).alias("late_revenue"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
