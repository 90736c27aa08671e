"""Builders for the date dimension, product dimension and product price history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bands import price_category
from tallyhouse.functions.times import format_path_timestamp
from tallyhouse.operators.calendar import build_date_range
from tallyhouse.operators.cleaning import PLACEHOLDER_NAMES, priced_sales
from tallyhouse.operators.merge import insert_if_absent
from tallyhouse.warehouse.constraints import (
    select_accepted,
    apply_column_defaults,
    select_rejected,
    validate_rows,
)
from tallyhouse.warehouse.specs import DATE_DIM, PRODUCT_DIM
from tallyhouse.warehouse.store import Warehouse

PRODUCT_ATTRIBUTES = ("product_name", "category", "supplier", "price_category")


def build_date_dim(
    spark: SparkSession,
    start: date | None,
    end: date | None,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Build one row per day with calendar attributes (Monday = 1) and weekend and holiday flags."""
    return add_date_attributes(
        build_date_range(spark, start, end, "date_key"), holidays
    )


def add_date_attributes(
    days: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Add the date dimension's columns for each row's ``date_key``."""
    day = F.col("date_key")
    days = days.withColumns(
        {
            "year": F.year(day),
            "month": F.month(day),
            "day": F.dayofmonth(day),
            "quarter": F.quarter(day),
            "month_name": F.date_format(day, "MMMM"),
            "day_of_week": F.weekday(day) + 1,
            "day_name": F.date_format(day, "EEEE"),
            "is_weekend": F.weekday(day) >= 5,
        }
    )
    if holidays is None:
        return days.withColumn("is_holiday", F.lit(False))
    holiday_flags = holidays.selectExpr(
        "holiday_date AS date_key", "true AS is_holiday"
    )
    return days.join(holiday_flags.distinct(), "date_key", "left").fillna(
        {"is_holiday": False}
    )


def extend_date_dim(
    warehouse: Warehouse,
    days: Sequence[date],
    run_time: datetime,
    holidays: DataFrame | None = None,
) -> None:
    """Upsert the date dimension to cover the full calendar years spanned by ``days``.

    Without ``holidays``, existing dates keep their holiday flag and new dates default to false.
    """
    date_range = (
        (date(min(days).year, 1, 1), date(max(days).year, 12, 31))
        if days
        else (None, None)
    )
    dates = build_date_dim(warehouse.spark, *date_range, holidays)
    warehouse.upsert(
        DATE_DIM, dates.drop("is_holiday") if holidays is None else dates, run_time
    )


def product_ranking_struct() -> Column:
    """Return a sortable struct whose maximum per product holds the preferred attributes.

    Rank non-placeholder names highest, then the latest timestamp, then the greatest attributes.
    """
    has_name = ~F.col("product_name").isin(*PLACEHOLDER_NAMES)
    return F.struct(
        has_name.alias("has_name"), "extraction_timestamp", *PRODUCT_ATTRIBUTES
    )


def build_product_dim(facts: DataFrame) -> DataFrame:
    """Build one row per sold product, with its name, category, supplier and price category."""
    top_ranked = facts.groupBy("product_id").agg(
        F.max(product_ranking_struct()).alias("fact")
    )
    return top_ranked.select(
        "product_id", *[f"fact.{name}" for name in PRODUCT_ATTRIBUTES]
    )


def seed_products(
    warehouse: Warehouse,
    submissions: DataFrame,
    run_time: datetime,
    only_if_empty: bool = False,
) -> None:
    """Insert submitted products missing from the dimension, leaving existing ones unchanged.

    Invalid entries are quarantined. Valid ones are deduplicated by key, keeping the lowest
    ``entry_no``. With ``only_if_empty``, nothing is inserted into a non-empty dimension.
    """
    validated = validate_rows(submissions, PRODUCT_DIM)
    rejected = select_rejected(validated).withColumn(
        "given", F.col("given").withField("entry_no", F.col("entry_no"))
    )
    warehouse.set_aside(PRODUCT_DIM, format_path_timestamp(run_time), rejected)
    table = warehouse.table(PRODUCT_DIM)
    incoming = apply_column_defaults(select_accepted(validated), PRODUCT_DIM, run_time)
    seeded = insert_if_absent(
        table.read(), incoming, PRODUCT_DIM.key, ["entry_no"], only_if_empty
    )
    table.write(seeded)


def build_price_history(extracted: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's price, with contiguous validity intervals.

    The daily price is the mode, with ties going to the lowest price. ``valid_to`` is exclusive.
    """
    daily_prices = (
        priced_sales(extracted)
        .groupBy("product_id", "extraction_date", "price")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("product_id", F.col("extraction_date").alias("valid_from"))
        .agg(F.min(F.struct("rarity", "price"))["price"].alias("price"))
    )
    # With one row per product and date, window partition size is bounded by the number of dates.
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(product_window)
    return (
        daily_prices.withColumn("price_before", F.lag("price").over(product_window))
        .filter(~F.col("price").eqNullSafe(F.col("price_before")))
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version_no"),
            "price",
            price_category("price").alias("price_category"),
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
