"""Revenue mix and price-volume variance reports by category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bands import DISCOUNT_TIERS
from tallyhouse.functions.money import from_cents, divide_half_up
from tallyhouse.functions.times import month_start
from tallyhouse.operators.rules import label_sales
from tallyhouse.operators.summaries import round_amounts_to_cents, sales_totals


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def price_tier_mix(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pivot transaction count and revenue by discount tier, per category and price category."""
    group_keys = ["category", "price_category", "discount_tier"]
    totals = sales_totals(label_sales(sales), group_keys, lookup)
    pivot_exprs = [
        _sum_where(F.col("discount_tier") == tier, F.col(measure)).alias(
            f"{tier.lower()}_{suffix}"
        )
        for suffix, measure in (("count", "transaction_count"), ("revenue", "revenue"))
        for tier in DISCOUNT_TIERS
    ]
    return totals.groupBy("category", "price_category").agg(*pivot_exprs)


def _in_month(month: date) -> Column:
    """Build a month predicate directly on ``extraction_date`` to allow partition pruning."""
    return F.col("extraction_date").between(
        month.replace(day=1), F.last_day(F.lit(month))
    )


def revenue_change_bridge(
    sales: DataFrame, lookup: DataFrame, old_month: date, new_month: date
) -> DataFrame:
    """Decompose each category's revenue change between two months into four components.

    New revenue equals old revenue plus gained-product revenue, minus lost-product revenue, plus the
    volume and price effects for products sold in both months. The volume effect is the change in
    units at the old average price; the price effect is the residual. Totals reconcile to the cent.
    """
    is_old = _in_month(old_month)
    is_new = _in_month(new_month)
    sales_cents = round_amounts_to_cents(
        sales.filter((is_old | is_new) & (F.col("quantity") > 0))
    )
    monthly_sales = sales_cents.withColumn("extraction_date", month_start())
    product_totals = (
        sales_totals(
            monthly_sales, ["category", "product_id", "extraction_date"], lookup
        )
        .groupBy("category", "product_id")
        .agg(
            _sum_where(is_old, F.col("revenue")).alias("old"),
            _sum_where(is_new, F.col("revenue")).alias("new"),
            _sum_where(is_old, F.col("units")).alias("old_units"),
            _sum_where(is_new, F.col("units")).alias("new_units"),
        )
    )
    old_cents, new_cents, old_units, new_units = map(
        F.col, ("old", "new", "old_units", "new_units")
    )
    in_both_months = (old_units > 0) & (new_units > 0)
    volume_effect = divide_half_up(
        old_cents.cast("decimal(18,0)") * (new_units - old_units), old_units
    )
    agg_exprs = {
        "old_revenue": F.sum(old_cents),
        "new_revenue": F.sum(new_cents),
        "gained_revenue": _sum_where(old_units == 0, new_cents),
        "lost_revenue": _sum_where(new_units == 0, old_cents),
        "volume_effect": _sum_where(in_both_months, volume_effect),
        "price_effect": _sum_where(in_both_months, new_cents - old_cents)
        - _sum_where(in_both_months, volume_effect),
    }
    return product_totals.groupBy("category").agg(
        *[from_cents(expr).alias(name) for name, expr in agg_exprs.items()]
    )
