"""Business rules for price categories and discount tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

# Categories in ascending order, and the inclusive lower bounds on unit price for Medium and High.
PRICE_CATEGORIES = ("Low", "Medium", "High")
PRICE_BOUNDS = (50, 200)

# Tiers in ascending order, and the exclusive lower bounds on sale amount for Standard and Premium.
DISCOUNT_TIERS = ("Basic", "Standard", "Premium")
TIER_BOUNDS = (500, 1000)


def price_category(
    price: Column | str, bounds: tuple[float, float] = PRICE_BOUNDS
) -> Column:
    """Bucket a unit price into a category. Lower bounds are inclusive; null and NaN map to High."""
    price = as_column(price)
    low, medium, high = PRICE_CATEGORIES
    return (
        F.when(price < bounds[0], low).when(price < bounds[1], medium).otherwise(high)
    )


def discount_tier(
    amount: Column | str, bounds: tuple[float, float] = TIER_BOUNDS
) -> Column:
    """Bucket a sale amount into a discount tier. Upper bounds are inclusive; null maps to Basic."""
    amount = as_column(amount)
    basic, standard, premium = DISCOUNT_TIERS
    return (
        F.when(amount > bounds[1], premium)
        .when(amount > bounds[0], standard)
        .otherwise(basic)
    )
