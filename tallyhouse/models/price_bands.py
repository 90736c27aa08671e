"""Refit the price categories to observed prices using k-means on log price."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.bands import price_category
from tallyhouse.operators.cleaning import priced_sales
from tallyhouse.storage.scratch import stage


def _summarize_bands(prices: DataFrame, band: Column) -> DataFrame:
    return prices.groupBy(band.alias("price_category")).agg(
        F.sum("sales").alias("transaction_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.expr("sum(sales * log_price) / sum(sales)").alias("centre"),
    )


def _nearest_band(bands: Sequence[Row]) -> Column:
    """Return the nearest centroid's label, or the higher on a tie. ``bands`` must be ascending."""
    branches = [
        F.when(F.col("log_price") < (low.centre + high.centre) / 2, low.price_category)
        for low, high in pairwise(bands)
    ]
    return F.coalesce(*branches, F.lit(bands[-1].price_category))


def fit_price_bands(extracted: DataFrame, max_iterations: int = 50) -> DataFrame:
    """Fit price bands and return the transaction count, price range and typical price of each.

    Starting from the fixed thresholds, prices are reassigned to the band with the nearest mean log
    price until convergence. Iterations run over distinct prices and their counts, not raw sales.
    """
    price_counts = (
        priced_sales(extracted).groupBy("price").agg(F.count("*").alias("sales"))
    )
    prices = stage(price_counts.withColumn("log_price", F.log("price")), "prices")
    band, sizes = price_category("price"), []
    for _ in range(max_iterations):
        bands = sorted(
            _summarize_bands(prices, band).collect(), key=lambda row: row.min_price
        )
        # Bands are contiguous price ranges, so unchanged sizes imply convergence.
        previous_sizes = sizes
        sizes = [row.transaction_count for row in bands]
        if sizes == previous_sizes:
            break
        band = _nearest_band(bands)
    return (
        _summarize_bands(prices, band)
        .withColumn("typical_price", F.exp("centre"))
        .drop("centre")
    )
