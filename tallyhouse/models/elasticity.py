"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import priced_sales
from tallyhouse.operators.summaries import add_lookup_weights


def price_elasticity(extracted_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Regress log quantity on log price for each category, with product fixed effects.

    The slope is the within estimator, ``sum(Sxy) / sum(Sxx)`` over products, so one aggregate per
    product replaces a regression with a dummy variable for each. It is null if no product in the
    category has two distinct prices.
    """
    log_price = F.log("price")
    log_quantity = F.log("quantity")
    weight = F.col("weight")
    product_stats_df = (
        priced_sales(extracted_df.filter("quantity > 0"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales"),
            F.regr_sxx(log_quantity, log_price).alias("variation"),
            F.regr_sxy(log_quantity, log_price).alias("covariation"),
            (F.min("price") < F.max("price")).alias("was_repriced"),
        )
    )
    repriced_weight = F.when(F.col("was_repriced"), weight)
    slope = F.try_divide(
        *[F.sum(repriced_weight * F.col(name)) for name in ("covariation", "variation")]
    )
    return (
        add_lookup_weights(product_stats_df, lookup_df, ["category"])
        .groupBy("category")
        .agg(
            F.sum(weight * F.col("sales")).alias("transaction_count"),
            F.count("*").alias("product_count"),
            slope.alias("elasticity"),
        )
    )
