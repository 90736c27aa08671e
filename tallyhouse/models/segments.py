"""Cluster products by revenue, sales frequency and price level."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.storage.scratch import stage

FEATURES = ("revenue", "transaction_count", "avg_price")

_PRODUCTS_PER_TASK = 250_000
_MIN_TASKS = 8


def segment_products(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each sold product's metrics and ``segment``, numbered from 1 by ascending mean revenue.

    Segments are k-means clusters of the log-transformed, standardised metrics.
    """
    products = stage(
        sales.filter(is_finite("total_amount"))
        .groupBy("product_id")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.count("*").alias("transaction_count"),
            F.avg("price").alias("avg_price"),
        ),
        "product-measures",
    )
    log_features = [F.log1p(name) for name in FEATURES]
    means, stddevs = (
        F.array([agg_fn(col) for col in log_features])
        for agg_fn in (F.avg, F.stddev_pop)
    )
    count, means, stddevs = products.agg(F.count("*"), means, stddevs).first()
    if not count:
        return products.withColumn("segment", F.lit(1))

    z_scores = [
        F.round((col - m) / max(s, 1e-6), 6)
        for col, m, s in zip(log_features, means, stddevs)
    ]
    features_df = products.withColumn("features", array_to_vector(F.array(z_scores)))
    # Initial centroids are sampled per partition, so partition and sort deterministically.
    num_partitions = max(math.ceil(count / _PRODUCTS_PER_TASK), _MIN_TASKS)
    train_df = features_df.repartition(
        num_partitions, "product_id"
    ).sortWithinPartitions("product_id")
    clustered = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)
        .fit(train_df)
        .transform(features_df)
    )

    clusters = (
        clustered.groupBy("prediction").agg(F.avg("revenue").alias("revenue")).collect()
    )
    ids_by_revenue = [
        row.prediction for row in sorted(clusters, key=lambda row: row[::-1])
    ]
    segment = F.array_position(F.lit(ids_by_revenue), F.col("prediction")).cast("int")
    return clustered.select(*products.columns, segment.alias("segment"))
