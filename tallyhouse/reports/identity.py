"""Entity resolution for relisted or renamed products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import PLACEHOLDER_NAMES
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.summaries import combine_totals, sales_totals
from tallyhouse.storage.scratch import stage


def _build_name_edges(product_names: DataFrame) -> DataFrame:
    """Link each product to the lowest ID with the same name, as a star graph to avoid all pairs."""
    valid_names = product_names.filter(~F.col("product_name").isin(*PLACEHOLDER_NAMES))
    shared_names = (
        valid_names.groupBy("product_name")
        .agg(F.min("product_id").alias("a"), F.count("*").alias("products"))
        .filter("products > 1")
    )
    edges = join_lookup(
        valid_names, stage(shared_names, "shared-names"), ["product_name"], "inner"
    )
    return edges.select("a", F.col("product_id").alias("b"))


def product_identity_groups(sales: DataFrame) -> DataFrame:
    """Group products into connected components, linked transitively by shared names.

    Return each product with its group's lowest ID, size and revenue. Placeholder names do not
    create edges.
    """
    group_keys = ["product_id", "product_name"]
    product_names = stage(
        sales_totals(sales, group_keys).select(*group_keys, "revenue"), "product-names"
    )
    components = connected_components(
        _build_name_edges(product_names)
    ).withColumnRenamed("node", "product_id")
    members = stage(
        combine_totals(product_names, ["product_id"])
        .join(components, "product_id", "left")
        .withColumn("component", F.coalesce("component", "product_id")),
        "group-members",
    )
    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("revenue").alias("group_revenue"),
    )
    return join_lookup(members, groups, ["component"]).drop("component", "revenue")
