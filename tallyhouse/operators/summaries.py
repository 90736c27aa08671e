"""Sales aggregates and the daily and per-product summaries built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents
from tallyhouse.operators.enrichment import LOOKUP_LABELS, UNKNOWN
from tallyhouse.sizes import fits_broadcast

DAILY_SUMMARY_KEYS = ("extraction_date", "category")
PRODUCT_SUMMARY_KEYS = ("product_id", "product_name", "category")

_ADDITIVE_MEASURES = ("revenue", "transaction_count", "units")


def round_amounts_to_cents(sales: DataFrame) -> DataFrame:
    """Round ``total_amount`` to cents, dropping rows whose amount overflows the warehouse type."""
    return sales.withColumn("total_amount", to_cents("total_amount")).dropna(
        subset="total_amount"
    )


def add_lookup_weights(
    product_totals: DataFrame, lookup: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Join each product to its distinct label combinations in the lookup, each with a ``weight``.

    A sale counts once per matching lookup row. Instead of fanning out the join, duplicate lookup
    rows are collapsed into a weight for the caller to multiply by.
    """
    defaults = dict.fromkeys(labels, UNKNOWN)
    filled_lookup = lookup.fillna(defaults) if labels else lookup
    weights = filled_lookup.groupBy("product_id", *labels).agg(
        F.count("*").alias("weight")
    )
    return product_totals.join(weights, "product_id", "left").fillna(
        {"weight": 1, **defaults}
    )


def combine_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate ``sales_totals`` rows by the given keys."""
    agg_funcs = {**dict.fromkeys(_ADDITIVE_MEASURES, F.sum), "largest_amount": F.max}
    measures = [name for name in agg_funcs if name in totals.columns]
    return totals.groupBy(*keys).agg(
        *[agg_funcs[name](name).alias(name) for name in measures]
    )


def label_totals(
    product_totals: DataFrame, keys: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Re-aggregate totals that have a ``product_id`` by ``keys``, which may include lookup labels."""
    enriched = add_lookup_weights(
        product_totals, lookup, [key for key in keys if key in LOOKUP_LABELS]
    )
    weighted = {
        n: F.col(n) * F.col("weight")
        for n in _ADDITIVE_MEASURES
        if n in product_totals.columns
    }
    return combine_totals(enriched.withColumns(weighted), keys)


def sales_totals(
    sales: DataFrame, keys: Sequence[str], lookup: DataFrame | None = None
) -> DataFrame:
    """Compute ``revenue``, ``transaction_count``, ``units`` and ``largest_amount`` per key.

    With a ``lookup``, the keys may include ``category`` and ``supplier``, and the result is the
    same as enriching the sales first. If the lookup is too large to broadcast, sales are
    pre-aggregated per product before the join to reduce shuffle volume and avoid skew.
    """
    totals = sales.selectExpr(
        "*",
        "total_amount AS revenue",
        "1L AS transaction_count",
        "quantity AS units",
        "total_amount AS largest_amount",
    )
    if lookup is None:
        return combine_totals(totals, keys)
    if "product_id" in keys or not fits_broadcast(lookup):
        sales_keys = [key for key in keys if key not in (*LOOKUP_LABELS, "product_id")]
        totals = combine_totals(totals, ["product_id", *sales_keys])
    return label_totals(totals, keys, lookup)


def as_daily_summary(totals: DataFrame) -> DataFrame:
    """Project totals per date and category onto the daily summary schema."""
    return totals.select(
        *DAILY_SUMMARY_KEYS,
        F.col("revenue").alias("daily_revenue"),
        F.col("transaction_count").alias("daily_transaction_count"),
        (F.col("revenue") / F.col("transaction_count")).alias("daily_avg_transaction"),
        F.col("largest_amount").alias("daily_max_transaction"),
        F.lit("daily").alias("aggregation_level"),
    )


def as_product_summary(totals: DataFrame) -> DataFrame:
    """Project totals per product, name and category onto the product summary schema."""
    return totals.select(
        *PRODUCT_SUMMARY_KEYS,
        F.col("revenue").alias("product_total_revenue"),
        F.col("transaction_count").alias("product_transaction_count"),
        (F.col("revenue") / F.col("transaction_count")).alias(
            "product_avg_transaction"
        ),
        F.lit("product").alias("aggregation_level"),
    )


def daily_sales_summary(sales: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Compute unrounded revenue, count, average and maximum sale per extraction date and category.

    Omit ``lookup`` if the sales already have a category column.
    """
    return as_daily_summary(sales_totals(sales, DAILY_SUMMARY_KEYS, lookup))


def merge_daily_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the daily summaries of two sets of sales into one."""
    totals = left.unionByName(right).withColumnsRenamed(
        {
            "daily_revenue": "revenue",
            "daily_transaction_count": "transaction_count",
            "daily_max_transaction": "largest_amount",
        }
    )
    return as_daily_summary(combine_totals(totals, DAILY_SUMMARY_KEYS))


def product_sales_summary(
    sales: DataFrame, lookup: DataFrame | None = None
) -> DataFrame:
    """Compute unrounded revenue, count and average sale per product, name and category.

    Omit ``lookup`` if the sales already have a category column.
    """
    return as_product_summary(sales_totals(sales, PRODUCT_SUMMARY_KEYS, lookup))
