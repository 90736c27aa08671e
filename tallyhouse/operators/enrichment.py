"""Enrich sales with product category and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import join_lookup

# Columns taken from the lookup table, and the default for missing values.
LOOKUP_LABELS = ("category", "supplier")
UNKNOWN = "Unknown"


def enrich_products(
    sales: DataFrame,
    lookup: DataFrame,
    on: str = "product_id",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Left join sales to the product lookup. A sale with several matches yields one row per match.

    A missing or null category or supplier is ``Unknown``. See ``join_lookup`` for ``counted_in``.
    """
    joined_df = join_lookup(
        sales, lookup.select(on, *LOOKUP_LABELS), [on], counted_in=counted_in
    )
    return joined_df.fillna(UNKNOWN, list(LOOKUP_LABELS)).select(
        *sales.columns, *LOOKUP_LABELS
    )
