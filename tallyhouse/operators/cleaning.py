"""Clean extracted sales: deduplicate, fill missing values and drop invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.shares import split_for_aggregation

# Default values for a missing name, price or quantity.
SALES_DEFAULTS = {"product_name": "Unknown Product", "price": 0.0, "quantity": 0}

# Normalized names that do not identify a product.
PLACEHOLDER_NAMES = ("", SALES_DEFAULTS["product_name"].upper())


def drop_duplicates(
    df: DataFrame, subset: Sequence[str] | None = None, dealt_out: bool = False
) -> DataFrame:
    """Deduplicate rows on all columns, or on ``subset``.

    Full-row deduplication keeps task sizes bounded, even for heavily duplicated rows. Set
    ``dealt_out`` if ``split_by_key_skew`` has already partitioned the rows that way.
    With a subset the greatest row is kept, which makes the result deterministic.
    """
    if subset is None:
        return union_sources(
            [part.distinct() for part in _split_for_deduplication(df, dealt_out)]
        )
    return df.groupBy(*subset).agg(F.max(F.struct("*")).alias("kept")).select("kept.*")


def _split_for_deduplication(df: DataFrame, dealt_out: bool) -> list[DataFrame]:
    return [df] if dealt_out else split_for_aggregation(df)


def fingerprint_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace the string columns, except those in ``keep``, with a combined 128-bit hash.

    Strings are most of a row's size, and many reports need them only for deduplication. Numbers
    and timestamps are unchanged, so only rows that match on all of those rely on the hash.
    """
    string_cols = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in keep
    ]
    # xxhash64 skips nulls, so hash a null indicator along with each column.
    hash_inputs = [expr for name in string_cols for expr in (F.isnull(name), name)]
    hash_cols = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_text_{seed}") for seed in (1, 2)
    ]
    return df.select("*", *hash_cols).drop(*string_cols)


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, object] = SALES_DEFAULTS
) -> DataFrame:
    """Replace null and NaN with each column's default. Empty strings are preserved."""
    return df.fillna(dict(defaults))


def normalize_text(
    df: DataFrame, columns: Sequence[str] = ("product_name",)
) -> DataFrame:
    """Uppercase and trim string columns. Tabs and non-breaking spaces are preserved."""
    return df.withColumns({name: F.trim(F.upper(name)) for name in columns})


def is_valid_sale() -> Column:
    """Return a predicate for rows with a product id and no negative price or quantity.

    Null prices and quantities pass because they default to zero.
    """
    return F.expr(
        "product_id IS NOT NULL"
        " AND (price IS NULL OR price >= 0) AND (quantity IS NULL OR quantity >= 0)"
    )


def invalid_reasons() -> Column:
    """Return a row's validation failures as warehouse quarantine reason codes."""
    negative_reasons = [
        F.when(F.col(n) < 0, f"non_negative:{n}") for n in ("price", "quantity")
    ]
    return F.concat_ws(
        " ", F.when(F.isnull("product_id"), "not_null:product_id"), *negative_reasons
    )


def has_real_price() -> Column:
    """Return a predicate for rows with a finite, positive price."""
    return (F.col("price") > 0) & is_finite("price")


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep valid sales. The predicate uses raw values, so it is pushed down to the Parquet scan."""
    return df.filter(is_valid_sale())


def standardize_sales(deduplicated_df: DataFrame) -> DataFrame:
    """Drop invalid rows, fill defaults and normalize names in already deduplicated sales."""
    defaults = {
        name: v for name, v in SALES_DEFAULTS.items() if name in deduplicated_df.columns
    }
    filled_df = fill_defaults(filter_valid(deduplicated_df), defaults)
    return normalize_text(filled_df) if "product_name" in defaults else filled_df


def clean_sales(extracted_df: DataFrame, dealt_out: bool = False) -> DataFrame:
    """Deduplicate, validate and standardize extracted sales.

    Deduplication uses the raw values, so rows that only become equal after cleaning are all kept.
    """
    return standardize_sales(drop_duplicates(extracted_df, dealt_out=dealt_out))


def priced_sales(extracted_df: DataFrame) -> DataFrame:
    """Return distinct valid sales with a finite, positive price.

    Numeric columns keep their raw values; string columns are replaced by a hash.
    """
    return drop_duplicates(
        fingerprint_text(extracted_df.filter(is_valid_sale() & has_real_price()))
    )


def count_row_occurrences(df: DataFrame, dealt_out: bool = False) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    parts = _split_for_deduplication(df, dealt_out)
    count_expr = F.count("*").alias("copies")
    return union_sources([part.groupBy(df.columns).agg(count_expr) for part in parts])


def cleaning_counts() -> list[Column]:
    """Return aggregates over ``count_row_occurrences`` that account for every extracted row."""
    input_rows = F.coalesce(F.sum("copies"), F.lit(0))
    return [
        input_rows.alias("input_rows"),
        (input_rows - F.count("*")).alias("duplicate_rows"),
        F.count_if(~is_valid_sale()).alias("invalid_rows"),
        F.count_if(is_valid_sale()).alias("kept_rows"),
    ]


def cleaning_audit(extracted_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the input, duplicate, invalid and retained rows, optionally grouped by ``keys``."""
    return (
        count_row_occurrences(fingerprint_text(extracted_df, keys))
        .groupBy(*keys)
        .agg(*cleaning_counts())
    )
