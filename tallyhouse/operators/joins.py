"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sizes import fits_broadcast


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Output keys come from ``left``."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [F.col(name).eqNullSafe(F.col(right_keys[name])) for name in on]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup of any size: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Spark broadcasts a lookup that it knows to be small. Otherwise hot keys are detected first,
    their rows are salted, and only their lookup rows are replicated for each salt. If ``df`` is
    expensive to compute, pass its stored source table as ``counted_in`` to count the keys there.
    """
    key_source_df = df if counted_in is None else counted_in
    hot_keys = None if fits_broadcast(lookup) else find_hot_keys(key_source_df, on)
    if hot_keys is None:
        return df.join(lookup, list(on), how)
    return (
        hot_keys.salt(df)
        .join(hot_keys.repeat(lookup), [*on, "_salt"], how)
        .drop("_salt")
    )
