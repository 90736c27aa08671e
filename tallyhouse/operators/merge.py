"""Insert and upsert operations for keyed tables. Keys are assumed to be non-null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import align_to_schema


def insert_if_absent(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    only_if_empty: bool = False,
) -> DataFrame:
    """Return ``target`` plus the first ``source`` row, by ``order_by``, for each new key.

    With ``only_if_empty``, a non-empty target is returned unchanged.
    """
    if only_if_empty and not target.isEmpty():
        return target
    sort_cols = [*order_by, *(name for name in source.columns if name not in order_by)]
    first_per_key = source.groupBy(*keys).agg(
        F.min(F.struct(sort_cols)).alias("_first")
    )
    new_rows = first_per_key.join(target, list(keys), "left_anti").select("_first.*")
    return target.unionByName(align_to_schema(new_rows, target.schema))


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
    on_change: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``target`` upserted with ``updates``, which must have at most one row per key.

    Columns missing from ``updates`` keep their existing values. ``on_insert`` sets those columns
    for new keys, and ``on_change`` for existing keys whose values differ (compared null-safely).
    """
    on_insert, on_change = on_insert or {}, on_change or {}
    value_cols = [name for name in updates.columns if name not in keys]
    joined = target.withColumn("_old", F.struct(value_cols)).join(
        updates.select(*keys, F.struct(value_cols).alias("_new")), list(keys), "full"
    )
    old, new = F.col("_old"), F.col("_new")

    def merge_column(name: str) -> Column:
        column = F.col(name)
        if name in value_cols:
            return F.when(new.isNull(), column).otherwise(new[name])
        if name in on_change:
            column = F.when(old != new, on_change[name]).otherwise(column)
        if name in on_insert:
            column = F.when(old.isNull(), on_insert[name]).otherwise(column)
        return column

    return joined.select([merge_column(name).alias(name) for name in target.columns])
