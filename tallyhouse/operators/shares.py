"""Repartitioning into bounded-size partitions that co-locate equal rows in a single shuffle.

Spark runs a partial aggregation before shuffling. With few duplicates, this holds a task's entire
input in memory and spills it for no benefit. This module shuffles first, choosing the partition
count from the row count. Only hot-key rows skip the repartition and are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhouse.operators.skew import (
    HotKeys,
    hashable_non_float_columns,
    find_hot_keys,
    rows_per_slice,
)
from tallyhouse.schemas import quoted
from tallyhouse.sizes import compute_task_count
from tallyhouse.storage.scratch import stage, stage_in_buckets


@dataclass(frozen=True, eq=False)
class KeySplit:
    """All rows for a subset of keys, plus a DataFrame (``counted_in``) for cheap key counts.

    If ``key`` is set, the rows are partitioned by it into ``tasks`` partitions, so aggregations,
    windows and joins on that key need no shuffle. If ``busy`` is set, the split contains only the
    rows for those hot keys.
    """

    rows: DataFrame
    counted_in: DataFrame
    key: str | None = None
    tasks: int = 1
    busy: HotKeys | None = None

    @property
    def is_dealt_out(self) -> bool:
        """Whether the rows can be aggregated as is. Hot-key rows need ``split_for_aggregation``."""
        return self.busy is None

    def staged(self, result: DataFrame, label: str) -> KeySplit:
        """Stage ``result`` and return a copy of this split holding it, preserving partitioning."""
        if self.key:
            staged_df = stage_in_buckets(result, label, self.key, self.tasks)
        else:
            staged_df = stage(result, label)
        return replace(self, rows=staged_df, counted_in=staged_df)

    def narrow(self, lookup: DataFrame | None) -> DataFrame | None:
        """Filter a lookup to this split's hot keys, if any, which usually makes it broadcastable."""
        if self.busy is None or lookup is None:
            return lookup
        return stage(self.busy.only(lookup), "busy-lookup")


def split_for_aggregation(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[DataFrame]:
    """Split rows into parts that can be aggregated independently by ``columns`` (default: all).

    The input is scanned several times, so it should come directly from a materialized table.
    """
    # Spark normalizes doubles before grouping, so partitioning by them would cause a second shuffle.
    keys = [
        name
        for name in hashable_non_float_columns(df)
        if columns is None or name in columns
    ]
    num_partitions = _required_task_count(df) if keys else 1
    if num_partitions == 1:
        return [df]
    hot_keys = find_hot_keys(df, keys)
    repartitioned = (hot_keys.without(df) if hot_keys else df).repartition(
        num_partitions, *map(quoted, keys)
    )
    return [repartitioned, hot_keys.only(df)] if hot_keys else [repartitioned]


def split_by_key_skew(df: DataFrame, key: str) -> list[KeySplit]:
    """Return a split for non-hot keys, partitioned by key, followed by one for any hot keys."""
    num_partitions = _required_task_count(df)
    if num_partitions == 1:
        return [KeySplit(df, df)]
    # Use half the usual threshold so later estimates find no hot keys in the remaining rows.
    hot_keys = find_hot_keys(df, [key], max(rows_per_slice(df.sparkSession) // 2, 1))
    non_hot = hot_keys.without(df) if hot_keys else df
    non_hot_split = KeySplit(
        non_hot.repartition(num_partitions, key), non_hot, key, num_partitions
    )
    return (
        [non_hot_split, KeySplit(hot_keys.only(df), hot_keys.only(df), busy=hot_keys)]
        if hot_keys
        else [non_hot_split]
    )


def _required_task_count(df: DataFrame) -> int:
    return 1 if df.isStreaming else compute_task_count(df.sparkSession, df.count())
