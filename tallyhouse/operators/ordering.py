"""Scalable cumulative aggregates and sequential IDs over ordered data.

A standard window sends all rows of a key to one task. This module range-partitions large inputs
into equal-sized slices, processes each independently, and propagates totals between slices through
a small carry-over table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.skew import find_hot_keys, deterministic_salt
from tallyhouse.storage.scratch import stage

Order = Sequence[Column | str]
Outputs = Mapping[str, Column | str]

# Column where ``stage_with_positions`` records the ID of the task that wrote each row.
TASK_ID_COLUMN = "_task"

# The low bits of ``monotonically_increasing_id``, which hold the row's position in its partition.
_POSITION_MASK = 2**33 - 1


class _MergeableAggregate(NamedTuple):
    """An aggregate and a function that merges two partial results. Null represents no rows."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _MergeableAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
_MAX = _MergeableAggregate(F.max, F.greatest)


def running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    tasks: int = 1,
    **outputs: Column | str,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each entry in ``outputs``.

    If ``tasks`` > 1, repartition by key into that many partitions, overriding the session default.
    """
    return _add_cumulative_aggregates(rows, keys, order_by, outputs, _SUM, tasks)


def running_max(
    rows: DataFrame, keys: Sequence[str], order_by: Order, **outputs: Column | str
) -> DataFrame:
    """Add a per-key cumulative max, including the current row, for each entry in ``outputs``."""
    return _add_cumulative_aggregates(rows, keys, order_by, outputs, _MAX)


def repartition_by_range(
    rows: DataFrame, order_by: Order, tie_breaker: Column | None = None
) -> DataFrame:
    """Range-partition rows evenly by ``order_by``. Tied rows may span multiple partitions."""
    salted = rows.withColumn(
        "_tie", deterministic_salt(rows) if tie_breaker is None else tie_breaker
    )
    return salted.repartitionByRange(
        _shuffle_partition_count(rows), *order_by, "_tie"
    ).drop("_tie")


def _shuffle_partition_count(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def _cumulative_window(
    keys: Sequence[str], order_by: Order, end: int = Window.currentRow
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _add_cumulative_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    outputs: Outputs,
    agg: _MergeableAggregate,
    tasks: int = 1,
) -> DataFrame:
    if not keys:
        return _add_cumulative_aggregates_sliced(rows, keys, order_by, outputs, agg)
    window = _cumulative_window(keys, order_by)
    output_cols = {
        name: agg.aggregate(value).over(window) for name, value in outputs.items()
    }
    hot_keys = find_hot_keys(rows, keys)
    non_hot = hot_keys.without(rows) if hot_keys else rows
    windowed = (
        non_hot.repartition(tasks, *keys) if tasks > 1 else non_hot
    ).withColumns(output_cols)
    if hot_keys is None:
        return windowed
    sliced = _add_cumulative_aggregates_sliced(
        hot_keys.only(rows), keys, order_by, outputs, agg
    )
    return windowed.unionByName(sliced)


def _add_cumulative_aggregates_sliced(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    outputs: Outputs,
    agg: _MergeableAggregate,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    partitioned = repartition_by_range(rows, [*keys, *order_by]).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced = stage(partitioned, "slices")
    slice_keys = [*keys, "_slice"]
    carry_cols = {name: f"_carried_{name}" for name in outputs}

    preceding_window = _cumulative_window(keys, ["_slice"], end=-1)
    # Only a slice's first key can continue from an earlier slice, so at most one row per slice.
    carry_over = (
        sliced.groupBy(slice_keys)
        .agg(
            *[
                agg.aggregate(value).alias(carry_cols[name])
                for name, value in outputs.items()
            ]
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding_window)
                for name in carry_cols.values()
            }
        )
        .withColumn("_continues", F.count("*").over(preceding_window) > 0)
        .filter("_continues")
    )
    slice_window = _cumulative_window(slice_keys, order_by)
    output_cols = {
        name: agg.combine(
            F.col(carry_cols[name]), agg.aggregate(value).over(slice_window)
        )
        for name, value in outputs.items()
    }
    # Partition by slice ID, since hashing would put several slices in one task and leave others idle.
    repartitioned = sliced.repartitionById(_shuffle_partition_count(rows), "_slice")
    joined = join_null_safe(repartitioned, F.broadcast(carry_over), slice_keys)
    return joined.withColumns(output_cols).drop(
        "_slice", "_continues", *carry_cols.values()
    )


def get_max_key(rows: DataFrame, key_col: str) -> int:
    """Return the maximum value of a key column, or 0 if there is none."""
    return rows.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]


def assign_surrogate_keys(
    rows: DataFrame, key_col: str, order_by: Order, start: int = 1
) -> DataFrame:
    """Assign consecutive surrogate keys from ``start`` in sort order, using a single shuffle."""
    sorted_rows = repartition_by_range(rows, order_by).sortWithinPartitions(*order_by)
    return assign_sequential_ids(sorted_rows, key_col, start)


def assign_sequential_ids(rows: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Stage rows and assign consecutive IDs from ``start`` in existing order, without a shuffle."""
    staged = stage_with_positions(rows)
    return assign_ids_from_positions(
        staged, staged.groupBy(TASK_ID_COLUMN).count(), id_col, start
    )


def stage_with_positions(rows: DataFrame) -> DataFrame:
    """Stage rows with the writing task's ID (``TASK_ID_COLUMN``) and their position in that task."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return stage(
        rows.withColumns(
            {TASK_ID_COLUMN: F.spark_partition_id(), "_position": position}
        ),
        "placed",
    )


def assign_ids_from_positions(
    staged: DataFrame, task_counts: DataFrame, id_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive IDs to the output of ``stage_with_positions``.

    ``task_counts`` holds the row ``count`` per ``TASK_ID_COLUMN``. Callers that already aggregate
    the rows can derive the counts from that result to avoid an extra scan.
    """
    # One row per task, which bounds the size of both the collected table and the broadcast.
    counts = task_counts.toArrow().sort_by(TASK_ID_COLUMN)
    first_ids = pc.subtract(
        pc.cumulative_sum(counts["count"], start=start), counts["count"]
    )
    offsets = staged.sparkSession.createDataFrame(
        pa.table({TASK_ID_COLUMN: counts[TASK_ID_COLUMN], "_first": first_ids})
    )
    row_id = F.col("_first") + F.col("_position")
    data_cols = staged.drop(TASK_ID_COLUMN, "_position").columns
    return staged.join(F.broadcast(offsets), TASK_ID_COLUMN).select(
        row_id.alias(id_col), *data_cols
    )


def generate_unique_key(max_key: int) -> Column:
    """Generate a unique, non-consecutive key greater than ``max_key`` without a shuffle.

    Use this only in the step that writes the rows: each task has its own ID range and only one
    attempt per task is committed, so the stored keys are unique even if executors are lost.
    """
    return F.monotonically_increasing_id() + (max_key + 1)
