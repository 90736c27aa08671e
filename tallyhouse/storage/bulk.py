"""Memory- and disk-efficient reads and writes for tables that grow with sales volume."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sizes import rows_per_task, compute_task_count
from tallyhouse.storage.scratch import stage_in_parts
from tallyhouse.storage.sinks import repartition_for_write

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Approximate on-disk size of a sales row. It is ten times larger in memory.
_STORED_ROW_BYTES = 32

# Each task stages one file per partition range, and later writes one per partition in its range.
_MAX_RANGES = 16

# Minimum fraction of a task's rows that justifies a dedicated file.
_DEDICATED_FILE_FRACTION = 1 / 32

_LOCK = Lock()
_ACTIVE_CONTEXTS: Counter[SparkSession] = Counter()
_SAVED_SETTINGS: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def bulk_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size to avoid sort spills, and write Parquet with Zstandard.

    A smaller split size or a codec already set on the session is preserved. Contexts may be nested
    or concurrent; the original settings are restored when the last one exits.
    """
    with _LOCK:
        if not _ACTIVE_CONTEXTS[spark]:
            saved_conf = {
                name: spark.conf.get(name, None)
                for name in (SPLIT_SETTING, CODEC_SETTING)
            }
            split_bytes = rows_per_task(spark) * _STORED_ROW_BYTES
            spark.conf.set(
                SPLIT_SETTING, min(split_bytes, spark._jconf.filesMaxPartitionBytes())
            )
            spark.conf.set(CODEC_SETTING, saved_conf[CODEC_SETTING] or "zstd")
            _SAVED_SETTINGS[spark] = saved_conf
        _ACTIVE_CONTEXTS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE_CONTEXTS[spark] -= 1
            if not _ACTIVE_CONTEXTS[spark]:
                del _ACTIVE_CONTEXTS[spark]
                for name, value in _SAVED_SETTINGS.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def repartition_for_bulk_write(
    df: DataFrame, partition_by: str, counted_in: DataFrame | None = None
) -> DataFrame:
    """Prepare ``df`` for a partitioned write. Run this and the write under ``bulk_settings``.

    Shuffle data is several times the on-disk size, so only small inputs are shuffled. Large inputs
    keep their partitioning if it yields large files, and are otherwise staged by partition range.
    If ``df`` is expensive to compute, pass its source table as ``counted_in`` to size partitions.
    """
    spark = df.sparkSession
    sizing_df = df if counted_in is None else counted_in
    task_counts_df = sizing_df.groupBy(
        F.col(partition_by).alias("value"), F.spark_partition_id()
    ).count()
    agg_exprs = [F.sum("count").alias("rows"), F.count("*").alias("files")]
    partition_sizes = task_counts_df.groupBy("value").agg(*agg_exprs).collect()
    num_tasks = compute_task_count(spark, sum(size.rows for size in partition_sizes))
    if num_tasks == 1:
        return repartition_for_write(df, partition_by)
    num_ranges = min(num_tasks, _MAX_RANGES)
    files_if_staged = (
        len(partition_sizes) * max(ceil(num_tasks / num_ranges), 2) + num_tasks
    )
    if (
        counted_in is not None
        or sum(size.files for size in partition_sizes) > files_if_staged
    ):
        df = _repartition_into_ranges(df, partition_by, partition_sizes, num_ranges)
    return df.sortWithinPartitions(partition_by)


def repartition_stored_rows(df: DataFrame, partition_by: str) -> DataFrame:
    """Apply ``repartition_for_bulk_write`` to only the fragmented rows of a direct file scan.

    Rows are grouped by file and partition value, and large groups stay in the task that reads
    them. This avoids staging the whole table because of a few late-arriving rows in each file.
    """
    spark = df.sparkSession
    keyed_df = df.withColumn("_run", F.xxhash64("_metadata.file_path", partition_by))
    task_counts_df = keyed_df.groupBy("_run", F.spark_partition_id()).count()
    group_sizes_df = task_counts_df.groupBy("_run").agg(F.avg("count").alias("length"))
    large_groups = group_sizes_df.filter(
        F.col("length") >= rows_per_task(spark) * _DEDICATED_FILE_FRACTION
    ).toArrow()
    if not large_groups.num_rows:
        return repartition_for_bulk_write(df, partition_by)
    large_groups_df = F.broadcast(spark.createDataFrame(large_groups))
    colocated_df = keyed_df.join(large_groups_df, "_run", "left_semi").drop("_run")
    fragmented_df = keyed_df.join(large_groups_df, "_run", "left_anti").drop("_run")
    return colocated_df.union(
        repartition_for_bulk_write(fragmented_df, partition_by)
    ).sortWithinPartitions(partition_by)


def _repartition_into_ranges(
    df: DataFrame, partition_by: str, partition_sizes: list[Row], num_ranges: int
) -> DataFrame:
    """Repartition so each task holds a few adjacent partitions. Nulls go in the first range."""
    rows_per_range = sum(size.rows for size in partition_sizes) / num_ranges
    boundaries = []
    row_counts = [sum(size.rows for size in partition_sizes if size.value is None)]
    for size in sorted(size for size in partition_sizes if size.value is not None):
        if row_counts[-1] and sum(row_counts) >= len(row_counts) * rows_per_range:
            boundaries.append(size.value)
            row_counts.append(0)
        row_counts[-1] += size.rows
    boundary_flags = [
        F.when(F.col(partition_by) >= boundary, 1).otherwise(0)
        for boundary in boundaries
    ]
    range_dfs = stage_in_parts(
        df, "spans", sum(boundary_flags, F.lit(0)), len(row_counts)
    )
    # Use at least two tasks per range: Spark runs a union of single-partition inputs as one task.
    tasks_per_range = [
        max(ceil(count / rows_per_task(df.sparkSession)), 2) for count in row_counts
    ]
    return reduce(
        DataFrame.union,
        [
            range_df.coalesce(num_tasks)
            for range_df, num_tasks in zip(range_dfs, tasks_per_range)
        ],
    )
