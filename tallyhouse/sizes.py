"""Plan-based DataFrame size estimation and task sizing."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Target number of rows per task for steps that buffer rows in memory.
ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
ROWS_PER_TASK = 500_000

# Spark's maximum bucket count per table. Once this cap is reached, each task processes more rows.
_MAX_TASKS = 100_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the configured target number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the required task count: 1 if the rows fit in one task, else at least one per core."""
    required_tasks = min(ceil(row_count / rows_per_task(spark)), _MAX_TASKS)
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else 1
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate of the result is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
