"""Current job status, failure bursts and runs that succeeded despite a failed quality check.

Each can be computed incrementally from log entries in any order, which the streaming jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import epoch_period_index, seconds_between
from tallyhouse.monitoring.limits import retry_limit
from tallyhouse.monitoring.runs import JOB_KEYS, failed, succeeded
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.time_joins import interval_join
from tallyhouse.quality.checks import FAIL
from tallyhouse.storage.scratch import stage

# Consecutive failures that start less than this many seconds apart belong to the same burst.
BURST_GAP_SECONDS = 3600

_RUN_COLUMNS = ("start_timestamp", "log_id", "status")


def _latest_run(condition: Column) -> Column:
    return F.max(F.when(condition, F.struct(*_RUN_COLUMNS)))


def telling_runs(job_log: DataFrame) -> DataFrame:
    """Return each job's latest success, subsequent failures and latest run with any other status.

    The latest success only moves forward, so late data can't make a discarded run relevant again.
    """
    runs = job_log.select(*JOB_KEYS, *_RUN_COLUMNS)
    latest = stage(
        runs.groupBy(*JOB_KEYS).agg(
            _latest_run(succeeded()).alias("success"),
            _latest_run(~succeeded() & ~failed()).alias("undecided"),
        ),
        "latest-runs",
    )
    failures = join_lookup(runs.filter(failed()), latest, JOB_KEYS)
    unresolved_failures = failures.filter(
        F.isnull("success") | (F.struct(*_RUN_COLUMNS) > F.col("success"))
    )
    non_failures = latest.select(
        *JOB_KEYS, F.inline(F.array_compact(F.array("success", "undecided")))
    )
    return unresolved_failures.select(runs.columns).unionByName(non_failures)


def status_board(runs: DataFrame) -> DataFrame:
    """Summarize ``telling_runs`` output per job: last run, last success and failures since then."""
    last_run = F.max(F.struct(*_RUN_COLUMNS))
    return runs.groupBy(*JOB_KEYS).agg(
        last_run["log_id"].alias("last_log_id"),
        last_run["status"].alias("last_status"),
        last_run["start_timestamp"].alias("last_run_time"),
        _latest_run(succeeded())["start_timestamp"].alias("last_successful_run"),
        F.count_if(failed()).alias("failures_since_success"),
    )


def retry_bursts(
    job_log: DataFrame,
    known: DataFrame | None = None,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each job's failures into bursts and flag those that exhausted its retries.

    New failures are merged with any ``known`` bursts, combining the bursts they connect. Failures
    in the same ``gap_seconds`` time bucket always share a burst and are pre-aggregated, so each
    job's window partition is bounded by the length of the history, not the number of failures.
    """
    group_keys = ["job_name", "job_type", "environment"]
    burst_aggs = [
        F.min("burst_start").alias("burst_start"),
        F.max("last_start").alias("last_start"),
        F.sum("failed_runs").alias("failed_runs"),
    ]
    failures = job_log.filter(failed()).selectExpr(
        *group_keys,
        "start_timestamp AS burst_start",
        "start_timestamp AS last_start",
        "1 AS failed_runs",
    )
    time_bucket = epoch_period_index("burst_start", gap_seconds).alias("stretch")
    partial_bursts = (
        failures.groupBy(*group_keys, time_bucket).agg(*burst_aggs).drop("stretch")
    )

    job_window = Window.partitionBy(group_keys).orderBy("burst_start", "last_start")
    previous_last_start = F.max("last_start").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        (
            partial_bursts
            if known is None
            else partial_bursts.unionByName(known.select(partial_bursts.columns))
        )
        .withColumn(
            "opens", seconds_between(previous_last_start, "burst_start") >= gap_seconds
        )
        .withColumn("burst_no", F.count_if("opens").over(job_window))
        .groupBy(*group_keys, "burst_no")
        .agg(*burst_aggs)
        .select(*partial_bursts.columns, retry_limit().alias("max_retries"))
        .withColumn("retries_exhausted", F.col("failed_runs") > F.col("max_retries"))
    )


def gate_breaches(job_log: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Join each successful run to its job's checks that failed while it ran. Supports streaming."""
    interval_cols = ("start_timestamp", "end_timestamp")
    runs = job_log.filter(succeeded()).select(*JOB_KEYS, "log_id", *interval_cols)
    failures = quality_log.filter(
        (F.col("status") == FAIL) & F.isnotnull("check_timestamp")
    )
    return interval_join(
        runs, failures, JOB_KEYS, *interval_cols, "check_timestamp"
    ).select(
        "log_id", "quality_id", *JOB_KEYS, "table_name", "check_name", "check_timestamp"
    )
