"""Metrics that depend on run order: latency, outages, missed daily runs and concurrency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_between, utc_date
from tallyhouse.monitoring.runs import JOB_KEYS, failed, succeeded
from tallyhouse.operators.calendar import fill_calendar
from tallyhouse.operators.ordering import running_sum
from tallyhouse.operators.time_joins import asof_join


def workflow_latency(job_log: DataFrame) -> DataFrame:
    """Trace each successful load back to its upstream transform and extract runs.

    The upstream run is the previous stage's latest success, in the same feed and environment, that
    had ended when the downstream run started. Latency is measured from extract start to load end.
    """
    join_keys = ["feed", "environment"]
    feed = F.substr("job_name", F.instr("job_name", "-") + 1)
    runs = job_log.filter(succeeded() & F.col("end_timestamp").isNotNull()).withColumn(
        "feed", feed
    )

    def select_runs(job_type: str) -> DataFrame:
        matching_runs = runs.filter(F.col("job_type") == job_type)
        return matching_runs.select(
            *join_keys, "log_id", "start_timestamp", "end_timestamp"
        )

    def join_upstream(
        downstream: DataFrame, upstream: DataFrame, alias: str
    ) -> DataFrame:
        return asof_join(
            downstream, upstream, join_keys, "start_timestamp", "end_timestamp", alias
        )

    transforms = join_upstream(
        select_runs("transform"), select_runs("extract"), "extract"
    )
    return join_upstream(select_runs("load"), transforms, "transform").select(
        F.col("log_id").alias("load_log_id"),
        *join_keys,
        F.col("transform.log_id").alias("transform_log_id"),
        F.col("transform.extract.log_id").alias("extract_log_id"),
        seconds_between("transform.extract.start_timestamp", "end_timestamp").alias(
            "latency_seconds"
        ),
    )


def job_outages(job_log: DataFrame) -> DataFrame:
    """Return each failure streak with the success that ended it. Other statuses are ignored."""
    order_cols = ["start_timestamp", "log_id"]
    runs = job_log.filter(succeeded() | failed()).select(
        *JOB_KEYS, *order_cols, "end_timestamp", "status"
    )
    success_counts = running_sum(
        runs, JOB_KEYS, order_cols, successes=succeeded().cast("int")
    )
    # A streak and the success that ends it have the same number of preceding successes.
    streak_id = F.col("successes") - succeeded().cast("int")
    return (
        success_counts.groupBy(*JOB_KEYS, streak_id)
        .agg(
            F.min(F.struct(order_cols)).alias("first"),
            F.count_if(failed()).alias("failed_runs"),
            F.max(F.when(succeeded(), F.col("log_id"))).alias("recovery_log_id"),
            F.max(F.when(succeeded(), F.col("end_timestamp"))).alias("recovered_at"),
        )
        .filter("failed_runs > 0")
        .select(
            F.col("first.log_id").alias("first_log_id"),
            *JOB_KEYS,
            F.col("first.start_timestamp").alias("outage_start"),
            "failed_runs",
            "recovery_log_id",
            seconds_between("first.start_timestamp", "recovered_at").alias(
                "recovery_seconds"
            ),
        )
    )


def missed_daily_runs(
    job_log: DataFrame, end_date: date, environment: str = "prod"
) -> DataFrame:
    """Return the dates with no successful run, from each job's first run through ``end_date``."""
    run_date = utc_date("start_timestamp")
    daily_runs = (
        job_log.filter((F.col("environment") == environment) & (run_date <= end_date))
        .groupBy("job_name", run_date.alias("run_date"))
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.when(succeeded(), run_date)).alias("success_date"),
        )
    )
    cumulative_window = Window.partitionBy("job_name").orderBy("run_date")
    return (
        fill_calendar(daily_runs, ["job_name"], "run_date", F.col("run_date"), end_date)
        .withColumn("last_success_date", F.max("success_date").over(cumulative_window))
        .filter(F.isnull("success_date"))
        .fillna({"attempts": 0})
        .drop("success_date")
    )


def peak_concurrent_runs(job_log: DataFrame) -> DataFrame:
    """Return the runs started and the peak concurrency at any start, per environment and day.

    A sweep line over start and end events counts the active runs without a self-join.
    """
    run_events = F.array(
        F.struct(F.col("start_timestamp").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end_timestamp").alias("at"), F.lit(-1).alias("step")),
    )
    events = job_log.filter("end_timestamp > start_timestamp").select(
        "environment", F.inline(run_events)
    )
    # Ends sort before starts at the same timestamp, so the last start has the full count.
    starts = running_sum(events, ["environment"], ["at", "step"], active="step").filter(
        "step = 1"
    )
    peak_sort_key = F.struct(-F.col("active"), "at")
    return starts.groupBy("environment", utc_date("at").alias("run_date")).agg(
        F.count("*").alias("started_runs"),
        F.max("active").alias("peak_runs"),
        F.min(peak_sort_key)["at"].alias("peak_at"),
    )
