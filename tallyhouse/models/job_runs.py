"""Models that predict the duration and failure risk of job runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.models.effects import fit_effects
from tallyhouse.monitoring.runs import JOB_KEYS, failed, run_duration_seconds, succeeded
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.time_joins import asof_join
from tallyhouse.storage.scratch import stage

_GROUP_KEYS = ("job_type", "environment")


def predict_run_duration(job_log: DataFrame, train_before: datetime) -> DataFrame:
    """Return actual, predicted and baseline (geometric mean) seconds for successful holdout runs.

    Duration is modelled as a power of the row count, times a factor for the job type and
    environment and one for the job. The exponent is estimated from within-job variation.
    """
    runs = job_log.filter(
        succeeded() & (F.col("records_processed") > 0) & (run_duration_seconds() > 0)
    )
    is_training = F.col("start_timestamp") < timestamp_literal(train_before)
    log_row_count = F.log("records_processed")
    log_duration = F.log(run_duration_seconds())
    job_stats = stage(
        runs.filter(is_training)
        .groupBy(*_GROUP_KEYS, "job_name")
        .agg(
            F.count("*").alias("observations"),
            F.avg(log_row_count).alias("size"),
            F.avg(log_duration).alias("length"),
            F.regr_sxx(log_duration, log_row_count).alias("variation"),
            F.regr_sxy(log_duration, log_row_count).alias("covariation"),
        ),
        "job-moments",
    )
    # The +1 is a ridge penalty that shrinks the exponent toward 0 when row counts barely vary.
    exponent = (
        job_stats.agg(F.sum("covariation") / (F.sum("variation") + 1)).first()[0] or 0.0
    )
    size_adjusted = job_stats.withColumn(
        "value", F.col("length") - F.col("size") * exponent
    )
    model = fit_effects(
        size_adjusted, [_GROUP_KEYS, ["job_name"], JOB_KEYS], shrinkage=2
    )

    geometric_mean = F.expr("exp(sum(observations * length) / sum(observations))")
    baselines = job_stats.groupBy(*_GROUP_KEYS).agg(
        geometric_mean.alias("baseline_seconds")
    )
    return join_lookup(
        model.estimate(runs.filter(~is_training)), baselines, _GROUP_KEYS
    ).select(
        "log_id",
        run_duration_seconds().alias("actual_seconds"),
        "baseline_seconds",
        F.exp(F.round(F.col("estimate") + log_row_count * exponent, 6)).alias(
            "predicted_seconds"
        ),
    )


def predict_run_failure(job_log: DataFrame, train_before: datetime) -> DataFrame:
    """Return the outcome and failure risk at start time for each successful or failed holdout run.

    The risk is the failure rate conditional on the job's previous outcome, adjusted for the
    job type and environment and then for the job itself.
    """
    runs = job_log.filter(succeeded() | failed()).withColumn("is_failed", failed())
    lookup_time = F.timestamp_micros(F.unix_micros("start_timestamp") - 1)
    run_starts = runs.select(
        "log_id", "job_name", *_GROUP_KEYS, "is_failed", lookup_time.alias("asked_at")
    )
    outcomes = runs.select(*JOB_KEYS, "start_timestamp", "is_failed")
    history = stage(
        asof_join(
            run_starts, outcomes, JOB_KEYS, "asked_at", "start_timestamp", "previous"
        )
        .withColumn("after_failure", F.ifnull("previous.is_failed", F.lit(False)))
        .drop("previous"),
        "run-history",
    )
    is_training = F.unix_micros("asked_at") + 1 < F.unix_micros(
        timestamp_literal(train_before)
    )
    failure_rates = (
        history.filter(is_training)
        .groupBy("after_failure", *_GROUP_KEYS, "job_name")
        .agg(
            F.count("*").alias("observations"),
            F.avg(F.expr("int(is_failed)")).alias("value"),
        )
    )
    levels = [
        ["after_failure"],
        ["after_failure", *_GROUP_KEYS],
        ["after_failure", "job_name"],
    ]
    model = fit_effects(stage(failure_rates, "failure-rates"), levels, shrinkage=30)
    risk = F.round(F.least(F.greatest("estimate", F.lit(0)), F.lit(1)), 6)
    scored = model.estimate(history.filter(~is_training))
    return scored.select("log_id", "is_failed", risk.alias("failure_risk"))
