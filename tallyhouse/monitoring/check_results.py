"""Data quality log reports: pass rates, regressions and check counts per run."""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import divide_to_cents
from tallyhouse.functions.times import as_utc, timestamp_literal
from tallyhouse.monitoring.runs import JOB_KEYS
from tallyhouse.operators.time_joins import asof_join
from tallyhouse.quality.checks import FAIL, PASS, WARNING


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def _checked_since(as_of: datetime, days: int) -> Column:
    """Return whether a check ran at or after midnight UTC, ``days`` days before ``as_of``."""
    return F.col("check_timestamp") >= timestamp_literal(
        as_utc(as_of).date() - timedelta(days=days)
    )


def outcome_counts() -> list[Column]:
    """Return check count and pass rate aggregates. Any status other than pass lowers the rate."""
    pass_rate = divide_to_cents(_count_status(PASS) * 100, F.count("*"))
    return [
        F.count("*").alias("total_checks"),
        _count_status(PASS).alias("passed_checks"),
        _count_status(FAIL).alias("failed_checks"),
        _count_status(WARNING).alias("warning_checks"),
        pass_rate.cast("decimal(5,2)").alias("pass_rate_percent"),
    ]


def data_quality_summary(
    quality_log: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Summarize check results per table, check type and environment since midnight ``days`` ago."""
    recent = quality_log.filter(_checked_since(as_of, days))
    return recent.groupBy("table_name", "check_type", "environment").agg(
        *outcome_counts()
    )


def quality_regressions(
    quality_log: DataFrame,
    as_of: datetime,
    recent_days: int = 7,
    baseline_days: int = 28,
    min_drop: Fraction = Fraction(1, 5),
    min_checks: int = 5,
) -> DataFrame:
    """Return checks whose recent pass rate is at least ``min_drop`` below the preceding period's."""
    is_recent = _checked_since(as_of, recent_days)
    passed = F.col("status") == PASS
    counts = (
        quality_log.filter(_checked_since(as_of, recent_days + baseline_days))
        .groupBy("table_name", "check_name", "environment")
        .agg(
            F.count_if(~is_recent).alias("earlier_checks"),
            F.count_if(is_recent).alias("recent_checks"),
            F.count_if(~is_recent & passed).alias("earlier_passes"),
            F.count_if(is_recent & passed).alias("recent_passes"),
        )
    )
    # Cross-multiply as integers so rounding can't exclude a drop exactly at the threshold.
    baseline, recent = (
        F.col(n).cast("decimal(18,0)") for n in ("earlier_checks", "recent_checks")
    )
    scaled_drop = F.col("earlier_passes") * recent - F.col("recent_passes") * baseline
    return (
        counts.filter(F.least(baseline, recent) >= min_checks)
        .filter(
            scaled_drop * min_drop.denominator >= baseline * recent * min_drop.numerator
        )
        .withColumn(
            "earlier_pass_rate", F.try_divide("earlier_passes", "earlier_checks")
        )
        .withColumn("recent_pass_rate", F.try_divide("recent_passes", "recent_checks"))
        .drop("earlier_passes", "recent_passes")
    )


def quality_checks_per_run(job_log: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Count checks per run, attributing each to its job's latest run started by the check time."""
    checks = quality_log.select(*JOB_KEYS, "check_timestamp", "status").dropna(
        subset="check_timestamp"
    )
    runs = job_log.select(*JOB_KEYS, "start_timestamp", "log_id", "end_timestamp")
    counts = (
        asof_join(checks, runs, JOB_KEYS, "check_timestamp", "start_timestamp", "run")
        .groupBy("run.log_id")
        .agg(
            F.count("*").alias("total_checks"),
            _count_status(FAIL).alias("failed_checks"),
            _count_status(WARNING).alias("warning_checks"),
            F.count_if(F.col("check_timestamp") > F.col("run.end_timestamp")).alias(
                "late_checks"
            ),
        )
    )
    return (
        job_log.select("log_id", *JOB_KEYS, "status")
        .join(counts, "log_id", "left")
        .fillna(0)
    )
