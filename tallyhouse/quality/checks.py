"""Data quality checks, defined as aggregate expressions so they can share a single scan."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal

logger = logging.getLogger(__name__)

# Check statuses, as recorded in the quality log.
PASS, WARNING, FAIL = "pass", "warning", "fail"

# Check types, as recorded in the quality log.
COUNT = "count"
NULL_CHECK = "null_check"
DUPLICATE_CHECK = "duplicate_check"
BUSINESS_RULE = "business_rule"


class QualityError(RuntimeError):
    """Raised when a blocking check fails. ``results`` holds the full report, including passes."""

    def __init__(self, results: Sequence[Row]) -> None:
        failed = [
            f"{r.check_name} ({r.actual_value})" for r in results if r.status == FAIL
        ]
        super().__init__(f"Quality checks failed: {', '.join(failed)}")
        self.results = list(results)


@dataclass(frozen=True, eq=False)
class Check:
    """A count-based data quality check.

    Passes if ``count`` is 0, or positive when ``expects_some`` is set. Otherwise its status is
    ``on_breach``.
    """

    name: str
    check_type: str
    count: Column
    on_breach: str = FAIL
    expects_some: bool = False

    def actual_value(self) -> Column:
        """Return this check's count from ``compute_check_counts``, or 0 for an empty group."""
        return F.coalesce(F.col(self.name), F.lit(0)).cast("bigint")

    def status(self) -> Column:
        """Return this check's status for a row from ``compute_check_counts``."""
        passed = (
            self.actual_value() > 0 if self.expects_some else self.actual_value() == 0
        )
        return F.when(passed, PASS).otherwise(self.on_breach)


def check_not_empty() -> Check:
    """Build a check that fails on empty input."""
    return Check("not_empty", COUNT, F.count("*"), expects_some=True)


def check_required_columns(columns: Sequence[str], required: Sequence[str]) -> Check:
    """Build a check that fails if a required column is missing (case-sensitive)."""
    return Check(
        "required_columns", BUSINESS_RULE, F.lit(len(set(required) - set(columns)))
    )


def profile_nulls(columns: Sequence[str]) -> list[Check]:
    """Build one warning-level null check per column."""
    return [
        Check(f"{c}_nulls", NULL_CHECK, F.count_if(F.isnull(c)), WARNING)
        for c in columns
    ]


def check_non_negative(
    column: str = "total_amount", name: str = "non_negative_amount"
) -> Check:
    """Build a check that fails on negative values. Null and NaN pass."""
    return Check(name, BUSINESS_RULE, F.count_if(F.col(column) < 0))


def check_amount_consistency(tolerance: float = 0.01) -> Check:
    """Build a check that ``total_amount`` equals price times quantity within ``tolerance``.

    A null difference passes; a NaN difference fails.
    """
    difference = F.abs(F.col("total_amount") - F.col("price") * F.col("quantity"))
    return Check(
        "amount_consistency", BUSINESS_RULE, F.count_if(difference > tolerance)
    )


def check_timestamp_present(column: str = "extraction_timestamp") -> Check:
    """Build a check that fails on null timestamps."""
    return Check("timestamp_present", NULL_CHECK, F.count_if(F.isnull(column)))


def check_freshness(
    as_of: datetime, max_age_days: int = 7, column: str = "extraction_timestamp"
) -> Check:
    """Build a check that warns on timestamps more than ``max_age_days`` before ``as_of``."""
    is_stale = F.col(column) < timestamp_literal(as_of - timedelta(days=max_age_days))
    return Check("freshness", BUSINESS_RULE, F.count_if(is_stale), WARNING)


def check_unique(*key_columns: str) -> Check:
    """Build a check that fails on duplicate keys, counting the rows beyond the first per key."""
    duplicate_count = F.count("*") - F.count_distinct(F.struct(*key_columns))
    return Check("repeated_keys", DUPLICATE_CHECK, duplicate_count)


def compute_check_counts(
    df: DataFrame, checks: Sequence[Check], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a count column named after each check."""
    return df.groupBy(*group_by).agg(
        *[check.count.alias(check.name) for check in checks]
    )


def to_report(
    check_counts: DataFrame,
    checks: Sequence[Check],
    group_by: Sequence[str] = (),
    stop_at_failure: bool = False,
) -> DataFrame:
    """Unpivot ``compute_check_counts`` output into a report with one row per group and check.

    With ``stop_at_failure``, checks after a group's first failure are omitted.
    """
    entries, is_included = [], F.lit(True)
    for check_no, check in enumerate(checks, start=1):
        entries.append(
            F.struct(
                F.lit(check_no).alias("check_no"),
                F.lit(check.name).alias("check_name"),
                F.lit(check.check_type).alias("check_type"),
                F.lit(">0" if check.expects_some else "0").alias("expected_value"),
                check.actual_value().alias("actual_value"),
                check.status().alias("status"),
                is_included.alias("_reached"),
            )
        )
        if stop_at_failure:
            is_included = is_included & (check.status() != FAIL)
    return (
        check_counts.select(*group_by, F.inline(F.array(*entries)))
        .filter("_reached")
        .drop("_reached")
    )


def run_checks(
    df: DataFrame, checks: Sequence[Check], stop_at_failure: bool = False
) -> DataFrame:
    """Build the report for ``checks`` over the entire DataFrame."""
    return to_report(
        compute_check_counts(df, checks), checks, stop_at_failure=stop_at_failure
    )


def enforce(report: DataFrame) -> list[Row]:
    """Collect and return a ``run_checks`` report, logging warnings and raising on failure."""
    return enforce_results(report.collect())


def enforce_results(results: list[Row]) -> list[Row]:
    """Like ``enforce``, but for a report that has already been collected."""
    for result in results:
        if result.status == WARNING:
            logger.warning(
                "Check %s counted %d rows", result.check_name, result.actual_value
            )
    if any(result.status == FAIL for result in results):
        raise QualityError(results)
    return results
