"""Quality gates that validate extracted and transformed data before it is published."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.calendar import date_span, build_date_range
from tallyhouse.quality import checks
from tallyhouse.quality.checks import Check
from tallyhouse.schemas import literal_frame

# Columns that every batch must contain to be usable.
REQUIRED_COLUMNS = ("product_id", "product_name")


def _extract_checks(columns: Sequence[str], required: Sequence[str]) -> list[Check]:
    return [
        checks.check_not_empty(),
        checks.check_required_columns(columns, required),
        *checks.profile_nulls([column for column in required if column in columns]),
    ]


def validate_extract(
    batch: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report on a batch's row count, required columns and nulls, stopping at the first failure."""
    return checks.run_checks(
        batch, _extract_checks(batch.columns, required), stop_at_failure=True
    )


def validate_each_day(
    extracted: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report the extract checks for every date in the history's range. Missing dates fail."""
    date_col = "extraction_date"
    suite = _extract_checks(extracted.columns, required)
    date_spine = build_date_range(
        extracted.sparkSession, *date_span(extracted), date_col
    )
    check_counts = date_spine.join(
        checks.compute_check_counts(extracted, suite, [date_col]), date_col, "left"
    )
    return checks.to_report(check_counts, suite, [date_col], stop_at_failure=True)


def gate_checks(as_of: datetime) -> list[Check]:
    """Return the checks for transformed sales. All count rows, so they can be summed over groups."""
    return [
        checks.check_non_negative(),
        checks.check_amount_consistency(),
        checks.check_timestamp_present(),
        checks.check_freshness(as_of),
    ]


def quality_gate(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quality report for transformed sales. All four checks run; stale rows only warn."""
    return checks.run_checks(sales, gate_checks(as_of))


def publish_if_gate_passes(
    sales: DataFrame, as_of: datetime, publish: Callable[[DataFrame], object]
) -> DataFrame:
    """Call ``publish`` only if the gate passes, and return the report with ``gate_passed``."""
    report = quality_gate(sales, as_of)
    results = [result.asDict() for result in report.collect()]
    passed = all(result["status"] != checks.FAIL for result in results)
    if passed:
        publish(sales)
    return literal_frame(sales.sparkSession, results, report.schema).withColumn(
        "gate_passed", F.lit(passed)
    )
