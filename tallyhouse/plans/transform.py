"""Transform job: builds the sales detail table and its two summaries from ``sales_extracted``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.monitoring.logs import JobRun
from tallyhouse.operators import cleaning, rules, summaries
from tallyhouse.operators.enrichment import enrich_products
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.shares import KeySplit, split_by_key_skew
from tallyhouse.plans.deployment import EXTRACTED_TABLE, TRANSFORMED_TABLE, Deployment
from tallyhouse.quality.checks import Check, to_report
from tallyhouse.quality.gates import gate_checks
from tallyhouse.schemas import quoted, schema_of
from tallyhouse.session import run_concurrently
from tallyhouse.storage.bulk import repartition_for_bulk_write
from tallyhouse.storage.catalog import read_table
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.sinks import write_and_count, repartition_summary
from tallyhouse.storage.tables import (
    PartitionedTable,
    VersionedTable,
    find_changed_dates,
    compute_partition_revisions,
)

logger = logging.getLogger(__name__)

TRANSFORM_JOB = "transform-sales-data"

_PROGRESS_SCHEMA = schema_of(
    product_id="long",
    product_name="string",
    revenue="double",
    transaction_count="long",
    last_extracted="timestamp",
)

# Detail columns that can be recomputed from other columns in the same row.
_DERIVED_COLUMNS = (
    "total_amount",
    "price_category",
    "discount_tier",
    "extraction_year",
    "extraction_month",
    "extraction_day",
)


@dataclass(frozen=True)
class TransformReport:
    """Row counts from cleaning, and the number of rows written after the lookup join."""

    input_rows: int
    duplicate_rows: int
    invalid_rows: int
    kept_rows: int
    rows_written: int


class _Increment(NamedTuple):
    """An incremental run's row filter, affected dates, and product totals for all other rows."""

    is_due: Column
    days: set[date]
    earlier: DataFrame


def transform_sales(
    sales: DataFrame, lookup: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Apply the business rules to cleaned sales and enrich them.

    ``prior_totals`` holds the ``revenue`` per product that the running totals start from.
    """

    def finalize_split(df: DataFrame) -> DataFrame:
        if prior_totals is not None:
            opening_totals = prior_totals.groupBy("product_id").agg(
                F.sum("revenue").alias("opening")
            )
            running_total = F.col("running_total") + F.ifnull("opening", F.lit(0))
            df = join_lookup(df, opening_totals, ["product_id"]).withColumn(
                "running_total", running_total
            )
        return enrich_products(rules.add_date_parts(df.drop("opening")), lookup)

    split_dfs = rules.add_running_total_by_split(rules.label_sales(sales))
    return union_sources([finalize_split(df) for df in split_dfs])


def run_transform(
    deployment: Deployment,
    lookup: DataFrame,
    as_of: datetime,
    job_name: str = TRANSFORM_JOB,
    only_new: bool = False,
) -> TransformReport:
    """Clean, label and enrich the extracted sales, and publish them with both summaries.

    Nothing is published unless the quality gate passes. By default all three tables are replaced.
    ``only_new`` produces the same tables incrementally, from batches added since the last run. If
    a batch was backfilled or corrected, later batches are reprocessed too because their running
    totals change; earlier dates are left untouched. Run a full refresh after the lookup changes.
    """
    spark = deployment.spark
    with deployment.job_run(job_name, "transform") as run:
        revisions = deployment.extracted.revisions()
        extracted, prior_totals = _read_extracted(deployment), None
        increment = _find_increment(deployment, revisions) if only_new else None
        if increment:
            increment_filter = increment.is_due & F.col("extraction_date").isin(
                increment.days
            )
            extracted, prior_totals = (
                extracted.filter(increment_filter),
                increment.earlier,
            )
        splits = _deduplicate_and_stage(extracted)
        deduplicated = _union_splits(splits)
        sales = _prepare_sales(deduplicated)

        def transform_split(split: KeySplit) -> DataFrame:
            return transform_sales(
                _prepare_sales(split.rows), *map(split.narrow, (lookup, prior_totals))
            )

        # The quality gate can fail early because later steps don't modify the values it checks.
        totals, detail, counts = run_concurrently(
            spark,
            lambda: _validate_and_aggregate(run, splits, prior_totals, as_of),
            lambda: union_sources([transform_split(split) for split in splits]),
            lambda: deduplicated.agg(*cleaning.cleaning_counts()).first(),
        )
        run.records_processed, _ = run_concurrently(
            spark,
            lambda: _publish_by_date(deployment, detail, sales, increment),
            lambda: deployment.product_summary.write(
                _build_product_summary(totals, lookup)
            ),
        )
        _progress_table(deployment).write(_union_splits(totals), note=revisions)
    report = TransformReport(**counts.asDict(), rows_written=run.records_processed)
    logger.info("%s: %s", job_name, report)
    return report


def _deduplicate_and_stage(extracted: DataFrame) -> list[KeySplit]:
    """Split by key skew, deduplicate with ``count_row_occurrences`` and stage each split.

    The running totals and the lookup join reuse the partitioning from this single shuffle.
    """

    def stage_split(split: KeySplit) -> KeySplit:
        return split.staged(
            cleaning.count_row_occurrences(split.rows, split.is_dealt_out),
            "distinct-rows",
        )

    splits = split_by_key_skew(extracted, "product_id")
    return run_concurrently(
        extracted.sparkSession, *[partial(stage_split, split) for split in splits]
    )


def _union_splits(splits: list[KeySplit]) -> DataFrame:
    return union_sources([split.rows for split in splits])


def _prepare_sales(deduplicated: DataFrame) -> DataFrame:
    return rules.add_total_amount(
        cleaning.standardize_sales(deduplicated.drop("copies"))
    )


def _read_extracted(deployment: Deployment) -> DataFrame:
    """Read the extracted table, registering it in the catalog first if needed.

    Without a metastore, table registrations don't persist across sessions.
    """
    spark = deployment.spark
    table = deployment.extracted
    if table.exists() and not spark.catalog.tableExists(table.name):
        table.register()
    return read_table(spark, deployment.database, EXTRACTED_TABLE)


def _progress_table(deployment: Deployment) -> VersionedTable:
    """Return the table that holds the last completed run's product totals.

    Its note records the revisions of the date partitions that the run read.
    """
    path = f"{deployment.processed_root}/transform_progress"
    return VersionedTable(deployment.spark, path, _PROGRESS_SCHEMA)


def _find_increment(
    deployment: Deployment, revisions: dict[str, str]
) -> _Increment | None:
    """Find the rows to process by comparing partition revisions with those of the last run.

    Returns None if a full refresh is required.
    """
    table = deployment.extracted
    progress = _progress_table(deployment)
    prior_revisions = progress.note()
    extracted_at = F.col("extraction_timestamp")
    watermark = progress.read().agg(F.max(F.unix_micros("last_extracted"))).first()[0]
    if not prior_revisions or watermark is None:
        return None

    def is_null_or_after(micros: int) -> Column:
        return extracted_at.isNull() | (
            extracted_at > F.timestamp_micros(F.lit(micros))
        )

    # A partition's change is append-only if its files with rows up to the watermark are unchanged.
    changed_dates = find_changed_dates(prior_revisions, revisions)
    pre_watermark_files = table.files_with(~is_null_or_after(watermark), changed_dates)
    revised_dates = changed_dates & find_changed_dates(
        prior_revisions, compute_partition_revisions(pre_watermark_files)
    )
    if not revised_dates:
        return _Increment(is_null_or_after(watermark), changed_dates, progress.read())

    revised_dfs = [
        t.read_partitions(revised_dates) for t in (table, deployment.transformed)
    ]
    rewound_watermark = F.least(
        F.min(F.unix_micros(extracted_at)) - 1, F.lit(watermark)
    )
    needs_processing = is_null_or_after(
        union_sources(revised_dfs).agg(rewound_watermark).first()[0]
    )
    affected_dates = changed_dates | table.partitions_of(
        table.read().filter(needs_processing)
    )
    logger.warning(
        "Earlier batches have changed, so %d dates are transformed anew",
        len(affected_dates),
    )
    unchanged = cleaning.fingerprint_text(
        table.read().filter(~needs_processing), ["product_name"]
    )
    prior_totals = _product_totals(
        rules.add_total_amount(cleaning.clean_sales(unchanged)), None
    )
    return _Increment(
        needs_processing, affected_dates, stage(prior_totals, "earlier-totals")
    )


def _validate_and_aggregate(
    run: JobRun, splits: list[KeySplit], prior_totals: DataFrame | None, as_of: datetime
) -> list[KeySplit]:
    """Enforce the quality gate and return the product totals, computing both in one scan.

    With no ``prior_totals`` to merge, each split is aggregated within its existing partitions and
    stays partitioned by product, so the product summary avoids a shuffle as well.
    """
    suite = gate_checks(as_of)

    def aggregate_split(split: KeySplit) -> KeySplit:
        split_totals = _product_totals(_prepare_sales(split.rows), None, suite)
        return split.staged(split_totals, "product-totals")

    if prior_totals is None:
        spark = splits[0].rows.sparkSession
        totals = run_concurrently(
            spark, *[partial(aggregate_split, split) for split in splits]
        )
    else:
        sales = _prepare_sales(_union_splits(splits))
        merged = stage(_product_totals(sales, prior_totals, suite), "product-totals")
        totals = [KeySplit(merged, merged)]
    check_counts = _union_splits(totals).agg(
        *[F.sum(check.name).alias(check.name) for check in suite]
    )
    run.enforce(to_report(check_counts, suite), TRANSFORMED_TABLE)
    return [
        replace(split, rows=split.rows.select(_PROGRESS_SCHEMA.names))
        for split in totals
    ]


def _product_totals(
    sales: DataFrame, prior_totals: DataFrame | None, checks: Sequence[Check] = ()
) -> DataFrame:
    """Compute all-time totals by product ID and name, before the lookup join can fan out rows."""
    group_keys = ["product_id", "product_name"]
    totals = sales.groupBy(group_keys).agg(
        F.sum("total_amount").alias("revenue"),
        F.count("*").alias("transaction_count"),
        F.max("extraction_timestamp").alias("last_extracted"),
        *[check.count.alias(check.name) for check in checks],
    )
    if prior_totals is None:
        return totals
    agg_funcs = dict.fromkeys(totals.drop(*group_keys).columns, F.sum) | {
        "last_extracted": F.max
    }
    combined = union_sources([totals, prior_totals])
    return combined.groupBy(group_keys).agg(
        *[func(name).alias(name) for name, func in agg_funcs.items()]
    )


def _build_product_summary(totals: list[KeySplit], lookup: DataFrame) -> DataFrame:
    keys = summaries.PRODUCT_SUMMARY_KEYS
    labelled = [
        summaries.label_totals(split.rows, keys, split.narrow(lookup))
        for split in totals
    ]
    return summaries.as_product_summary(union_sources(labelled))


def _publish_by_date(
    deployment: Deployment,
    detail: DataFrame,
    sales: DataFrame,
    increment: _Increment | None,
) -> int:
    """Write the detail rows and rebuild the daily summary for their dates from the stored data.

    Returns the number of detail rows written.
    """
    detail_table = deployment.transformed
    daily_table = deployment.daily_summary
    repartitioned = _repartition_by_date(detail, sales)
    if increment:
        dates = increment.days
        rows_written = write_and_count(
            repartitioned, partial(_write_increment, detail_table, increment)
        )
        daily_table.replace_partitions(
            _build_daily_summary(detail_table.read_partitions(dates)), stale=dates
        )
    else:
        rows_written = write_and_count(repartitioned, detail_table.replace_all)
        daily_table.replace_all(_build_daily_summary(detail_table.read()))
    return rows_written


def _repartition_by_date(detail: DataFrame, sales: DataFrame) -> DataFrame:
    """Repartition the detail rows by date.

    Derived columns are dropped first and added back, as they are cheaper to recompute than store.
    """
    repartitioned = repartition_for_bulk_write(
        detail.drop(*_DERIVED_COLUMNS), "extraction_date", counted_in=sales
    )
    return rules.add_date_parts(rules.label_sales(repartitioned)).select(
        *map(quoted, detail.columns)
    )


def _write_increment(
    table: PartitionedTable, increment: _Increment, rows: DataFrame
) -> None:
    """Write the rows, replacing any that a previous or failed run wrote for the same batches."""
    existing = table.read_partitions(increment.days)
    if existing.filter(increment.is_due).isEmpty():
        table.append(rows)
    else:
        unchanged = existing.filter(~increment.is_due)
        table.replace_partitions(union_sources([unchanged, rows]), stale=increment.days)


def _build_daily_summary(detail: DataFrame) -> DataFrame:
    return repartition_summary(summaries.daily_sales_summary(detail), "extraction_date")
