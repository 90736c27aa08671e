"""Extract job: ingest the daily batch from the sources into ``sales_extracted``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.functions.times import as_utc
from tallyhouse.operators.lineage import EXTRACT_JOB, add_extraction_date
from tallyhouse.plans.deployment import EXTRACTED_TABLE, Deployment
from tallyhouse.quality.checks import NULL_CHECK
from tallyhouse.quality.gates import validate_extract
from tallyhouse.session import run_concurrently
from tallyhouse.sources.gather import Source, read_sources
from tallyhouse.storage.sinks import write_and_count

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Rows read per source, skipped sources with reasons, null counts and rows written."""

    rows_read: dict[str, int]
    skipped_sources: dict[str, str]
    null_counts: dict[str, int]
    rows_written: int


def run_extract(
    deployment: Deployment,
    sources: Sequence[Source],
    run_time: datetime,
    job_name: str = EXTRACT_JOB,
) -> ExtractReport:
    """Read and validate the sources, then publish the raw rows as the run date's batch.

    Only that date's partition is overwritten, so a day can safely be rerun. Invalid lines and
    pages are quarantined. The batch is not published if validation fails.
    """
    spark = deployment.spark
    run_date = as_utc(run_time).date()
    with deployment.job_run(job_name, "extract") as run:
        source_data = read_sources(spark, sources, run_time, job_name)
        check_results, _ = run_concurrently(
            spark,
            lambda: run.enforce(validate_extract(source_data.records), EXTRACTED_TABLE),
            lambda: deployment.source_rejects.write_partition(
                run_date, source_data.rejects
            ),
        )
        readable_sources = dict.fromkeys(
            s.name for s in sources if s.name not in source_data.skipped
        )
        counts = [
            F.count_if(F.col("source_system") == name).alias(name)
            for name in readable_sources
        ]
        source_metrics = Observation()
        batch = add_extraction_date(source_data.records, run_time).observe(
            source_metrics, *counts
        )
        run.records_processed = write_and_count(
            batch, deployment.extracted.replace_partitions
        )

    report = ExtractReport(
        rows_read=source_metrics.get,
        skipped_sources=source_data.skipped,
        null_counts={
            r.check_name: r.actual_value
            for r in check_results
            if r.check_type == NULL_CHECK
        },
        rows_written=run.records_processed,
    )
    logger.info("%s: %s", job_name, report)
    return report
