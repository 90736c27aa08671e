"""Nightly workflow: runs the extract, transform and load jobs in sequence."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.times import now, format_path_timestamp
from tallyhouse.plans.deployment import Deployment
from tallyhouse.plans.extract import run_extract
from tallyhouse.plans.load import load_transformed
from tallyhouse.plans.transform import run_transform
from tallyhouse.sources.gather import Source
from tallyhouse.storage.files import HighWaterMark

JOB_TYPES = ("extract", "transform", "load")


def run_nightly(
    deployment: Deployment,
    sources: Sequence[Source],
    lookup: DataFrame,
    run_time: datetime,
    holidays: DataFrame | None = None,
    load_time: datetime | None = None,
    stop_after: str = "load",
    only_new: bool = False,
) -> dict[str, object]:
    """Run the nightly jobs that haven't succeeded yet and return their reports by job type.

    ``run_time`` identifies the run. A job is checkpointed only after its writes complete, and a
    failure stops downstream jobs, so a retry with the same ``run_time`` resumes from the first
    incomplete job. With ``only_new``, the transform and load skip dates already processed.
    """
    jobs = {
        "extract": lambda: run_extract(deployment, sources, run_time),
        "transform": lambda: run_transform(
            deployment, lookup, run_time, only_new=only_new
        ),
        "load": lambda: load_transformed(
            deployment, load_time or now(), holidays, only_new=only_new
        ),
    }
    checkpoint_dir = f"{deployment.processed_root}/nightly_progress/{format_path_timestamp(run_time)}"
    checkpoint = HighWaterMark(deployment.spark, checkpoint_dir)
    reports = {}
    for job_type in JOB_TYPES[checkpoint.value() : JOB_TYPES.index(stop_after) + 1]:
        reports[job_type] = jobs[job_type]()
        checkpoint.advance(JOB_TYPES.index(job_type) + 1)
    return reports
