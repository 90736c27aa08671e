"""Logged job that publishes a batch of facts supplied by an upstream system."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.plans.deployment import Deployment
from tallyhouse.plans.load import LOAD_JOB
from tallyhouse.quality.gates import quality_gate
from tallyhouse.storage.sinks import write_files
from tallyhouse.warehouse.specs import SALES_FACT

HANDOVER_TABLE = "handed_over_facts"


def run_handover(
    deployment: Deployment, staged: DataFrame, as_of: datetime, job_name: str = LOAD_JOB
) -> int:
    """Publish the facts unchanged if they pass the quality gate, and return the row count."""
    with deployment.job_run(job_name, "load") as run:
        run.enforce(quality_gate(staged, as_of), SALES_FACT.name)
        run.records_processed = write_files(
            staged, f"{deployment.processed_root}/{HANDOVER_TABLE}"
        )
    return run.records_processed
