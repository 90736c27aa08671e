"""Per-environment job limits: run duration, retries and worker counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration alert thresholds in seconds, with a default for unlisted environments.
DURATION_LIMITS = {"dev": 1800, "staging": 3600, "prod": 7200}
DEFAULT_DURATION_LIMIT = 3600

# Maximum retries after a failure. Unlisted environments get none; dev transforms get one extra.
RETRY_LIMITS = {"dev": 1, "staging": 2, "prod": 3}
DEV_TRANSFORM_RETRIES = 2

# Workers per extract or load job, doubled for transforms. Unlisted environments are sized like dev.
WORKERS = {"dev": 2, "staging": 4, "prod": 10}


def _lookup_by_environment(limits: Mapping[str, int], default: int) -> Column:
    environment = F.col("environment")
    branches = [F.when(environment == name, limit) for name, limit in limits.items()]
    return F.coalesce(*branches, F.lit(default))


def duration_limit(limits: Mapping[str, int] = DURATION_LIMITS) -> Column:
    """Return the duration limit in seconds for a run's ``environment``."""
    return _lookup_by_environment(limits, DEFAULT_DURATION_LIMIT)


def retry_limit() -> Column:
    """Return the maximum retries for a run's ``environment`` and ``job_type``."""
    is_dev_transform = (F.col("environment") == "dev") & (
        F.col("job_type") == "transform"
    )
    base_retries = _lookup_by_environment(RETRY_LIMITS, 0)
    return F.when(is_dev_transform, DEV_TRANSFORM_RETRIES).otherwise(base_retries)


def worker_count(workers: Mapping[str, int] = WORKERS) -> Column:
    """Return the worker count for a run's ``environment`` and ``job_type``."""
    base_workers = _lookup_by_environment(workers, min(workers.values()))
    return F.when(F.col("job_type") == "transform", base_workers * 2).otherwise(
        base_workers
    )
