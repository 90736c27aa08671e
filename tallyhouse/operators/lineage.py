"""Add extraction lineage columns and union source DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import as_utc, timestamp_literal

# Default names of the extract job and the source database.
EXTRACT_JOB = "extract-sales-data"
DATABASE_SOURCE = "sales_db"


def add_lineage(
    df: DataFrame,
    run_time: datetime,
    job_name: str = EXTRACT_JOB,
    source_system: str = DATABASE_SOURCE,
) -> DataFrame:
    """Add the run time, job name and source system. All rows of a batch share one timestamp."""
    return df.withColumns(
        {
            "extraction_timestamp": timestamp_literal(run_time),
            "extraction_job": F.lit(job_name),
            "source_system": F.lit(source_system),
        }
    )


def add_extraction_date(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run's UTC date, the partition column of the stored sales."""
    return df.withColumn("extraction_date", F.lit(as_utc(run_time).date()))


def union_sources(dfs: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Union the DataFrames, keeping duplicates.

    With ``by_name``, columns are matched by name and missing ones are filled with null. Otherwise
    they are matched by position.
    """
    if not dfs:
        raise ValueError("There is no source to combine")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return reduce(lambda a, b: a.union(b), dfs)
