"""File sinks for full exports and date-partitioned datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

# Multiline CSV files are not splittable on read, so cap the size of each exported file.
ROWS_PER_CSV_FILE = 1_000_000

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Parquet files."""
    rows.write.parquet(path, mode="overwrite")


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header.

    Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling,
    and leading and trailing whitespace is preserved.
    """
    writer = rows.write.options(**_CSV_DIALECT, maxRecordsPerFile=ROWS_PER_CSV_FILE)
    writer.csv(
        path, mode="overwrite", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``write_csv`` export, preserving the original values exactly."""
    # Spark reads "" as null unless nullValue is overridden; a random sentinel won't match any data.
    reader = spark.read.options(**_CSV_DIALECT, nullValue=uuid4().hex)
    return reader.csv(path, schema, multiLine=True)


_WRITERS = {"parquet": write_parquet, "csv": write_csv}


def write_files(rows: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Overwrite ``path`` with ``csv`` or ``parquet`` files and return the number of rows written.

    The format is case-insensitive. Unsupported formats raise ``ValueError`` before any write.
    """
    write_fn = _WRITERS.get(file_format.lower())
    if write_fn is None:
        raise ValueError(f"Unsupported file format: {file_format}")
    rows_written = write_and_count(rows, partial(write_fn, path=path))
    logger.info("Wrote %d rows to %s", rows_written, path)
    return rows_written


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn`` and return the row count, observed during the write to avoid a rescan."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def repartition_for_write(
    rows: DataFrame, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows to write few files per partition; Spark splits skewed partitions."""
    return rows.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


def repartition_summary(rows: DataFrame, partition_by: str) -> DataFrame:
    """Distribute small partitions across all cores so that one task doesn't write every file."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, partition_by
    )


def write_partitioned(
    rows: DataFrame, root: str, partition_by: str, **options: object
) -> None:
    """Overwrite an entire partitioned dataset, deleting partitions that are absent from ``rows``."""
    writer = rows.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(root, mode="overwrite", partitionBy=partition_by)


def overwrite_partitions(rows: DataFrame, root: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Existing files are kept until every task succeeds, so ``rows`` may be read from ``root``.
    """
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root, mode="overwrite", partitionBy=partition_by)


def write_daily_partition(batch_df: DataFrame, root: str) -> None:
    """Write a daily batch, overwriting its ``extraction_date`` partition."""
    overwrite_partitions(batch_df, root, "extraction_date")
