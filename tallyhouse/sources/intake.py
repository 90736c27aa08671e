"""Ingestion results: valid records and rejected input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import align_to_schema, schema_of
from tallyhouse.storage.tables import PartitionedTable

REJECTS = schema_of(
    source_system="string",
    file_name="string",
    source_position="long",
    reason="string",
    raw_text="string",
)


class IngestResult(NamedTuple):
    """Typed ``records``, and ``rejects`` with their source position, reason and raw text."""

    records: DataFrame
    rejects: DataFrame


def select_rejects(
    validated_df: DataFrame, source_system: str, position_column: str
) -> DataFrame:
    """Return the rows that have a rejection ``reason``, aligned to the quarantine schema."""
    tagged_df = validated_df.withColumns(
        {
            "source_system": F.lit(source_system),
            "source_position": F.col(position_column),
        }
    )
    return align_to_schema(tagged_df.filter(F.col("reason").isNotNull()), REJECTS)


def source_quarantine(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of rejected lines and pages. Reprocessing a batch overwrites its rejects."""
    return PartitionedTable(spark, path, schema_of(REJECTS, batch="string"), "batch")
