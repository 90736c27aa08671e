"""File stream source, base class and shared helpers for micro-batch jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.operators.lineage import union_sources
from tallyhouse.operators.shares import (
    KeySplit,
    split_for_aggregation,
    split_by_key_skew,
)
from tallyhouse.storage.bulk import bulk_settings, repartition_for_bulk_write
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import PartitionedTable, VersionedTable


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True, eq=False)
class MicroBatchJob(ABC):
    """Base class for ``foreachBatch`` jobs that store their tables and checkpoint under ``root``.

    Spark commits a micro-batch after ``take`` returns. After a crash it replays the same
    micro-batch with the same ID, so ``take`` must be idempotent.
    """

    spark: SparkSession
    root: str

    @abstractmethod
    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Batch IDs start at 0."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer. Pass it to ``run_available_now`` or ``start`` it to run continuously."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The micro-batch uses the stream's cloned session, so configure both sessions.
            with bulk_settings(self.spark), bulk_settings(batch_df.sparkSession):
                with scratch_scope(self.spark):
                    self.take(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.root}/checkpoint")

    def table(self, name: str, schema: StructType) -> VersionedTable:
        """Return the versioned table ``name`` under the job's root."""
        return VersionedTable(self.spark, f"{self.root}/{name}", schema)


def is_due(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be applied to a table with one version per batch."""
    return table.version() <= batch_id


def first_arrivals(
    job: MicroBatchJob, batch_df: DataFrame, batch_id: int
) -> list[KeySplit]:
    """Deduplicate rows within and across this job's micro-batches, and split them by product.

    There is no watermark, so Spark's streaming deduplication would keep every row in executor state
    indefinitely. Seen rows are stored in a date-partitioned table instead. Duplicates share a date
    and timestamp, so a micro-batch lists only its own partitions and reads only its own time range.
    """
    date_col = "extraction_date"
    columns = batch_df.columns
    df = batch_df.withColumn("delivery", F.lit(batch_id).cast("bigint"))
    seen_table = PartitionedTable(job.spark, f"{job.root}/seen", df.schema, date_col)
    if seen_table.exists():
        micros = F.unix_micros("extraction_timestamp")
        time_ranges = (
            batch_df.groupBy(date_col).agg(F.min(micros), F.max(micros)).collect()
        )
        bounds = [
            ts for _, *min_max in time_ranges for ts in min_max if ts is not None
        ] or [0]
        in_time_range = micros.isNull() | micros.between(min(bounds), max(bounds))
        seen_df = seen_table.read_partitions(row[date_col] for row in time_ranges)
        # Ignore rows from a failed attempt at this micro-batch; they are harmless to later batches.
        df = df.unionByName(
            seen_df.filter(in_time_range & (F.col("delivery") < batch_id))
        )
    new_splits = []
    first_batch_id = F.min("delivery").alias("delivery")
    for split in split_by_key_skew(df, "product_id"):
        parts = (
            [split.rows]
            if split.is_dealt_out
            else split_for_aggregation(split.rows, columns)
        )
        deduped_df = union_sources(
            [part.groupBy(columns).agg(first_batch_id) for part in parts]
        )
        new_splits.append(
            split.staged(
                deduped_df.filter(F.col("delivery") == batch_id), "first-arrivals"
            )
        )
    seen_table.append(
        repartition_for_bulk_write(
            union_sources([split.rows for split in new_splits]), date_col
        )
    )
    return [replace(split, rows=split.rows.select(columns)) for split in new_splits]
