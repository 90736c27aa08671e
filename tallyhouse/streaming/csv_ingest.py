"""Incremental CSV ingestion: each run processes only files that no earlier run has ingested."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import SALES_RECORD, schema_of
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import TEXT_OPTIONS, locate_lines, take_lines
from tallyhouse.sources.intake import source_quarantine
from tallyhouse.storage.files import HighWaterMark
from tallyhouse.storage.tables import PartitionedTable
from tallyhouse.streaming.deliveries import MicroBatchJob, run_available_now

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True, eq=False)
class CsvIngest(MicroBatchJob):
    """Appends records from new files, tagged with their ``file_name`` and ingestion ``run_no``.

    Each micro-batch has its own partition, so a retry overwrites any partial output.
    """

    run_no: int

    @property
    def rejects(self) -> PartitionedTable:
        """The quarantine table of rejected lines, partitioned by micro-batch."""
        return source_quarantine(self.spark, f"{self.root}/rejects")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df, rejected_df = take_lines(batch_df)
        tagged_df = records_df.withColumn("run_no", F.lit(self.run_no))
        run_concurrently(
            self.spark,
            lambda: self._records.write_partition(batch_id, tagged_df),
            lambda: self.rejects.write_partition(batch_id, rejected_df),
        )

    def read(self) -> DataFrame:
        return self._records.read().drop("delivery")

    @property
    def _records(self) -> PartitionedTable:
        schema = schema_of(
            SALES_RECORD, file_name="string", run_no="integer", delivery="long"
        )
        return PartitionedTable(
            self.spark, f"{self.root}/records", schema, "delivery", widens=True
        )


def ingest_new_files(spark: SparkSession, landing_dir: str, root: str) -> CsvIngest:
    """Ingest new files from ``landing_dir`` once. Files are tracked by path, not by content.

    Run numbers start at 1. The next attempt after a failed run reuses its number.
    """
    completed_runs = HighWaterMark(spark, f"{root}/finished_runs")
    job = CsvIngest(spark, root, run_no=completed_runs.value() + 1)
    lines_df = spark.readStream.option("maxFileAge", _MAX_FILE_AGE).text(
        landing_dir, **TEXT_OPTIONS
    )
    run_available_now(job.writer(locate_lines(lines_df)))
    completed_runs.advance(job.run_no)
    return job
