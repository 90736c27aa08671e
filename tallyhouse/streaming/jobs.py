"""Registry of the streaming jobs available from the CLI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.schemas import PRODUCT_LOOKUP
from tallyhouse.snapshot import INPUT_SCHEMAS
from tallyhouse.streaming import logs, sales
from tallyhouse.streaming.deliveries import read_parquet_stream
from tallyhouse.warehouse.store import Warehouse

# Maps each job name to its class and input tables.
STREAM_JOBS = {
    "daily-summary": (sales.DailySummaryStream, ["sales_extracted"]),
    "running-totals": (sales.RunningTotalsStream, ["sales_extracted"]),
    "facts": (sales.FactStream, ["sales_extracted"]),
    "status-board": (logs.StatusBoardStream, ["etl_job_log"]),
    "retry-bursts": (logs.RetryBurstStream, ["etl_job_log"]),
    "quality-windows": (logs.QualityWindowStream, ["data_quality_log"]),
    "gate-breaches": (logs.GateBreachStream, ["etl_job_log", "data_quality_log"]),
}


def stream_writer(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    root: str,
    lookup_path: str | None = None,
) -> DataStreamWriter:
    """Build the named job's stream writer, reading from ``<landing_dir>/<input table>``.

    For the ``facts`` job, ``root`` is the warehouse root.
    """

    def read_lookup() -> DataFrame:
        if lookup_path is None:
            raise ValueError(f"The job {name} needs a product lookup")
        return spark.read.schema(PRODUCT_LOOKUP).parquet(lookup_path)

    job_class, tables = STREAM_JOBS[name]
    if job_class is sales.FactStream:
        job = job_class(
            spark, f"{root}/fact_stream", read_lookup(), Warehouse(spark, root)
        )
    elif job_class is sales.DailySummaryStream:
        job = job_class(spark, root, read_lookup())
    else:
        job = job_class(spark, root)
    return job.writer(
        *[
            read_parquet_stream(spark, f"{landing_dir}/{t}", INPUT_SCHEMAS[t])
            for t in tables
        ]
    )
